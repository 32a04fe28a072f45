"""Approximate nearest neighbours by inner product, with learned partitions.

1. On a bounded sample, link each vector to its nearest ones and cut this graph into
   partitions of equal size with few links between them.
2. A small classifier (one linear layer) learns which partitions a vector's neighbours are in.
3. It files every vector under its most probable partition and sends every query to several;
   there the inner products are computed on the original vectors. How many partitions a query
   visits is the least number that finds ``RECALL`` of the true neighbours in the sample.

Vectors and queries travel in packed blocks, so a partition of any size is many small pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import text

SAMPLE_ROWS, GRAPH_LINKS = 6_000, 20
RECALL = 0.97
BLOCK_ROWS = 2_048


class Router(NamedTuple):
    """A linear classifier of partitions and the number of partitions a query visits."""
    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def _balanced(links: np.ndarray, vectors: np.ndarray, parts: int) -> np.ndarray:
    """Halve along the widest direction until there are ``parts`` groups, then let vectors
    swap to the group of most of their neighbours while sizes stay within a tenth."""
    group = np.zeros(len(vectors), np.int64)
    for _ in range(int(np.log2(parts))):
        for g in range(group.max() + 1):
            own = np.flatnonzero(group == g)
            centred = vectors[own] - vectors[own].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            group[own] = 2 * g
            group[own[np.argsort(centred @ widest, kind="stable")[len(own) // 2:]]] = 2 * g + 1
    most = int(np.ceil(1.1 * len(vectors) / parts))
    least = int(0.9 * len(vectors) / parts)
    for _ in range(20):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(links)), links.shape[1]), group[links].ravel()), 1)
        np.add.at(votes, (links.ravel(), np.repeat(group, links.shape[1])), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(group)), group]
        size, moved = np.bincount(group, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            to = votes[i].argmax()
            if size[to] < most and size[group[i]] > least:
                size[to] += 1
                size[group[i]] -= 1
                group[i], moved = to, moved + 1
        if not moved:
            break
    return group


def train(vectors: np.ndarray, parts: int) -> Router:
    """Learn partitions from sample vectors; ``parts`` is a power of two."""
    k = min(GRAPH_LINKS, len(vectors) - 1)
    if parts < 2 or k < 1:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    links = np.empty((len(vectors), k), np.int64)
    for at in np.split(np.arange(len(vectors)), range(500, len(vectors), 500)):
        far = -(vectors[at] @ vectors.T)
        far[np.arange(len(at)), at] = np.inf
        links[at] = np.argpartition(far, k - 1, axis=1)[:, :k]
    group = _balanced(links, vectors, parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), k), group[links].ravel()), 1 / (k + 1))
    wanted[np.arange(len(vectors)), group] += 1 / (k + 1)
    scale = np.sqrt((vectors**2).mean()) + 1e-12
    x = np.column_stack([vectors / scale, np.ones(len(vectors))])
    w, first, second = np.zeros((x.shape[1], parts)), 0.0, 0.0
    for step in range(1, 301):
        guess = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        slope = x.T @ (wanted - guess / guess.sum(axis=1, keepdims=True)) / len(x) - 1e-4 * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w += 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    router = Router(w[:-1] / scale, w[-1], parts)
    order = router.order(vectors)
    place = np.argsort(order, axis=1)  # at which visit a query reaches each partition
    visit = np.take_along_axis(place, order[:, 0][links], axis=1)
    found = np.array([(visit < n).mean() for n in range(1, parts + 1)])
    return router._replace(visits=int(np.argmax(found >= RECALL)) + 1 if (found >= RECALL).any() else parts)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _blocks(router: Router, visits: int):
    """Vectors to packed blocks, one set for each partition that they visit."""
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch)
            order = router.order(vectors)[:, :visits]
            rows = []
            for part in np.unique(order):
                own = np.flatnonzero((order == part).any(axis=1))
                for at in np.split(own, range(BLOCK_ROWS, len(own), BLOCK_ROWS)):
                    rows.append((int(part), ids[at].tobytes(), vectors[at].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                             ["part", "ids", "vectors"])
    return run


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best candidates of each query among rows of query, candidate and score."""
    rows = rows[np.lexsort((rows["id"], -rows["score"], rows["query"]))]
    first = np.searchsorted(rows["query"], rows["query"])
    return rows[np.arange(len(rows)) - first < k]


def _rank(k: int):
    """Pairs of a query block and a block of candidates to each query's best candidates.

    What a task finds in several blocks is reduced before it goes on.
    """
    kind = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(0, kind)
            for i in range(batch.num_rows):
                value = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                queries, ids = value("query_ids", np.int64), value("ids", np.int64)
                wanted = value("query_vectors", np.float64).reshape(len(queries), -1)
                vectors = value("vectors", np.float64).reshape(len(ids), -1)
                near = wanted @ vectors.T
                near[queries[:, None] == ids] = -np.inf
                out = [found]
                for query, own, row in zip(queries, wanted, near):
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    margin = 1e-9 * (1 + abs(least)) if least > -np.inf else 0
                    at = np.flatnonzero((row >= least - margin) & (row > -np.inf))
                    rows = np.zeros(len(at), kind)
                    # Summed alike in every block, so that equal vectors score equally.
                    rows["query"], rows["id"], rows["score"] = query, ids[at], (vectors[at] * own).sum(axis=1)
                    out.append(_best(rows, k))
                found = _best(np.concatenate(out), k)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[c])) for c in kind.names],
                                             ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects:
    ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the smaller id.

    Vectors that are null, zero, of another length than most, or hold a null or non-finite
    component take no part, nor do rows without an id or a query's own id.
    """
    kind = F.col(vector_column).cast("array<double>")
    own = vectors.select(F.col(id_column).cast("long").alias("id"), kind.alias("vector"), queries.alias("asks")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = own.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").take(1)
    length, rows = lengths[0] if lengths else (0, 0)
    own = own.where(F.size("vector") == length)
    sample = own.select("id").distinct().orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS)
    learnt = own.join(F.broadcast(sample), "id").dropDuplicates(["vector"]).orderBy("id").select("vector").toPandas()
    # Partitions grow in number with the square root of the rows.
    parts = 2 ** int(np.clip(np.log2(max(rows, 1)) / 2 - 3, 0, 8))
    router = train(np.stack(learnt.vector) if len(learnt) else np.zeros((0, length)), parts)
    schema = "part int, ids binary, vectors binary"
    filed = own.select("id", "vector").mapInArrow(_blocks(router, 1), schema)
    asked = (own.where("asks").select("id", "vector").mapInArrow(_blocks(router, router.visits), schema)
             .withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}))
    found = (asked.join(filed, "part").select("query_ids", "query_vectors", "ids", "vectors")
             .mapInArrow(_rank(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
