"""Groups of near-duplicate documents, found with banded DartMinHash signatures.

1. Every text becomes a set of five-word shingles, in which a repeated one counts once, and
   a DartMinHash signature of 100 coordinates, cut into 20 bands of 5.
2. Documents that agree in a whole band meet in a bucket. Of documents with equal shingle sets
   one stands for all. The first by id leads, the others are compared with the leaders so far
   by signature; one that is near a leader leaves, one that is near none leads as well. Every
   other band starts from the last id.
3. Each proposed link is checked exactly: the shingle sets must have a Jaccard similarity of
   at least 0.8. Linked documents form groups.
4. Documents that left a bucket haven't met each other there. Those that no checked link has
   brought into one group are compared and checked now, until no pair is left that could join two
   groups. So the groups are the same as if all documents of a bucket had been paired off, and a
   bucket never gives more links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.components import connected
from contrail.llm.dartminhash import signatures
from contrail.llm.spans import blocks_of
from contrail.llm.tables import saved

SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
# Shares of equal coordinates from which a link is checked exactly (two to three standard
# errors below the similarity), and from which a document leaves its bucket for the time being.
MAYBE, SETTLED = SIMILARITY - 0.1, SIMILARITY

_ROWS = "bucket long, id long, whole long, sketch binary, leader long, same boolean"
_SCHEMA = pa.schema([("bucket", pa.int64()), ("id", pa.int64()), ("whole", pa.int64()),
                     ("sketch", pa.binary(BANDS * BAND_ROWS)), ("leader", pa.int64()),
                     ("same", pa.bool_())])


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text number and hash."""
    w = text.words(column)
    doc, shingle = text.shingles(w.doc, w.hash)
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    return doc[new], shingle[new]


class _Rows:
    """Parallel arrays of documents in buckets."""

    def __init__(self, bucket, id, whole, sketch, settled):
        self.parts = (bucket, id, whole, sketch, settled)
        self.bucket, self.id, self.whole, self.sketch, self.settled = self.parts

    def take(self, at) -> _Rows:
        return _Rows(*(x[at] for x in self.parts))

    def then(self, other: _Rows) -> _Rows:
        return _Rows(*(np.concatenate(x) for x in zip(self.parts, other.parts)))


def _once(rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first with their shingle set in their bucket, and the others' links."""
    order = np.lexsort((rows.whole, rows.bucket))
    bucket, whole = rows.bucket[order], rows.whole[order]
    new = np.append(True, (bucket[1:] != bucket[:-1]) | (whole[1:] != whole[:-1]))[:len(order)]
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    leader = order[new][np.cumsum(new) - 1]
    return first, np.stack([rows.id[leader[~new]], rows.id[order[~new]], np.ones((~new).sum(), np.int64)])


def _lead(rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """Which rows lead in their bucket, and the links found: (leader, member, same set).

    Rows are sorted by bucket and stand in their order within; ``settled`` rows are leaders
    that came earlier and aren't compared with each other again.
    """
    leads, links = np.ones(len(rows.id), bool), []
    starts = np.flatnonzero(np.append(True, rows.bucket[1:] != rows.bucket[:-1])) if len(leads) else []
    ends = np.append(starts[1:], len(leads)).astype(np.int64) if len(leads) else []
    many = np.flatnonzero(np.asarray(ends) - np.asarray(starts) > 1)
    for a, b in zip(np.asarray(starts)[many], np.asarray(ends)[many]):
        open_ = np.arange(a, b)
        old = int(rows.settled[a:b].sum())
        k = 0
        while len(open_) > k:
            leader = open_[k]
            k += 1
            rest = open_[max(k, old):]
            if not len(rest):
                break
            same = rows.whole[rest] == rows.whole[leader]
            near = (rows.sketch[rest] == rows.sketch[leader]).mean(axis=1)
            link = same | (near >= MAYBE)
            if link.any():
                links.append(np.stack([np.full(link.sum(), rows.id[leader]), rows.id[rest[link]],
                                       same[link]]))
            gone = rest[same | (near >= SETTLED)]
            leads[gone] = False
            if len(gone):
                open_ = open_[leads[open_]]
    return leads, np.concatenate(links, axis=1) if links else np.zeros((3, 0), np.int64)


def _batch(rows: _Rows, links: np.ndarray) -> pa.RecordBatch:
    n, m = len(rows.id), links.shape[1]
    sketch = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(BANDS * BAND_ROWS), n, [None, pa.py_buffer(np.ascontiguousarray(rows.sketch))])
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([pa.array(rows.bucket, pa.int64()), pa.array(links[1], pa.int64())]),
        pa.array(np.append(rows.id, links[1]), pa.int64()),
        pa.concat_arrays([pa.array(rows.whole, pa.int64()), pa.nulls(m, pa.int64())]),
        pa.concat_arrays([sketch.cast(pa.binary()), pa.nulls(m, pa.binary())]),
        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(links[0], pa.int64())]),
        pa.concat_arrays([pa.nulls(n, pa.bool_()), pa.array(links[2] == 1, pa.bool_())]),
    ], names=_SCHEMA.names)


@text.task
def _local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to their buckets, one for each shingle set of a batch."""
    for batch in batches:
        ids, wholes, sketches, keys = [], [], [], []
        for part in text.chunks([batch], "text"):
            doc, shingle = shingle_sets(part.column("text"))
            n = part.num_rows
            signs = signatures(doc, shingle, np.ones(len(doc)), n, BANDS * BAND_ROWS)
            used = np.bincount(doc, minlength=n) > 0
            whole = np.zeros(n, np.uint64)
            np.add.at(whole, doc, text.mix(shingle, 9))
            band = np.zeros((n, BANDS), np.uint64)
            for j in range(BAND_ROWS):
                band = text.mix(band + signs.reshape(n, BANDS, BAND_ROWS)[:, :, j])
            # The lowest bit says from which end the bucket's ids are read.
            band = text.mix(band + np.arange(BANDS, dtype=np.uint64)) & ~np.uint64(1) | np.arange(BANDS, dtype=np.uint64) % 2
            ids.append(part.column("id").to_numpy(zero_copy_only=False)[used])
            wholes.append(whole[used].view(np.int64))
            sketches.append((signs[used] & np.uint64(255)).astype(np.uint8))
            keys.append(band[used].view(np.int64))
        if not ids:
            continue
        ids, wholes, sketches, keys = (np.concatenate(x) for x in (ids, wholes, sketches, keys))
        first, links = _once(_Rows(np.zeros(len(ids), np.int64), ids, wholes, sketches, None))
        ids, wholes, sketches, keys = (x[first] for x in (ids, wholes, sketches, keys))
        for j in range(BANDS):
            yield _batch(_Rows(keys[:, j], ids, wholes, sketches, None), links[:, :0] if j else links)


@text.task
def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets, sorted, to links, and to the rows of buckets where some haven't met each other.

    Between batches only the last bucket's leaders are kept.
    """
    kept = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        number = lambda c: batch.column(c).to_numpy(zero_copy_only=False)
        sketch = text.utf8_bytes(batch.column("sketch")).reshape(n, -1)
        rows = _Rows(number("bucket"), number("id"), number("whole"), sketch, np.zeros(n, bool))
        if kept is not None:
            rows = kept.then(rows)
        first, same = _once(rows)
        rows = rows.take(first)
        leads, links = _lead(rows)
        place = np.cumsum(np.append(False, rows.bucket[1:] != rows.bucket[:-1]))
        missed = (np.bincount(place, ~leads) > 0) & (np.bincount(place) > 2)
        missed[[0, -1]] = True  # these may lie in several batches
        yield _batch(rows.take(missed[place] & ~rows.settled), np.concatenate([same, links], axis=1))
        kept = rows.take(leads & (rows.bucket == rows.bucket[-1]))
        kept.settled[:] = True


def _alike_sets(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of shingles are alike enough."""
    common = (b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()
    return common >= SIMILARITY * (len(a) + len(b) - common)


def _joining(group: np.ndarray, sketch: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Checked links between rows of different groups, each of which makes two groups one."""
    _, group, size = np.unique(group, return_inverse=True, return_counts=True)
    order = np.argsort(size[group], kind="stable")
    for i in order[:len(order) - size.max()].tolist():  # the largest group needs no turn
        others = np.flatnonzero(group != group[i])
        near = (sketch[others] == sketch[i]).mean(axis=1)
        likely = np.flatnonzero(near >= MAYBE)
        for j in others[likely[np.argsort(-near[likely], kind="stable")]].tolist():
            if group[i] != group[j] and _alike_sets(sets[i], sets[j]):
                yield i, j
                group[group == group[j]] = group[i]


@text.task
def _apart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets, sorted, to the links that join their groups: fewer than a bucket has rows."""
    for rows in blocks_of(batches):
        lists = rows.column("shingles").combine_chunks()
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint32)
        sketch = text.utf8_bytes(rows.column("sketch").combine_chunks()).reshape(rows.num_rows, -1)
        ids = rows.column("id").to_numpy()
        found = np.array([*_joining(rows.column("group").to_numpy(), sketch, [values[a:b] for a, b in zip(ends, ends[1:])])],
                         np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[found].min(axis=1)), pa.array(ids[found].max(axis=1))], ["a", "b"])


@text.task
def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text.chunks(batches, "text"):
        doc, shingle = shingle_sets(part.column("text"))
        ends = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.ListArray.from_arrays(ends, (shingle >> np.uint64(32)).astype(np.uint32)
                                                         .view(np.int32))], ["id", "shingles"])


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are alike enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"of_{x}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(common >= F.lit(SIMILARITY) * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def near_duplicate_links(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Links ``a``, ``b`` between documents whose shingle sets are alike by 0.8 or more.

    Of a group of copies, each is linked to a few others, not to all.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    first = saved(own.mapInArrow(_local, _ROWS), "bands")
    met = saved(first.where("leader is null").select("bucket", "id", "whole", "sketch")
                .repartition("bucket")
                .sortWithinPartitions("bucket", F.when(F.col("bucket") % 2 == 0, F.col("id")).otherwise(-F.col("id")))
                .mapInArrow(_meet, _ROWS), "met")
    pair = [F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")]
    found = saved(first.unionByName(met).where("leader != id").groupBy(*pair).agg(F.max("same").alias("same")), "links")
    unsure, missed = found.where("not same").select("a", "b"), met.where("leader is null")
    named = unsure.select(F.explode(F.array("a", "b")).alias("id")).unionByName(missed.select("id")).distinct()
    sets = saved(own.join(named.hint("merge"), "id", "left_semi").mapInArrow(_sets, "id long, shingles array<int>"), "sets")
    links = saved(found.where("same").select("a", "b").unionByName(_alike(unsure, sets)), "near")
    apart = saved(missed.join(connected(links), F.col("id") == F.col("node"), "left")
                  .select(F.col("bucket").alias("block"), "id", F.coalesce("group", "id").alias("group"), "sketch").distinct(), "apart")
    mixed = apart.groupBy("block").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    more = (apart.join(mixed, "block", "left_semi").join(sets, "id")
            .repartition("block").sortWithinPartitions("block").mapInArrow(_apart, "a long, b long"))
    return links.unionByName(saved(more.distinct(), "joining"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Every document with its group: ``id_column``, ``group_id`` (the group's smallest id)
    and ``n_links`` (links found to other documents).

    A document without a near copy is its own group, and so is a null text or one without
    a word. Texts of fewer than five words are alike only if all their words agree. Rows
    that repeat an id stay as they are; those without an id have no group. An empty table gives
    an empty result.
    """
    links = saved(near_duplicate_links(docs, id_column, text_column), "checked")
    counts = (links.select(F.explode(F.array("a", "b")).alias("node"))
              .groupBy("node").agg(F.count("*").alias("n_links")))
    groups = connected(links).join(counts, "node", "full")
    ids = docs.select(F.col(id_column).alias("_id"))
    return (ids.join(groups, ids["_id"].cast("long") == groups["node"], "left")
            .select(F.col("_id").alias(id_column), F.coalesce("group", "node", "_id").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, id_column, text_column)
    gone = groups.where(F.col("group_id") != F.col(id_column)).select(id_column).distinct()
    return docs.join(gone, id_column, "left_anti")
