"""Severity grades of toxic text from a cumulative-link ordinal regression.

The model sees words and the first letters of longer words. From labelled documents it
keeps those that toxic texts use far more often than others. One weight for each is shared
by all grade thresholds: P(grade > k) = logistic(score - threshold k). Expected severity is
the sum of these probabilities over the thresholds.

Labels say only whether a text is toxic. Grade 0 is a clean text; toxic ones are graded 1 to
3 by how densely they use the toxic vocabulary, in three groups of equal size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.tables import saved

GRADES = 4
#: At most this many labelled texts of either kind are used for fitting.
SAMPLE_ROWS = 3_000
MIN_TEXTS = 5
#: Chance of a grade above 0 from which a text counts as toxic.
TOXIC_FROM = 0.5
#: Words and word starts of a text of some 300 words.
USUAL_TERMS = 800
MIN_Z, MIN_RATIO = 5.0, 2.5
STEM_BYTES = (4, 6, 8)


class Severity(NamedTuple):
    """A fitted model: terms as hashes, their weights, and the thresholds of the grades."""
    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """The probability that each text's grade is above 0, 1, ..."""
        return 1 / (1 + np.exp(self.thresholds - score[:, None]))


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and of the start of every longer word."""
    column = pc.utf8_lower(column)
    folded, _ = text.utf8(column)
    w = text.words(column, fold=False)
    docs, terms = [w.doc], [w.hash]
    for size in STEM_BYTES:
        long_ = np.flatnonzero(w.end - w.first > size)
        docs.append(w.doc[long_])
        terms.append(text.mix(text.span_hash(folded, w.first[long_], w.first[long_] + size), size))
    return np.concatenate(docs), np.concatenate(terms)


def _use(counts: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How strongly a text uses a term: its count, in long texts per ``USUAL_TERMS``."""
    return np.log1p(counts * USUAL_TERMS / np.maximum(of, USUAL_TERMS))


def _present(wanted: text.HashSet | None):
    """In how many of a task's texts each term stands, by label; only ``wanted`` terms if given."""
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            doc, term = term_counts(part.column("text"))
            toxic = part.column("toxic").to_numpy()[doc]
            if wanted:
                at, _ = wanted.find(term)
                doc, term, toxic = doc[at], term[at], toxic[at]
            once = np.unique(np.stack([term, toxic.astype(np.uint64), doc.astype(np.uint64)]), axis=1)
            (term, toxic), n = np.unique(once[:2], axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(toxic.astype(np.int32)), pa.array(n)],
                                             ["term", "toxic", "n"])
    return run


def _uses(terms: text.HashSet):
    """Each text's use of every chosen term, as packed numbers."""
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            x = _matrix(part.column("text"), terms)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array([r.tobytes() for r in x], pa.binary())], ["toxic", "use"])
    return run


def _matrix(column: pa.Array, terms: text.HashSet) -> np.ndarray:
    doc, term = term_counts(column)
    at, found = terms.find(term)
    counts = np.bincount(doc[at] * len(terms.keys) + found, minlength=len(column) * len(terms.keys))
    return _use(counts.reshape(len(column), -1), np.bincount(doc, minlength=len(column))[:, None]).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Severity:
    """Fit on up to ``sample_rows`` distinct labelled texts of either kind.

    Rows are taken in the order of a hash, so that a rerun takes the same. Without toxic or
    clean examples the model finds nothing toxic.
    """
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    texts = saved(own.select("id", F.xxhash64("text").alias("key")).join(known, "id")
                  .groupBy("key").agg(F.min(F.struct("id", "toxic")).alias("row")).select("key", "row.*"), "labelled")
    chosen = [texts.where(F.col("toxic") == k).orderBy("key", "id").limit(sample_rows) for k in (0, 1)]
    rows = saved(own.join(F.broadcast(chosen[0].unionByName(chosen[1]).drop("key")), "id").select("toxic", "text"), "sample")
    counts = "term long, toxic int, n long"
    size = dict(rows.groupBy("toxic").count().collect())
    if not size.get(0) or not size.get(1):
        return Severity(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, np.inf))
    frequent = (rows.where("toxic = 1").mapInArrow(_present(None), counts).groupBy("term")
                .agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TEXTS).toPandas())
    wanted = text.HashSet(frequent.term.to_numpy(np.int64).view(np.uint64))
    found = (rows.mapInArrow(_present(wanted), counts).groupBy("term").pivot("toxic", [0, 1])
             .agg(F.sum("n")).na.fill(0).toPandas())
    good, bad = found["0"].to_numpy() / size[0], found["1"].to_numpy() / size[1]
    mean = (found["0"] + found["1"]).to_numpy() / (size[0] + size[1])
    z = (bad - good) / np.sqrt(mean * (1 - mean) * (1 / size[0] + 1 / size[1]) + 1e-12)
    kept = np.flatnonzero((z > MIN_Z) & (bad > MIN_RATIO * good))
    terms = text.HashSet(found.term.to_numpy(np.int64)[kept].view(np.uint64))
    if not len(terms.keys):
        return Severity(terms.keys, np.zeros(0), np.full(GRADES - 1, np.inf))
    packed = rows.mapInArrow(_uses(terms), "toxic int, use binary").toPandas()
    x = np.frombuffer(b"".join(packed.use), np.float32).reshape(len(packed), -1)
    toxic, density = packed.toxic.to_numpy() == 1, x.sum(axis=1)
    grade = np.zeros(len(x), int)
    grade[toxic] = 1 + np.searchsorted(np.quantile(density[toxic], [1 / 3, 2 / 3]), density[toxic])
    return Severity(terms.keys, *_ordinal(x, grade))


def _ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 400, decay: float = 3e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps (Adam) on the penalised likelihood."""
    k = x.shape[1]
    values = np.concatenate([np.full(k, 0.5), [1.0], np.zeros(GRADES - 2)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    logistic = lambda v: 1 / (1 + np.exp(-np.clip(v, -40, 40)))
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        gaps = np.exp(values[k + 1:])
        thresholds = values[k] + np.concatenate([[0], np.cumsum(gaps)])
        above = np.column_stack([np.ones(len(x)), logistic((x @ values[:k].astype(np.float32))[:, None] - thresholds),
                                 np.zeros(len(x))])
        upper, lower = above[rows, grade], above[rows, grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        # d log(chance) by the score and by each threshold
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.array([by_lower[grade == j].sum() - by_upper[grade == j + 1].sum()
                                 for j in range(GRADES - 1)]) / len(x)
        slope = np.concatenate([x.T @ (by_upper - by_lower).astype(np.float32) / len(x) - decay * values[:k],
                                [by_threshold.sum()],
                                np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values += 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        values[:k] = np.maximum(values[:k], 0)  # toxic vocabulary never speaks for a text
    return values[:k], values[k] + np.concatenate([[0], np.cumsum(np.exp(values[k + 1:]))])


def _grade(model: Severity):
    terms = text.HashSet(model.terms)

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            doc, term = term_counts(part.column("text"))
            at, found = terms.find(term)
            pairs, counts = np.unique(doc[at] * len(terms.keys) + found, return_counts=True)
            of, found = np.divmod(pairs, max(len(terms.keys), 1))
            use = _use(counts, np.bincount(doc, minlength=part.num_rows)[of])
            score = np.bincount(of, use * model.weights[found], part.num_rows)
            above = model.above(score)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in part.schema.names), pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= TOXIC_FROM)],
                [*part.schema.names, "severity", "toxic"])
    return run


def severity(docs: DataFrame, model: Severity, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Every document's id, expected ``severity`` (0 to 3) and whether it counts as ``toxic``.

    Whole texts are read. A null or empty text has severity near 0. Repeated rows stay.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return (own.mapInArrow(_grade(model), "id long, text string, severity double, toxic boolean")
            .select(F.col("id").alias(id_column), "severity", "toxic"))


def without_toxic(docs: DataFrame, model: Severity, text_column: str = "text") -> DataFrame:
    """Keep the documents that don't count as toxic, with all their columns."""
    names = docs.columns
    own = docs.select(F.col(text_column).alias("text"), F.struct(*names).alias("row"))
    kind = own.schema["row"].dataType.simpleString()
    return (own.mapInArrow(_grade(model), f"text string, row {kind}, severity double, toxic boolean")
            .where("not toxic").select("row.*"))
