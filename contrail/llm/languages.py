"""Language identification with interpolated Kneser-Ney character models.

Texts become sequences of 64 symbols: the letters a to z, other letters hashed to 36 classes,
and one for whatever separates letters. An n-gram of four symbols is a 24-bit hash, which
bounds every model however large the corpus. Each language has sorted arrays of its n-grams
with counts over all of its training texts. A text belongs to the language in which its
cross-entropy a symbol is lowest; calibration turns the lead over the others into a score and
tells texts that no language explains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text

ORDER, BITS = 4, 6
UNKNOWN = "und"
#: At most this many training texts are used to calibrate scores.
CALIBRATION_ROWS = 4_000
#: Share of a language's own texts that the limit accepts.
ACCEPTED_SHARE = 0.995


def _symbols(points: np.ndarray) -> np.ndarray:
    classes = 27 + (points * np.uint32(2654435761) >> np.uint32(16)) % 36
    plain = (points >= 97) & (points <= 122)
    return np.where(plain, points - 96, np.where(text.symbol_kinds()[points] == text.LETTER, classes, 0))


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the n-gram that ends at every symbol."""
    points, offsets = text.code_points(pc.utf8_lower(column))
    symbol = _symbols(points).astype(np.uint32)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = symbol > 0
    keep[1:] |= (symbol[:-1] > 0) & (doc[1:] == doc[:-1])
    symbol, doc = symbol[keep], doc[keep]
    gram = symbol.copy()
    for j in range(1, ORDER):
        gram[j:] |= np.where(doc[j:] == doc[:-j], symbol[:-j], 0).astype(np.uint32) << np.uint32(BITS * j)
    return doc, gram


@text.task
def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all n-grams of a task's texts, by language."""
    total = pd.Series(dtype="int64", index=pd.MultiIndex.from_arrays([[], []], names=["lang", "gram"]))
    for part in text.chunks(batches, "text"):
        coded = part.column("lang").dictionary_encode()
        doc, gram = ngrams(part.column("text"))
        key, n = np.unique(coded.indices.to_numpy()[doc].astype(np.int64) << 32 | gram, return_counts=True)
        names = np.array(coded.dictionary.to_pylist(), object)[key >> 32]
        total = total.add(pd.Series(n, pd.MultiIndex.from_arrays([names, key & 0xFFFFFFFF], names=["lang", "gram"])), fill_value=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(total.index.get_level_values(0), pa.string()), pa.array(total.index.get_level_values(1).astype("int64")),
         pa.array(total.to_numpy().astype(np.int64))], ["lang", "gram", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` of the wanted keys, 0 for those that are absent; ``keys`` are sorted."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language, in sorted arrays."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        keys, n = grams[order].astype(np.int64), counts[order].astype(float)
        self.levels = []
        for length in range(ORDER, 0, -1):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, first = np.unique(keys >> BITS, return_index=True)
            self.levels.append((keys, n, context, np.add.reduceat(n, first),
                                np.diff(np.append(first, len(keys))), discount))
            # Shorter n-grams count by how many different symbols precede them.
            keys, n = np.unique(keys & ((1 << BITS * (length - 1)) - 1), return_counts=True)
            n = n.astype(float)

    def probability(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        if level == ORDER:
            return np.full(len(grams), 1 / (1 << BITS))
        keys, n, context, total, kinds, discount = self.levels[level]
        shorter = self.probability(grams & ((1 << BITS * (ORDER - level - 1)) - 1), level + 1)
        whole = _find(context, grams >> BITS, total)
        own = np.maximum(_find(keys, grams, n) - discount, 0)
        spare = discount * _find(context, grams >> BITS, kinds)
        return np.where(whole > 0, (own + spare * shorter) / np.maximum(whole, 1), shorter)


class LanguageModels:
    """All languages' models, with the n-grams seen in any of them worked out in advance."""

    def __init__(self, counts: pd.DataFrame):
        self.names = sorted(counts.lang.unique())
        if not self.names:
            return
        groups = dict(tuple(counts.groupby("lang")))
        self.models = [CharacterModel(groups[x].gram.to_numpy(), groups[x].n.to_numpy()) for x in self.names]
        self.grams = np.unique(counts.gram.to_numpy()).astype(np.uint32)
        self.costs = self._costs(self.grams)
        self.sharpness, self.limits = 1.0, np.full(len(self.names), np.inf)

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        grams = grams.astype(np.int64)
        return np.column_stack([-np.log2(m.probability(grams)) for m in self.models]).astype(np.float32)

    def entropy(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits a symbol of every text in every language, and its number of symbols."""
        doc, gram = ngrams(column)
        size = np.bincount(doc, minlength=len(column))
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        costs = self.costs[at]
        new = np.flatnonzero(self.grams[at] != gram)
        if len(new):
            costs[new] = self._costs(gram[new])
        total = np.zeros((len(column), len(self.names)))
        used = np.flatnonzero(size)
        if len(used):
            total[used] = np.add.reduceat(costs, np.searchsorted(doc, used), axis=0, dtype=np.float64)
        return total / np.maximum(size, 1)[:, None], size

    def calibrate(self, entropy: np.ndarray, size: np.ndarray, truth: np.ndarray) -> None:
        """Choose how a lead in bits becomes a score."""
        self.sharpness = max((2.0**-k for k in range(12)), key=lambda s: np.log(
            np.maximum(self.scores(entropy, size, s)[np.arange(len(truth)), truth], 1e-9)).sum())

    def scores(self, entropy: np.ndarray, size: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        lead = (entropy - entropy.min(axis=1, keepdims=True)) * size[:, None] * (sharpness or self.sharpness)
        share = np.exp2(-np.minimum(lead, 1000))
        return share / share.sum(axis=1, keepdims=True)


def _entropies(models: LanguageModels):
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            entropy, size = models.entropy(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(list(entropy), pa.list_(pa.float64())), pa.array(size)],
                                             ["lang", "entropy", "size"])
    return run


def _own_bits(models: LanguageModels):
    """Bits a symbol of every text with letters in its own language."""
    place = {name: i for i, name in enumerate(models.names)}

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            entropy, size = models.entropy(part.column("text"))
            at = np.flatnonzero(size)
            lang = part.column("lang").take(pa.array(at))
            own = np.array([place[x] for x in lang.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([lang, pa.array(entropy[at, own])], ["lang", "bits"])
    return run


def learn(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModels:
    """Learn from all documents that have a language and a text with letters. Without any, the
    result knows no language."""
    own = docs.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).dropna()
    counts = (own.mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")).toPandas())  # at most 2**24 rows a language
    models = LanguageModels(counts)
    if not models.names:
        return models
    # A hash of the text gives an order that a rerun repeats.
    keys = own.select(F.xxhash64("text").alias("key")).orderBy("key").limit(CALIBRATION_ROWS)
    highest = keys.agg(F.max("key")).first()[0]
    some = (own.where(F.xxhash64("text") <= highest).dropDuplicates(["text"])
            .mapInArrow(_entropies(models), "lang string, entropy array<double>, size long").where("size > 0").toPandas())
    place = {name: i for i, name in enumerate(models.names)}
    some = some[some.lang.isin(place)]
    if len(some):
        models.calibrate(np.stack(some.entropy), some["size"].to_numpy(), some.lang.map(place).to_numpy())
    limits = (own.mapInArrow(_own_bits(models), "lang string, bits double").groupBy("lang")
              .agg(F.percentile_approx("bits", ACCEPTED_SHARE, 10_000).alias("limit")).collect())  # one row a language
    for r in limits:
        models.limits[place[r.lang]] = r.limit
    return models


def _identify(models: LanguageModels):
    names = np.array([*models.names, UNKNOWN], object)

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            entropy, size = models.entropy(part.column("text"))
            best = entropy.argmin(axis=1)
            rows = np.arange(len(best))
            known = size > 0
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                 pa.array(np.where(known, models.scores(entropy, size)[rows, best], 0.0)),
                 pa.array(np.where(known, entropy[rows, best], np.nan)),
                 pa.array(known & (entropy[rows, best] <= models.limits[best]))],
                ["id", "lang_pred", "score", "bits", "accepted"])
    return run


def identify(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """The language of every whole text: ``lang_pred``, ``score`` (0 to 1), ``bits`` a symbol,
    and ``accepted``, false where even the best language explains the text badly.

    A null text or one without a letter is ``und`` with score 0, and so is every text if no
    language was learnt. Repeated rows stay. An empty table gives an empty result.
    """
    if not models.names:
        return docs.select(F.col(id_column).cast("long").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(float("nan")).alias("bits"), F.lit(False).alias("accepted"))
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return (own.mapInArrow(_identify(models), "id long, lang_pred string, score double, bits double, accepted boolean")
            .withColumnRenamed("id", id_column))
