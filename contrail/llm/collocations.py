"""Phrases whose words stand together more often than chance, for each language.

A phrase can only be frequent if each of its word pairs is, so the texts are read twice:

1. Words and word pairs are counted. Of the frequent pairs, a bitmap of bounded size is made.
2. Phrases of two and more words are counted where the bitmap has all their pairs. It may hold
   a few others too, so the counts are exact and nothing frequent is missed.

Each task counts in a :class:`~contrail.llm.phrase_trie.PhraseTrie`; Spark merges the runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.phrase_trie import PhraseTrie
from contrail.llm.spans import gather, strings, windows
from contrail.llm.tables import saved

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2_000
#: A phrase is dropped for a longer one that has at least this share of its occurrences.
COVERED_PERCENT = 100
#: Bits for each frequent pair, and most bits of the bitmap (64 MB). Beyond about 100 million
#: frequent pairs it lets more infrequent phrases through, which are counted and then dropped.
PAIR_BITS, MAX_BITS = 32, 29

_BYTES = np.arange(256)
ENDS_PIECE = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\v\f\r"])
IS_BLANK = np.isin(_BYTES, [9, 32])


class Words(NamedTuple):
    """The words of a window, written with one blank between them in ``data``."""
    data: np.ndarray
    first: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    lang: np.ndarray
    joined: np.ndarray  # whether the next word belongs to the same piece


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """Windows of whole pieces, and the names of the languages."""
    for part in text.chunks(batches, "text"):
        coded = part.column("lang").dictionary_encode()
        names, edges = text.utf8(coded.dictionary)
        salt = text.mix(text.span_hash(names, edges[:-1], edges[1:]), 3)
        data, offsets = text.utf8(part.column("text"))
        for a, b in windows(data, lambda near: ENDS_PIECE[near[:-1]]):
            own = text.LOWER[data[a:b]]
            inside = np.unique(np.concatenate([[0, b - a], offsets[(offsets > a) & (offsets < b)] - a]))
            first, end = text.runs(~(ENDS_PIECE | IS_BLANK)[own], inside)
            if not len(first):
                continue
            doc = np.searchsorted(offsets, first + a, side="right") - 1
            breaks = np.cumsum(ENDS_PIECE[own])[first]
            joined = np.append((breaks[1:] == breaks[:-1]) & (doc[1:] == doc[:-1]), False)
            lang = coded.indices.to_numpy()[doc]
            hashes = text.mix(text.span_hash(own, first, end) + salt[lang])
            size = end - first + 1
            written = gather(np.append(own, np.uint8(32)), first, size)
            ends = np.cumsum(size)
            written[ends - 1] = 32
            yield Words(written, ends - size, ends - 1, hashes, lang, joined), coded.dictionary


def _phrases(words: Words, names: pa.Array, at: np.ndarray, key: np.ndarray, length: int):
    """Distinct phrases of ``length`` words that begin at ``at``: first word, key, count and text,
    the language in front."""
    key, one, n = np.unique(key[at], return_index=True, return_counts=True)
    at = at[one]
    phrase = strings(words.data, words.first[at], words.end[at + length - 1])
    return words.hash[at], key, n, pc.binary_join_element_wise(names.take(pa.array(words.lang[at])), phrase, "\n")


def _next(key: np.ndarray, words: Words, length: int) -> np.ndarray:
    """Keys of phrases of ``length`` words from those one word shorter."""
    return text.mix(key + text.mix(np.append(words.hash[length - 1:], np.zeros(length - 1, np.uint64)), length))


def _runs(runs: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for _, key, n, texts in runs:
        pairs = texts is None
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(key), pa.string()) if pairs else texts,
             pa.array(key.view(np.int64) if pairs else np.zeros(len(key), np.int64)), pa.array(n)], ["phrase", "key", "n"])


@text.task
def _words_and_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, as text, of word pairs, by key, and of all words of a language."""
    single, pairs, totals = PhraseTrie(), PhraseTrie(), {}
    for words, names in _words(batches):
        for i, n in enumerate(np.bincount(words.lang, minlength=len(names)).tolist()):
            totals[names[i].as_py()] = totals.get(names[i].as_py(), 0) + n
        yield from _runs(single.add(*_phrases(words, names, np.arange(len(words.hash)), words.hash, 1)))
        key, one, n = np.unique(_next(words.hash, words, 2)[words.joined], return_index=True, return_counts=True)
        yield from _runs(pairs.add(words.hash[words.joined][one], key, n))
    yield from _runs(single.rest())
    yield from _runs(pairs.rest())
    yield pa.RecordBatch.from_arrays(
        [pa.array([f"{name}\n" for name in totals], pa.string()), pa.array([0] * len(totals), pa.int64()),
         pa.array(list(totals.values()), pa.int64())], ["phrase", "key", "n"])


def _longer(bitmap: np.ndarray, most: int):
    """Counts of phrases of 2 to ``most`` words whose pairs are all in the bitmap."""
    mask = np.uint64(len(bitmap) * 64 - 1)

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for words, names in _words(batches):
            key = _next(words.hash, words, 2)
            slot = key & mask
            pair = words.joined & (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1)
            whole = pair
            for length in range(2, most + 1):
                if length > 2:
                    key = _next(key, words, length)
                    whole = whole & np.append(pair[length - 2:], np.zeros(length - 2, bool))
                at = np.flatnonzero(whole)
                if not len(at):
                    break
                yield from _runs(trie.add(*_phrases(words, names, at, key, length)))
        yield from _runs(trie.rest())
    return run


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap that has the lowest bits of every key."""
    bits = min(max((keys.count() * PAIR_BITS).bit_length(), 16), MAX_BITS)
    slot = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    rows = (keys.select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, cast(key & 63 as int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())  # at most 2**23 rows
    found = np.zeros(1 << bits - 6, np.uint64)
    found[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, text_column: str = "text",
                  lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``max_words`` words that occur at least ``min_count`` times (``lang``,
    ``phrase``, ``n``), and the number of words of every language (``lang``, ``n``)."""
    own = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"))
    rows = "phrase string, key long, n long"
    counted = saved(own.mapInArrow(_words_and_pairs, rows).groupBy("phrase", "key").agg(F.sum("n").alias("n"))
                    .where((F.col("n") >= min_count) | F.col("phrase").endswith("\n")), "words")
    bitmap = _bitmap(counted.where("phrase is null").select("key"))
    longer = (own.mapInArrow(_longer(bitmap, max_words), rows).groupBy("phrase").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= min_count))
    phrase = F.substring_index("phrase", "\n", -1)
    lang = F.expr("left(phrase, length(phrase) - length(substring_index(phrase, '\n', -1)) - 1)")
    named = saved(counted.where("phrase is not null").select("phrase", "n").unionByName(longer)
                  .select(lang.alias("lang"), phrase.alias("phrase"), "n"), "phrases")
    return named.where("phrase != ''"), named.where("phrase = ''").select("lang", "n")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` the words of
    the language. The score is 1000 a n / (l r), rounded down, of the cut where it is lowest; of
    equal ones the first counts. A phrase within a longer one that has at least
    ``covered_percent`` of its occurrences is left out. Ties go by ``a``, then by phrase.

    ASCII letters are compared in lower case. Words don't join over punctuation or line ends.
    A null language is ``und``; null and empty texts have no words. Repeated rows count each
    time. An empty table gives an empty result.
    """
    known, totals = phrase_counts(docs, min_count, max_words, text_column, lang_column)
    known = known.withColumn("words", F.split("phrase", " "))
    long_ = known.where(F.size("words") > 1).withColumnRenamed("n", "a")
    part = lambda name: known.select("lang", F.col("phrase").alias(f"part_{name}"), F.col("n").alias(name))
    cuts = (long_.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("part_l"),
                    F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("part_r")))
    whole = lambda name: f"cast({name} as decimal(18, 0))"
    scored = (cuts.join(part("l"), ["lang", "part_l"]).join(part("r"), ["lang", "part_r"]).join(totals, "lang")
              .withColumn("score", F.expr(f"(1000 * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')})"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), "
                   "i -> array_join(slice(words, i, m), ' '))))")
    covers = (long_.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
