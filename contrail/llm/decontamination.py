"""Finding benchmark items in training documents: BM25 retrieval with block-max pruning.

Test items are the indexed texts, and every passage of every document is a query. An item's
BM25 weights are scaled so that its own text scores 1; a passage must reach ``MIN_SCORE``.

* Only the rarest terms of each item, ``RARE_SHARE`` of its weight, are looked up everywhere.
  The common ones can add no more than the rest, so a passage goes on only if its rare terms
  bring an item within that of the threshold.
* Items stand in blocks that know each term's largest weight. A block whose sum over the
  passage's terms stays below the threshold is skipped; the others are scored exactly.
* What remains is verified: the passage must hold most words of the item's question and most
  of its answer, and share five words in a row with it. An item of fewer words must stand in
  it as a whole.

Passages overlap by half and are twice as long as the longest item, so an item always lies
whole within one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.tables import saved

MIN_SCORE, MIN_OVERLAP, RARE_SHARE = 0.6, 0.8, 0.8
BLOCK_ITEMS = 64
K1, B = 1.2, 0.75
#: Items are broadcast in parts of about this much text.
PART_BYTES = 8 << 20

_FOUND = "doc long, item long, score double, question double, answer double"


def split_item(item: str) -> tuple[str, str]:
    """Question and answer: what follows the last question mark, or else the last sentence,
    is the answer. An item of one sentence is both."""
    body = item.strip().rstrip(".!?")
    for mark in ("?", ".", "!", "\n"):
        head, found, tail = body.rpartition(mark)
        if found and len(text.word_hashes(tail)) and len(text.word_hashes(head)):
            return head, tail
    return item, item


class ItemIndex:
    """An inverted index of test items with block maxima."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = text.words(pa.array(texts, pa.string()))
        counts = np.bincount(words.doc, minlength=len(ids))
        self.ids = np.array(ids, np.int64)
        self.longest = int(counts.max())
        pair, tf = np.unique(np.stack([words.hash, words.doc.astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, term = np.unique(pair[0], return_inverse=True)
        item = pair[1].astype(np.int64)
        df = np.bincount(term)
        idf = np.log1p((len(ids) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * counts[item] / counts.mean()))
        weight /= np.bincount(item, weight, len(ids))[item]
        # Postings by term.
        self.item, self.weight = item, weight
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        blocks = -(-len(ids) // BLOCK_ITEMS)
        self.most = np.zeros((len(self.terms), blocks), np.float32)
        np.maximum.at(self.most, (term, item // BLOCK_ITEMS), weight)
        # Rare terms of each item: of few items, and long, hence rare in documents as well.
        length = np.zeros(len(self.terms), np.int64)
        length[np.searchsorted(self.terms, words.hash)] = words.end - words.first
        order = np.lexsort((term, -length[term], df[term] > 1, item))
        upto = np.cumsum(weight[order])
        start = np.searchsorted(item[order], np.arange(len(ids)))
        before = upto - weight[order] - (upto - weight[order])[start][item[order]]
        chosen = order[before <= RARE_SHARE]
        self.common = 1 - np.bincount(item[chosen], weight[chosen], len(ids))
        self.rare = text.HashSet(self.terms[term[chosen]])
        # Postings of the rare terms, by their place in the set.
        chosen = chosen[np.argsort(term[chosen], kind="stable")]
        self.rare_item, self.rare_weight = item[chosen], weight[chosen]
        self.rare_first = np.searchsorted(self.terms[term[chosen]], np.append(self.rare.keys, np.uint64(2**64 - 1)))
        self.parts = [tuple(np.unique(text.word_hashes(x)) for x in split_item(t)) for t in texts]
        self.run_words = np.minimum(counts, text.SHINGLE_WORDS)
        self.runs = [self._runs(text.word_hashes(t), n) for t, n in zip(texts, self.run_words)]

    @staticmethod
    def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
        return text.shingles(np.zeros(len(hashes), np.int64), hashes, size)[1]

    def passages(self, doc: np.ndarray, half: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Documents and passages that may hold an item, from the places of rare terms.

        ``half`` numbers the half-overlapping pieces of a document; passage k is k and k + 1.
        """
        count = self.rare_first[rare + 1] - self.rare_first[rare]
        at = np.repeat(self.rare_first[rare] - np.cumsum(count) + count, count) + np.arange(count.sum())
        halves = int(half.max(initial=0)) + 3
        key = (np.repeat(doc, count) * len(self.ids) + self.rare_item[at]) * halves + np.repeat(half, count) + 1
        key, group = np.unique(key, return_inverse=True)
        weight = np.bincount(group, self.rare_weight[at], len(key))
        found = []
        for shift in (1, -1):  # the passage that begins here, and the one that ends here
            other = np.minimum(np.searchsorted(key, key + shift), len(key) - 1)
            both = weight + np.where(key[other] == key + shift, weight[other], 0) if len(key) else weight
            enough = both + self.common[key // halves % len(self.ids)] >= MIN_SCORE - 1e-6
            found.append(np.stack([key // halves // len(self.ids), np.maximum(key % halves - 1 - (shift < 0), 0)])[:, enough])
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def search(self, passage: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
        """Verified items of one passage of word hashes: number, score, overlaps."""
        own = np.unique(passage)
        term = np.searchsorted(self.terms, own)
        term = term[self.terms[np.minimum(term, len(self.terms) - 1)] == own] if len(self.terms) else term[:0]
        blocks = self.most[term].sum(axis=0) >= MIN_SCORE - 1e-6
        if not blocks.any():
            return
        at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in term])
        at = at[blocks[self.item[at] // BLOCK_ITEMS]]
        score = np.bincount(self.item[at], self.weight[at], len(self.ids))
        runs = {}
        for i in np.flatnonzero(score >= MIN_SCORE - 1e-6):
            question, answer = (np.isin(part, own).mean() for part in self.parts[i])
            if min(question, answer) >= MIN_OVERLAP:
                size = int(self.run_words[i])
                if size not in runs:
                    runs[size] = self._runs(passage, size)
                if np.isin(self.runs[i], runs[size]).any():
                    yield i, float(score[i]), float(question), float(answer)


def _search(index: ItemIndex):
    step = index.longest

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            w = text.words(part.column("text"))
            at, rare = index.rare.find(w.hash)
            start = np.searchsorted(w.doc, np.arange(part.num_rows + 1))
            # Passage k of a document has its words from k * step on, 2 * step of them.
            passages = index.passages(w.doc[at], (at - start[w.doc[at]]) // step, rare)
            ids = part.column("id").to_numpy(zero_copy_only=False)
            rows = []
            for doc, k in passages.T:
                a = start[doc] + k * step
                rows += [(ids[doc], index.ids[i], *rest)
                         for i, *rest in index.search(w.hash[a:min(a + 2 * step, start[doc + 1])])]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                ["doc", "item", "score", "question", "answer"])
    return run


def benchmark_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Which documents hold which test items: ``id_column``, ``item_id``, the best passage's
    ``score``, ``question_overlap`` and ``answer_overlap``.

    Items without words, null texts and rows without an id match nothing. Repeated items are
    found one by one. An empty table on either side gives an empty result. Items are searched in
    parts of bounded size; each part reads the documents once.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    tests = saved(items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
                  .where("text is not null and id is not null"), "items")
    parts = int(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for part in range(parts):
        rows = [r for r in tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
                if len(text.word_hashes(r.text))]
        if rows:
            index = ItemIndex([r.id for r in rows], [r.text for r in rows])
            found = found.unionByName(own.mapInArrow(_search(index), _FOUND))
    best = found.groupBy("doc", "item").agg(F.max(F.struct("score", "question", "answer")).alias("best"))
    return best.select(F.col("doc").alias(id_column), F.col("item").alias("item_id"), "best.score",
                       F.col("best.question").alias("question_overlap"), F.col("best.answer").alias("answer_overlap"))


def without_benchmark(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Keep the documents that hold no test item."""
    found = benchmark_matches(docs, items, id_column, text_column).select(id_column).distinct()
    return docs.join(found, id_column, "left_anti")
