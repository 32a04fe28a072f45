"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

1. Texts are cut before the blank of every word, where tokens of both sides always end. The
   distinct words of a block of documents are tokenized once.
2. Tokens of both sides, sorted by their first byte, form groups that end where a token begins
   at or after the furthest end so far. Within a group, overlapping tokens are linked.
3. For every linked pair of ids, the documents that hold it are counted over the corpus, and
   the totals go back to the blocks, where each document sums them over its links.

A pair has at most one row for each block, so no key is hot.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.pieces import BYTE_SIGNS, PieceEncoder
from contrail.llm.spans import blocks_of, distinct_spans, gather
from contrail.llm.tables import saved
from contrail.llm.token_files import control_bytes, pack, unpack

_ROWS = "block long, number int, data binary, pair long, n long"
_STEP = 1 << 17
#: Words given to a tokenizer together, and bytes of text in a block.
WORDS_AT_ONCE, BLOCK_BYTES = 1 << 15, 1 << 23


def word_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and blanks that follow something other than white space."""
    start = np.zeros(len(symbols) + 1, bool)
    start[offsets] = True
    start[1:-1] |= (symbols[1:] == 32) & (text.symbol_kinds()[symbols[:-1]] != text.SPACE)
    return np.flatnonzero(start[:-1])


def _edges(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.first = np.cumsum(self.size) - self.size

    def of(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.data, self.first[ids], self.size[ids])


class Side(NamedTuple):
    """The tokens of many words: ids, first and end byte, and where each word's tokens begin."""
    ids: np.ndarray
    first: np.ndarray
    end: np.ndarray
    edges: np.ndarray


class Aligned(NamedTuple):
    """What is known of every word: tokens on both sides, groups, their text and its links."""
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    text_size: np.ndarray
    n_pairs: np.ndarray
    text: np.ndarray
    pairs: np.ndarray


class Aligner:
    """``definition`` is the JSON of a byte-level tokenizer, ``model`` a sentencepiece model."""

    def __init__(self, definition: str, model: bytes):
        self.a = PieceEncoder(definition)
        self.a.added = []  # the strings of special tokens are plain text
        byte = {chr(sign): i for i, sign in enumerate(BYTE_SIGNS.tolist())}
        vocabulary = self.a.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte[c] for c in token if c in byte)
        self.a_bytes = TokenBytes(tokens)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has tokens that span several words")
        self.b_bytes = TokenBytes([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                   for i, p in enumerate(pieces)])
        self.blank = self.b.piece_to_id("▁")

    def _side(self, ids: np.ndarray, counts: np.ndarray, known: TokenBytes) -> Side:
        ends = np.cumsum(known.size[ids])
        return Side(ids.astype(np.int64), ends - known.size[ids], ends, _edges(counts))

    def _pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the sentencepiece model, which puts the first blank before a text itself."""
        lists = self.b.encode([w[1:] for w in words.to_pylist()], num_threads=1)
        lists = [x or [self.blank] for x in lists]  # it gives nothing for a lone blank
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(counts.sum())), counts

    def tokens(self, words: pa.Array) -> tuple[Side, Side, np.ndarray]:
        """The tokens of all words, each of which begins with a blank, and which words both
        sides spell as they are."""
        a, b = self._side(*self.a.encode(words), self.a_bytes), self._side(*self._pieces(words), self.b_bytes)
        data, offsets = text.utf8(words)
        right = np.ones(len(words), bool)
        for side, known in ((a, self.a_bytes), (b, self.b_bytes)):
            right &= np.diff(_edges(side.end - side.first)[side.edges]) == np.diff(offsets)
        if right.all():
            for side, known in ((a, self.a_bytes), (b, self.b_bytes)):
                wrong = np.flatnonzero(known.of(side.ids) != data)
                right[np.searchsorted(offsets, wrong, side="right") - 1] = False
        return a, b, right

    def words(self, words: pa.Array) -> tuple[Aligned, np.ndarray]:
        """All words aligned, some at a time, and which of them both sides spell as they are."""
        parts, right = [], []
        for at in range(0, max(len(words), 1), WORDS_AT_ONCE):
            a, b, spelt = self.tokens(words.slice(at, WORDS_AT_ONCE))
            parts.append(self.align(a, b))
            right.append(spelt)
        return Aligned(*map(np.concatenate, zip(*parts))), np.concatenate(right)

    def align(self, a: Side, b: Side) -> Aligned:
        first, end = np.append(a.first, b.first), np.append(a.end, b.end)
        of_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
        order = np.lexsort((of_b, first))
        reached = np.maximum.accumulate(end[order])
        opens = np.append(True, first[order][1:] >= reached[:-1])[:len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1
        # The groups as text: ids of A, a bar, ids of B, a semicolon.
        turn = np.lexsort((first, of_b, group))
        last = np.append(group[turn][1:] != group[turn][:-1], True)[:len(turn)]
        bar = np.append(of_b[turn][1:] != of_b[turn][:-1], True)[:len(turn)]
        signs = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 2, np.where(bar, 1, 0))))
        written = pc.binary_join_element_wise(pc.cast(pa.array(np.append(a.ids, b.ids)[turn]), pa.string()), signs, "")
        data, offsets = text.utf8(written)
        # A token of A overlaps those of B that end after its start and start before its end.
        low = np.searchsorted(b.end, a.first, side="right")
        n = np.searchsorted(b.first, a.end) - low
        links = _edges(n)
        partner = np.repeat(low - links[:-1], n) + np.arange(links[-1])
        pairs = np.repeat(a.ids, n) * len(self.b_bytes.size) + b.ids[partner]
        words = a.edges + b.edges
        return Aligned(np.diff(a.edges), np.diff(b.edges), np.diff(_edges(opens)[words]),
                       np.diff(offsets[words]), np.diff(links[a.edges]), data, pairs)


def _aligned(definition: str, model: bytes):
    """Documents to rows of blocks: what is known of each document, then the pairs it links."""
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        for part in text.chunks(batches, "text", BLOCK_BYTES):
            column = part.column("text")
            column = pc.if_else(pc.fill_null(pc.greater(pc.binary_length(column), 0), False),
                                pc.binary_join_element_wise("", column, " "), "")
            while True:
                spans = distinct_spans(column, word_starts)
                words, right = aligner.words(spans.values)
                if right.all():
                    break
                edges = _edges(~right[spans.number])[_edges(spans.counts)]
                column = pc.if_else(pa.array(np.diff(edges) > 0), "", column)
            yield from _block(part.column("id"), spans, words)
    return run


def _block(ids: pa.Array, spans, words: Aligned) -> Iterator[pa.RecordBatch]:
    edges = _edges(spans.counts)
    total = lambda values: np.diff(_edges(values[spans.number])[edges])
    pair, local = np.unique(words.pairs, return_inverse=True)
    first_pair, first_byte = _edges(words.n_pairs), _edges(words.text_size)
    holders, hashes = np.zeros(len(pair), np.int64), []
    for i in range(len(ids)):
        held = spans.number[edges[i]:edges[i + 1]]
        digest = hashlib.sha256()
        for at in range(0, len(held), _STEP):
            own = held[at:at + _STEP]
            written = gather(words.text, first_byte[own], words.text_size[own])
            digest.update(written if at + _STEP < len(held) else written[:-1])
        hashes.append(digest.hexdigest() if len(held) else "")
        own = np.unique(held)
        holders[np.unique(gather(local, first_pair[own], words.n_pairs[own]))] += 1
    data, width, _ = pack(spans.number)
    linked, linked_width, _ = pack(local)
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    parts = [data, control_bytes(width), linked, control_bytes(linked_width), words.n_pairs, spans.counts,
             ids.fill_null(0).to_numpy(), known, total(words.n_a), total(words.n_b), total(words.n_groups),
             total(words.n_pairs), "\n".join(hashes).encode()]
    key = int.from_bytes(hashlib.sha256(b"".join(map(bytes, parts))).digest()[:8], "little", signed=True)
    n = len(parts) + len(pair)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, key)), pa.array(np.arange(-len(parts), len(pair)), pa.int32()),
         pa.array([*map(bytes, parts), *[b""] * len(pair)], pa.binary()),
         pa.array(np.append(np.full(len(parts), -1), pair)), pa.array(np.append(np.zeros(len(parts), np.int64), holders))],
        ["block", "number", "data", "pair", "n"])


@text.task
def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the corpus-wide totals of their pairs to one row for each document."""
    for rows in blocks_of(batches):
        number = rows.column("number").to_numpy()
        _, first, times = np.unique(number, return_index=True, return_counts=True)
        cut = int((number[first] < 0).sum())
        data = rows.column("data").combine_chunks().take(pa.array(first[:cut]))
        value = lambda i, kind=np.int64: np.frombuffer(data[i].as_buffer(), kind)
        total = rows.column("total").to_numpy()[first[cut:]]
        best = rows.column("best").to_numpy()[first[cut:]]
        n_pairs, counts = value(4), value(5)
        order = unpack(value(1, np.uint8), value(0, np.uint8), int(counts.sum()))
        local = unpack(value(3, np.uint8), value(2, np.uint8), int(n_pairs.sum()))
        by_word = lambda values: np.diff(_edges(values[local])[_edges(n_pairs)])
        by_doc = lambda values: pa.array(np.diff(_edges(by_word(values)[order])[_edges(counts)]))
        hashes = data[12].as_py().decode().split("\n") if len(counts) else []
        found = pa.RecordBatch.from_arrays(
            [pa.array(value(6), mask=value(7, bool) == 0), *(pa.array(value(i)) for i in (8, 9, 10, 11)),
             by_doc(best.astype(np.int64)), by_doc(total), pa.array(hashes, pa.string())],
            ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
        for _ in range(times[0]):  # a block that occurs several times has one key
            yield found


def align(docs: DataFrame, a_file: str, b_file: str, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Align the tokens of every whole text, written after a blank, on two sides.

    ``a_file`` is the JSON file of a byte-level tokenizer, ``b_file`` a sentencepiece model that
    puts a blank before texts. Returns for each document the tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is held by as many documents as any
    pair of its A id), ``count_sum`` (documents that hold the pair, over all links) and
    ``groups_sha256``, the hash of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a side doesn't spell byte for byte, have zeros and ''.
    Repeated rows and rows without an id stay, each counted as a document. An empty table gives
    an empty result.
    """
    with open(a_file, encoding="utf-8") as file:
        definition = file.read()
    with open(b_file, "rb") as file:
        model = file.read()
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = saved(own.mapInArrow(_aligned(definition, model), _ROWS), "aligned")
    pairs = rows.where("number >= 0").select("block", "number", "pair", "n")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    of_a = totals.withColumn("a", F.expr(f"pair div {width}"))
    most = of_a.groupBy("a").agg(F.max("total").alias("most"))
    marked = of_a.join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    back = pairs.join(marked, "pair").select("block", "number", F.lit(b"").alias("data"), "total", "best")
    parts = rows.where("number < 0").select("block", "number", "data", F.lit(0).cast("long").alias("total"), F.lit(False).alias("best"))
    return (back.unionByName(parts).repartition("block").sortWithinPartitions("block", "number")
            .mapInArrow(_summed, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                 "count_sum long, groups_sha256 string").withColumnRenamed("id", id_column))
