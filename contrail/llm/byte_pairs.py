"""Byte-level byte-pair encoding of a corpus, in which every distinct word is encoded once.

1. Texts are cut by the standard byte-level pattern into words, whose order is kept by block of
   documents.
2. The distinct words of all blocks meet in one shuffle, sorted, so each is encoded once and
   its ids go back to every block that holds it.
3. A block puts the ids in the places of its words.

A frequent word has one row for each block, not for each place, so no key is hot.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.pieces import piece_starts
from contrail.llm.spans import BLOCK_BYTES, binaries, blocks_of, distinct_spans, gather
from contrail.llm.token_files import control_bytes, pack, unpack

#: A block has one row that describes it, numbered 0, and others with the ids of its words.
_ROWS = "block long, number int, parts array<binary>"
#: Encoded words are sorted into their blocks so many at a time.
WORDS_AT_ONCE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a line holds a token in Base64 and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Blocks of documents: key, ids, spans. The key follows from the content, so a block has
    the same one whenever it is read."""
    for part in text.chunks(batches, "text", BLOCK_BYTES):
        spans = distinct_spans(part.column("text"), piece_starts)
        ids = part.column("id")
        content = text.mix(np.cumsum(text.mix(spans.number)) if len(spans.number) else np.zeros(1, np.uint64), 1)[-1:]
        known = ids.fill_null(-1).to_numpy(zero_copy_only=False)
        key = text.mix(content + np.cumsum(text.mix(known, 2) * (np.arange(len(known), dtype=np.uint64) + np.uint64(1)))[-1:])
        yield int(key.view(np.int64)[0]), ids, spans


@text.task
def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, _, spans in _blocks(batches):
        n = len(spans.values)
        yield pa.RecordBatch.from_arrays(
            [spans.values, pa.array(np.full(n, key)), pa.array(np.arange(n, dtype=np.int32))], ["word", "block", "number"])


def _packed(numbers: np.ndarray) -> list[bytes]:
    data, size, _ = pack(numbers)
    return [control_bytes(size), data.tobytes()]


def _rows(blocks: np.ndarray, number: int, parts: list[list[bytes]]) -> pa.RecordBatch:
    """Rows of blocks. Frequent words have low numbers, which entropy coding shortens further."""
    small = zstandard.ZstdCompressor()
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks, pa.int64()), pa.array([number] * len(parts), pa.int32()),
         pa.array([[small.compress(x) for x in row] for row in parts], pa.list_(pa.binary()))],
        ["block", "number", "parts"])


@text.task
def _order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which word stands where in a block, and whose words they are."""
    for key, ids, spans in _blocks(batches):
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        parts = [np.array([len(spans.values)]), spans.counts, ids.fill_null(0).to_numpy(), known]
        yield _rows([key], 0, [[*_packed(spans.number), *(x.tobytes() for x in parts)]])


def _encode(ranks: dict[bytes, int]):
    """Sorted words to the ids of each block's words. Words that follow one another here go back
    to a block together, packed, which takes far less room than a row for each."""
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        held, n = [], 0
        for batch in batches:
            distinct = batch.column("word").dictionary_encode()
            lists = [words.encode_ordinary(w) for w in distinct.dictionary.to_pylist()]
            count = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter(itertools.chain.from_iterable(lists), np.uint32, int(count.sum()))
            which = distinct.indices.to_numpy()
            held.append((batch.column("block").to_numpy(), batch.column("number").to_numpy(), count[which],
                         gather(ids, (np.cumsum(count) - count)[which], count[which])))
            n += len(which)
            if n >= WORDS_AT_ONCE:
                yield _by_block(held)
                held, n = [], 0
        if n:
            yield _by_block(held)
    return run


def _by_block(held: list[tuple]) -> pa.RecordBatch:
    block, number, count, ids = map(np.concatenate, zip(*held))
    order = np.lexsort((number, block))
    first = (np.cumsum(count) - count)[order]
    block, number, count = block[order], number[order], count[order]
    cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    parts = []
    for a, b in zip(cuts, np.append(cuts[1:], len(block))):
        own = gather(ids, first[a:b], count[a:b])
        steps = np.diff(number[a:b], prepend=0)
        parts.append([np.array([b - a, len(own)]).tobytes(), *_packed(steps), *_packed(count[a:b]), *_packed(own)])
    return _rows(block[cuts], 1, parts)


@text.task
def _assembled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in blocks_of(batches):
        yield from _assemble(rows)


def _assemble(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """One block, sorted by number: the ids of its words to the ids of its documents."""
    parts = rows.column("parts").combine_chunks()
    whole = zstandard.ZstdDecompressor()
    value = lambda row, i, kind=np.uint8: np.frombuffer(whole.decompress(parts[row][i].as_buffer()), kind)
    times = int((rows.column("number").to_numpy() == 0).sum())
    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))]
    for row in range(times, len(parts)):
        n, n_ids = value(row, 0, np.int64)
        held.append((np.cumsum(unpack(value(row, 1), value(row, 2), n)).astype(np.int64),
                     unpack(value(row, 3), value(row, 4), n).astype(np.int64), unpack(value(row, 5), value(row, 6), n_ids)))
    number, count, tokens = map(np.concatenate, zip(*held))
    _, one = np.unique(number, return_index=True)
    if not times or value(0, 2, np.int64)[0] != len(one):
        raise RuntimeError("the documents changed between two reads; save them first")
    first, count = (np.cumsum(count) - count)[one], count[one]
    sizes = value(0, 3, np.int64)
    order = unpack(value(0, 0), value(0, 1), int(sizes.sum()))
    length = count[order]
    before = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
    edges = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    found = pa.RecordBatch.from_arrays(
        [pa.array(value(0, 4, np.int64), mask=value(0, 5, bool) == 0),
         binaries(gather(tokens, first[order], length), np.diff(before[edges]))], ["id", "ids"])
    for _ in range(times):  # a block that occurs several times has one key
        yield found


def encode(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text as ``ids``: token ids as little-endian unsigned 32-bit integers.

    ``ranks_file`` lists a byte-level vocabulary by rank. There are no special tokens: their
    strings are plain text. A null or empty text has no ids. Repeated rows and rows without an
    id stay. An empty table gives an empty result. ``docs`` is read twice and must give the
    same rows in the same order, as files do.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    words = (own.mapInArrow(_words, "word string, block long, number int")
             .repartition("word").sortWithinPartitions("word")
             .mapInArrow(_encode(read_ranks(ranks_file)), _ROWS))
    return (words.unionByName(own.mapInArrow(_order, _ROWS))
            .repartition("block").sortWithinPartitions("block", "number")
            .mapInArrow(_assembled, "id long, ids binary").withColumnRenamed("id", id_column))


def _decode(ranks: dict[bytes, int]):
    tokens = sorted(ranks, key=ranks.get)
    place = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    place[[ranks[t] for t in tokens]] = np.arange(len(tokens))
    data = np.frombuffer(b"".join(tokens), np.uint8)
    size = np.fromiter(map(len, tokens), np.int64, len(tokens))
    first, size = (np.cumsum(size) - size)[place], size[place]

    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "ids"):
            ids = text.utf8_bytes(part.column("ids")).view(np.uint32)
            count = pc.fill_null(pc.binary_length(part.column("ids")), 0).to_numpy(zero_copy_only=False) // 4
            ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(size[ids])])
            edges = np.concatenate([np.zeros(1, np.int64), np.cumsum(count)])
            decoded = binaries(gather(data, first[ids], size[ids]), np.diff(ends[edges]))
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])
    return run


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, from the table of all tokens' bytes."""
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(_decode(read_ranks(ranks_file)), f"{kinds}, decoded binary")
