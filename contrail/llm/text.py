"""Vectorised text handling for Arrow batches: words, spans, hashes and shingles.

All functions work on the UTF-8 bytes of many texts at once, so a task never loops over
words in Python. A word is a run of ASCII letters, digits and non-ASCII characters, compared
in lower case. Null texts count as empty.
"""

from __future__ import annotations

import ctypes
import functools
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

HASH_BLOCK = 1 << 18


def _powers(base: int) -> np.ndarray:
    steps = np.full(HASH_BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS, _INVERSE_POWERS = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
SHINGLE_WORDS = 5

OTHER, LETTER, DIGIT, SPACE = range(4)
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
           0x205F, 0x3000]


@functools.cache
def symbol_kinds() -> np.ndarray:
    """The kind of every Unicode code point."""
    kinds = np.array([{"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(0x110000)], np.uint8)
    kinds[_SPACES] = SPACE
    return kinds


def _trim() -> None:
    """Hand freed memory back to the system, as far as the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def task(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Mark what a Python worker runs as a task. The worker lives on after it, beside the workers
    of other stages, so it gives back the memory that the task no longer needs."""
    @functools.wraps(run)
    def tidy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            _trim()
    return tidy


class Words(NamedTuple):
    """Words of many texts in order: text number, hash, first byte and end byte of each."""
    doc: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    end: np.ndarray


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text (a longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts (one more entry: the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def utf8_bytes(column: pa.Array) -> np.ndarray:
    """The bytes of all values of a binary column, one after the other."""
    column = column.cast(pa.large_binary())
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The Unicode code points of all texts and where each text starts."""
    data, offsets = utf8(column)
    letters = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), letters[offsets]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = x.astype(np.uint64) + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hash(symbols: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``symbols[first:end]`` for every span, equal wherever a span stands.

    Spans are in order and don't overlap. A polynomial over a block of symbols gives each
    span's sum as a difference of two prefix sums; the inverse power moves it to position 0.
    """
    total = np.zeros(len(first), np.uint64)
    at = 0
    while at < len(first):
        a = int(first[at])
        to = int(np.searchsorted(end, a + HASH_BLOCK, side="right"))
        if to > at:
            b = int(end[to - 1])
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum((symbols[a:b].astype(np.uint64) + np.uint64(1)) * _POWERS[:b - a], out=sums[1:])
            total[at:to] = (sums[end[at:to] - a] - sums[first[at:to] - a]) * _INVERSE_POWERS[first[at:to] - a]
        else:  # a span longer than a block
            to = at + 1
            for n, b in enumerate(range(a, int(end[at]), HASH_BLOCK)):
                part = symbols[b:min(b + HASH_BLOCK, int(end[at]))].astype(np.uint64) + np.uint64(1)
                moved = np.array([pow(_BASE, n * HASH_BLOCK, 1 << 64)], np.uint64)
                total[at:to] += moved * (part * _POWERS[:len(part)]).sum(dtype=np.uint64)
        at = to
    return mix(total + (end - first).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values that don't cross a text's start."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    return (np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge)))


def words(column: pa.Array, fold: bool = True) -> Words:
    """All words of all texts. ``fold`` also lowers the case of letters beyond ASCII."""
    column = pc.utf8_lower(column) if fold else column
    data, offsets = utf8(column)
    first, end = runs(IS_WORD[data], offsets)
    counts = np.diff(np.searchsorted(first, offsets))
    return Words(np.repeat(np.arange(len(counts)), counts), span_hash(LOWER[data], first, end),
                 first, end)


def word_hashes(text: str) -> np.ndarray:
    """The hashes of one text's words, in order."""
    return words(pa.array([text])).hash


def shingles(doc: np.ndarray, hashes: np.ndarray,
             size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words; a shorter text has one, of all
    its words."""
    n = len(doc)
    if not n:
        return doc, hashes
    same = np.ones(n, bool)
    total = mix(hashes)
    for j in range(1, size):
        same = np.zeros(n, bool)
        same[:n - j] = doc[j:] == doc[:n - j]
        total[:n - j][same[:n - j]] += mix(hashes[j:], j)[same[:n - j]]
    first = np.ones(n, bool)
    first[1:] = doc[1:] != doc[:-1]
    keep = same | first
    return doc[keep], mix(total[keep])


class HashSet:
    """Sorted distinct hashes with a bitmap in front, for looking up very many words."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes.astype(np.uint64))
        bits = max(16, int(np.ceil(np.log2(max(len(self.keys), 1) * 64))))
        self.mask = np.uint64((1 << bits) - 1)
        self.filter = np.zeros(1 << bits, bool)
        self.filter[self.keys & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the set, and their indexes in ``keys``."""
        at = np.flatnonzero(self.filter[hashes & self.mask])
        if not len(self.keys):
            return at[:0], at[:0]
        index = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[index] == hashes[at]
        return at[hit], index[hit]
