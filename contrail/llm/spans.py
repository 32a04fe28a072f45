"""Texts as sequences of numbered distinct spans.

A block of documents repeats most of its words. Work that depends on a word alone is done once
for each distinct one; the documents keep only which word stands where.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from contrail.llm import text

#: Documents are worked through in blocks of about so much text; a longer one is its own block.
BLOCK_BYTES = 1 << 24
_STEP = 1 << 18


class Spans(NamedTuple):
    """``values``: the distinct spans, most frequent first; ``number``: which one stands at
    each place; ``counts``: how many spans each text has."""
    values: pa.Array
    number: np.ndarray
    counts: np.ndarray


def before_word(near: np.ndarray) -> np.ndarray:
    """Where a blank follows a visible ASCII sign: places between neighbouring bytes."""
    return (near[1:] == 32) & (near[:-1] > 32) & (near[:-1] < 127)


def windows(data: np.ndarray, may_cut: Callable[[np.ndarray], np.ndarray] = before_word,
            size: int = text.CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut text where ``may_cut`` allows it, into parts of about ``size`` bytes."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data):
            places = np.flatnonzero(may_cut(data[end - 1:end + size]))
            if len(places):
                end += int(places[0])
                break
            end += size
        yield start, min(end, len(data))
        start = end


def gather(data: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``data[first:first + count]`` of every pair, one after the other."""
    parts = [data[:0]]
    for a in range(0, len(first), _STEP):
        n = count[a:a + _STEP]
        ends = np.cumsum(n)
        if len(n):
            parts.append(data[np.repeat(first[a:a + _STEP] - ends + n, n) + np.arange(ends[-1])])
    return np.concatenate(parts)


def strings(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts ``data[first:end]``."""
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(end - first)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(gather(data, first, end - first)))


def binaries(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut an array into values of ``counts`` elements each, as binary."""
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)]) * data.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``block`` after the other, from batches sorted by it."""
    held, last = [], None
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and block[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                last = block[a]
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def distinct_spans(column: pa.Array, cut: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Spans:
    """Cut all texts into spans. ``cut`` takes code points and where texts begin among them,
    and returns where spans begin. It must always begin one at a blank after a visible sign,
    whatever stands before: there long texts are divided."""
    data, offsets = text.utf8(column)
    keys, values, numbers, known = [np.zeros(0, np.uint64)], [pa.array([], pa.string())], [np.zeros(0, np.int32)], 0
    counts = np.zeros(len(column), np.int64)
    for a, b in windows(data):
        part = data[a:b]
        edges = np.unique(np.concatenate([[0, b - a], offsets[(offsets > a) & (offsets < b)] - a]))
        lead = np.append(np.flatnonzero((part & 0xC0) != 0x80), b - a)
        symbols = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        start = cut(symbols, np.searchsorted(lead, edges))
        end = np.append(start[1:], len(symbols))[:len(start)]
        key, one, back = np.unique(text.span_hash(symbols, start, end), return_index=True, return_inverse=True)
        keys.append(key)
        values.append(strings(part, lead[start[one]], lead[end[one]]))
        numbers.append((back + known).astype(np.int32))
        known += len(key)
        counts += np.diff(np.searchsorted(lead[start] + a, offsets))
    _, one, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    number = back.astype(np.int32)[np.concatenate(numbers)]
    order = np.argsort(-np.bincount(number, minlength=len(one)), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return Spans(pa.concat_arrays(values).take(pa.array(one[order])), place[number], counts)
