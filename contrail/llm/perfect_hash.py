"""A minimal perfect hash over a fixed set of 64-bit keys, as plain arrays.

Each level has a bitmap. A key that alone hits its bit stays there, the others go on to the
next level. A key's slot is the number of set bits before its own, so n keys fill the slots
0 to n - 1 without gaps, at about three bits a key.
"""

from __future__ import annotations

import numpy as np

from contrail.llm.text import mix


class PerfectHash:
    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before, n = [], 0
        for bits in levels:
            self.before.append(n + np.cumsum(bits, dtype=np.int64) - bits)
            n += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct."""
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; a key outside the set gets -1 or some other key's slot."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for n, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = (mix(keys[left], n) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[left[hit]] = before[at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], np.int64)
        return sizes.tobytes() + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, np.int64, 1)[0])
        sizes, at, levels = np.frombuffer(data, np.int64, n, 8), 8 * (n + 1), []
        for size in sizes:
            width = (int(size) + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=int(size)) > 0)
            at += width
        return cls(levels)
