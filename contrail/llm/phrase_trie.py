"""Counts of very many phrases in bounded memory.

A shallow trie leads from a phrase's first word to a container: sorted arrays of phrase keys and
counts, with new keys waiting beside them. A container that grows too large bursts into children
by the next bits of the word's id. When the whole trie is full, its largest subtree leaves as a
sorted run, to be merged with the runs of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Keys in a container before it bursts, and in the trie before a subtree is spilled.
BURST_KEYS, MAX_KEYS = 1 << 16, 1 << 21
ROOT_BITS, CHILD_BITS, DEPTH = 6, 4, 3


class Container:
    """Phrases below one node: ids of first words, keys, counts, and texts if they are kept."""

    def __init__(self):
        self.parts, self.size, self.merged = [], 0, 0

    def add(self, part: tuple) -> None:
        self.parts.append(part)
        self.size += len(part[1])

    def merge(self) -> tuple:
        if len(self.parts) > 1:
            word, key, n = (np.concatenate(x) for x in list(zip(*self.parts))[:3])
            _, one, back = np.unique(key, return_index=True, return_inverse=True)
            texts = [p[3] for p in self.parts]
            self.parts = [(word[one], key[one], np.bincount(back, n, len(one)).astype(np.int64),
                           pa.concat_arrays(texts).take(pa.array(one)) if texts[0] is not None else None)]
            self.size = len(one)
        self.merged = self.size
        return self.parts[0]


class PhraseTrie:
    def __init__(self, burst: int = BURST_KEYS, most: int = MAX_KEYS):
        self.burst, self.most, self.size = burst, most, 0
        self.root: dict[int, Container | dict] = {}

    def _put(self, node: dict, depth: int, part: tuple) -> None:
        """Deal phrases to the children of a node by the next bits of their first word's id."""
        used = ROOT_BITS + CHILD_BITS * (depth - 1) if depth else 0
        bits = CHILD_BITS if depth else ROOT_BITS
        slot = (part[0] << np.uint64(used)) >> np.uint64(64 - bits)
        order = np.argsort(slot, kind="stable")
        cuts = np.flatnonzero(np.diff(slot[order])) + 1
        for at in np.split(order, cuts):
            own = (*(x[at] for x in part[:3]), part[3].take(pa.array(at)) if part[3] is not None else None)
            child = node.setdefault(int(slot[at[0]]), Container())
            if isinstance(child, dict):
                self._put(child, depth + 1, own)
                continue
            before = child.size
            child.add(own)
            if child.size > max(self.burst, 2 * child.merged):
                child.merge()
                if child.size > self.burst and depth + 1 < DEPTH:
                    node[int(slot[at[0]])] = {}
                    self._put(node[int(slot[at[0]])], depth + 1, child.parts[0])
                    self.size -= before
                    continue
            self.size += child.size - before

    def add(self, word: np.ndarray, key: np.ndarray, n: np.ndarray, texts: pa.Array | None = None) -> Iterator[tuple]:
        """Add distinct phrases with their counts; yields the runs that have to leave."""
        if len(key):
            self._put(self.root, 0, (word, key, n, texts))
        while self.size > self.most:
            yield from self._spill(max(self.root, key=lambda x: _size(self.root[x])))

    def _spill(self, slot: int) -> Iterator[tuple]:
        subtree = self.root.pop(slot)
        self.size -= _size(subtree)
        for container in _containers(subtree):
            yield container.merge()

    def rest(self) -> Iterator[tuple]:
        for slot in sorted(self.root):
            yield from self._spill(slot)


def _containers(node: Container | dict) -> Iterator[Container]:
    if isinstance(node, dict):
        for slot in sorted(node):
            yield from _containers(node[slot])
    else:
        yield node


def _size(node: Container | dict) -> int:
    return sum(c.size for c in _containers(node))
