"""Fast use of a byte-level BPE tokenizer: every distinct piece of text is encoded once.

The standard byte-level split (contractions; letters, digits or other signs with a space in
front; white space) is found for many texts at once with NumPy. Pieces are independent of
each other, so the library encodes only those that the task hasn't met lately.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from contrail.llm import text
from contrail.llm.text import LETTER, OTHER, SPACE

CACHE_PIECES, CACHE_IDS = 1 << 19, 1 << 23


def _byte_signs() -> np.ndarray:
    """The sign by which byte-level vocabularies write each byte: printable ones stand for
    themselves, the others follow from U+0100 on."""
    bytes_ = np.arange(256)
    plain = (bytes_ > 32) & (bytes_ != 127) & (bytes_ != 173) & ((bytes_ < 127) | (bytes_ > 160))
    return np.where(plain, bytes_, 255 + np.cumsum(~plain)).astype("<u2")


BYTE_SIGNS = _byte_signs()


def piece_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin; ``symbols`` are code points, ``offsets`` text starts."""
    n = len(symbols)
    kind = np.append(text.symbol_kinds()[symbols], OTHER)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = edge.copy()
    start[1:n] |= kind[1:n] != kind[:n - 1]
    # The last white space before other text stands alone, or joins it if it is a blank.
    last = np.flatnonzero((kind[:n] == SPACE) & ~edge[1:] & (kind[1:] != SPACE))
    start[last] = True
    start[last[symbols[last] == 32] + 1] = False
    # 's 't 'm 'd 're 've 'll
    quote = np.flatnonzero((symbols == 39) & start[:n] & ~edge[1:] & (kind[1:] == LETTER))
    if len(quote):
        then = np.append(symbols, [0, 0, 0])
        one = np.isin(then[quote + 1], [ord(c) for c in "stmd"])
        pair = then[quote + 1].astype(np.int64) << 32 | then[quote + 2]
        two = np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        two &= ~edge[np.minimum(quote + 2, n)]
        start[quote[one | two] + 1] = False
        start[quote[one] + 2] = True
        start[quote[two] + 3] = True
    return np.flatnonzero(start[:n])


class PieceEncoder:
    """Encodes texts exactly as the tokenizer does without its special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(CACHE_PIECES, np.uint64)
        self.first = np.zeros(CACHE_PIECES, np.int64)
        self.count = np.zeros(CACHE_PIECES, np.int64)
        self.ids, self.used = np.zeros(CACHE_IDS, np.int32), 0

    def _store(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces, given in byte signs; where their ids start, and how many."""
        split = self.model.tokenize
        found = [[token.id for token in split(piece)] for piece in pieces]
        count = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter(itertools.chain.from_iterable(found), np.int32, int(count.sum()))
        if self.used + len(new) > len(self.ids):
            self.ids = np.append(self.ids[:self.used], np.zeros(len(new) + CACHE_IDS, np.int32))
        self.ids[self.used:self.used + len(new)] = new
        first = self.used + np.cumsum(count) - count
        self.used += len(new)
        return first, count

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if self.used > CACHE_IDS // 2:
            self._forget()
        odd = np.zeros(len(column), bool)
        for token in self.added:  # in a text, their strings are tokens across pieces
            odd |= pc.fill_null(pc.match_substring(column, token), False).to_numpy(zero_copy_only=False)
        data, offsets = text.utf8(column)
        letters = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
        symbols = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        offsets = letters[offsets]
        start = piece_starts(symbols, offsets)
        end = np.append(start[1:], len(symbols))[:len(start)]
        key = text.span_hash(symbols, start, end)
        slot = (key & np.uint64(CACHE_PIECES - 1)).astype(np.int64)
        first, count = self.first[slot], self.count[slot]
        miss = np.flatnonzero(self.keys[slot] != key)
        if len(miss):
            _, one, back = np.unique(key[miss], return_index=True, return_inverse=True)
            at = miss[one]
            lead = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            signs = BYTE_SIGNS[data].tobytes().decode("utf-16-le")
            of, n = self._store([signs[a:b] for a, b in zip(lead[start[at]].tolist(), lead[end[at]].tolist())])
            first[miss], count[miss] = of[back], n[back]
            _, last = np.unique(slot[at][::-1], return_index=True)  # one piece for each place
            keep = len(at) - 1 - last
            at, of, n = at[keep], of[keep], n[keep]
            self.keys[slot[at]], self.first[slot[at]], self.count[slot[at]] = key[at], of, n
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(count)])
        ids = self.ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        counts = np.diff(total[np.searchsorted(start, offsets)])
        if odd.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(odd):
                parts[i] = np.array(self.tokenizer.encode(column[int(i)].as_py(), add_special_tokens=False).ids, np.int32)
            ids, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        return ids, counts
