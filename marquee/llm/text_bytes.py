"""Whole texts as numpy arrays: the UTF-8 buffer of an Arrow column and its hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = 2**64


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the offset at which each text begins (one more
    than there are texts). A null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def row_ranges(offsets: np.ndarray, n_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows holding about `n_bytes`; a longer text has its own range."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + n_bytes, "right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, stop
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class KeyTable:
    """Row numbers of sorted keys; a direct table answers most lookups in one step."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.shift = np.uint64(64 - max(8, int(len(keys) * 4).bit_length()))
        self.table = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.table[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.table[self._slot(keys)]
        found = self.keys[rows] == keys
        rest = np.flatnonzero(~found)
        if len(rest):
            again = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
            rows[rest], found[rest] = again, self.keys[again] == keys[rest]
        return rows, found


class WordHasher:
    """64-bit hashes of the words of many texts at once.

    Words are the runs of bytes other than ASCII white space, compared with A-Z in lower
    case. A word's hash is a difference of running sums, so no word is visited on its own.
    """

    def __init__(self) -> None:
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        values[65:91] = values[97:123]
        self._values = values
        self._in_word = np.ones(256, bool)
        self._in_word[_SPACES] = False
        self._up = self._down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the index of each text's first word."""
        n = len(data)
        if n > len(self._up):
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, _WRAP), n)
        inside = self._in_word[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:n]
        ends[:-1] &= ~inside[1:] | edge[1:n]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[:n], out=sums[1:])
        words = mix((sums[ends] - sums[begins]) * self._down[begins])
        return words, np.searchsorted(begins, offsets)


_GATHER = 0xD6E8FEB86659FD93
_BYTES_AT_ONCE = 1 << 18


def shingle_sets(texts: pa.Array, n: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each text its distinct runs of `n` words as sorted 64-bit hashes. A text with fewer
    words has one run, all its words; one without words has none."""
    data, offsets = utf8(texts)
    for start, stop in row_ranges(offsets, _BYTES_AT_ONCE):
        own = offsets[start : stop + 1]
        words, first = hasher(data[own[0] : own[-1]], own - own[0])
        runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for j in range(n):
            runs = mix(runs * np.uint64(_GATHER) + words[j : j + len(runs)])
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - begin >= n:
                yield np.unique(runs[begin : end - n + 1])
            else:
                whole = np.full(min(1, end - begin), end - begin, np.uint64)
                for word in words[begin:end]:
                    whole = mix(whole * np.uint64(_GATHER) + word)
                yield whole
