"""A compact n-gram trie with Elias-Fano pointers and quantised logarithms."""

from __future__ import annotations

import mmap

import numpy as np

#: Stored log10 values are multiples of 1 / STEPS.
STEPS = 256
_BITS = ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1).astype(np.int64)
#: Place of the n-th set bit in each byte.
_SELECT = np.array([np.append(np.flatnonzero(bits), np.zeros(8 - bits.sum(), np.int64)) for bits in _BITS])


class EliasFano:
    """A non-decreasing sequence: low bits as they are, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray):
        top = int(values[-1]) if len(values) else 0
        self.shift = max(0, int(top // max(len(values), 1)).bit_length() - 1)
        self.low = (values & ((1 << self.shift) - 1)).astype(np.min_scalar_type((1 << self.shift) - 1))
        bits = np.zeros((top >> self.shift) + len(values) + 1, dtype=bool)
        bits[(values >> self.shift) + np.arange(len(values))] = True
        self.high = np.packbits(bits)
        self.before = np.concatenate([[0], np.cumsum(_BITS.sum(axis=1)[self.high])])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, i, side="right") - 1
        place = byte * 8 + _SELECT[self.high[byte], i - self.before[byte]]
        return ((place - i) << self.shift) | self.low[i].astype(np.int64)


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy in memory mapped for it alone, which goes back to the system with the array."""
    if not values.nbytes:
        return values
    copy = np.frombuffer(mmap.mmap(-1, values.nbytes), dtype=values.dtype).reshape(values.shape)
    copy[...] = values
    return copy


def quantised(logs: np.ndarray) -> np.ndarray:
    return mapped(np.clip(np.rint(logs * STEPS), -32768, 32767).astype(np.int16))


class NgramTrie:
    """Places of n-grams, level by level: a word, the word before it, and so on.

    ``grams`` has one array for each level; their rows are distinct and in ascending order.
    ``starts[i]`` is the first row of every entry of level ``i``.
    """

    def __init__(self, grams: list[np.ndarray]):
        new = np.zeros(len(grams[0]), dtype=bool)
        new[:1] = True
        self.starts, self.keys, self.pointers = [], [], []
        for column in grams:
            new[1:] |= column[1:] != column[:-1]
            self.starts.append(np.flatnonzero(new))
            self.keys.append(mapped(column[new]))
        for above, below in zip(self.starts, self.starts[1:]):
            self.pointers.append(EliasFano(np.append(np.searchsorted(below, above), len(below))))

    def find(self, path: list[np.ndarray]) -> list[np.ndarray]:
        """For each level the places of the n-grams, or -1: the successor of a word among the followers of its context decides."""
        n = len(path[0])
        if not len(self.keys[0]):
            return [np.full(n, -1)] * len(path)
        at = np.searchsorted(self.keys[0], path[0])
        places = [np.where(self.keys[0][np.minimum(at, len(self.keys[0]) - 1)] == path[0], at, -1)]
        for keys, pointers, wanted in zip(self.keys[1:], self.pointers, path[1:]):
            known = np.flatnonzero(places[-1] >= 0)
            context, wanted = places[-1][known], wanted[known]
            low, stop = pointers[context], pointers[context + 1]
            high = stop.copy()
            open_ = np.arange(len(known))
            while len(open_):
                middle = (low[open_] + high[open_]) >> 1
                less = keys[middle] < wanted[open_]
                low[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
                open_ = open_[low[open_] < high[open_]]
            found = (low < stop) & (keys[np.minimum(low, len(keys) - 1)] == wanted)
            place = np.full(n, -1)
            place[known[found]] = low[found]
            places.append(place)
        return places
