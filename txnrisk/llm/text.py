"""Whole-column text hashing for Arrow batches.

The operators on word shingles read text as *words*: maximal runs of digits,
letters A-Z (folded to lower case) and non-ASCII characters. Hashing works on the
column's bytes with array arithmetic, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.functions.materialize import checkpoint_dir

#: Bytes of text hashed at once; a longer document is hashed alone.
CHUNK_BYTES = 4 << 20
#: The same for operators that keep many numbers per word, so that a worker process stays small.
SHORT_CHUNK_BYTES = 1 << 20
#: Words in a shingle.
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Word hashes of several texts in order; text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the copy in the shared checkpoint folder.

    Spark removes the copy when nothing refers to it any longer, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fold_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


@lru_cache(1)
def _word_bytes() -> np.ndarray:
    """Folded value of each byte that belongs to a word, else 0."""
    word = np.zeros(256, dtype=bool)
    word[48:58] = word[65:91] = word[97:123] = word[128:] = True
    return np.where(word, fold_ascii(np.arange(256, dtype=np.uint8)), 0).astype(np.uint16)


@lru_cache(1)
def token_bytes() -> np.ndarray:
    """As for words, where only white space parts tokens; one more than the folded value, since zero occurs."""
    table = fold_ascii(np.arange(256, dtype=np.uint8)).astype(np.uint16) + 1
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


_powers: dict[int, np.ndarray] = {}
#: How to drop what operators keep in a worker process between tasks.
_kept: list[Callable[[], object]] = [_powers.clear]


def keep_for_now(forget: Callable[[], object]) -> None:
    """Lets other operators free what this one keeps in its worker processes."""
    _kept.append(forget)


def free_memory() -> None:
    """Frees what operators that ran before have kept in this worker process."""
    for forget in _kept:
        forget()


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each."""
    _, offsets = flat(column)
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows, start + 60_000)
        yield start, stop
        start = stop


def word_hashes(column: pa.Array, table: np.ndarray | None = None) -> Words:
    """64-bit hashes of all words of a text column, as ``table`` delimits and folds them."""
    data, offsets = flat(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    folded = (_word_bytes() if table is None else table)[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.cumsum(folded * _power(_BASE, len(data)))
    hashes = total[stops] - np.where(starts > 0, total[starts - 1], np.uint64(0))
    hashes = mix(hashes * _power(_BASE_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that stay within one text, and where they start."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words.hashes[i: i + n]
    room = np.repeat(words.first[1:], np.diff(words.first))[:n] - np.arange(n)
    at = np.flatnonzero(room >= size)
    return mix(out[at]), at


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and the text each belongs to; a shorter text is one shingle."""
    hashes, at = grams(words, size)
    lengths = np.diff(words.first)
    owner = np.repeat(np.arange(len(lengths)), lengths)[at]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = np.array([_whole(words.hashes[words.first[i]: words.first[i + 1]]) for i in short], dtype=np.uint64)
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    return hashes, owner


def _whole(hashes: np.ndarray) -> int:
    value = len(hashes)
    for h in hashes.tolist():
        value = (value * _BASE + h) & 0xFFFFFFFFFFFFFFFF
    return int(mix(np.array([value], dtype=np.uint64))[0])
