"""Texts as flat byte arrays, so that whole batches are tokenised and hashed by numpy.

Spark hands a task Arrow batches; their string columns already are one UTF-8
buffer with offsets.  The helpers here cut such batches into chunks of a bounded
number of bytes (one long text may exceed it, alone in its chunk), find words
and hash any range of bytes or words with prefix sums, without a Python object
per word.

Hashes are polynomials modulo 2**64: a value per symbol times a power of an odd
base, summed.  A range's hash is a difference of two prefix sums times an inverse
power, so it does not depend on where the range lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8, so differences of powers keep almost all bits
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93))


class _Powers:
    """Powers of the base and of its inverse, grown on demand and shared by a task's chunks."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up = np.cumprod(np.concatenate([np.ones(1, _U), np.full(size - 1, _BASE, _U)]), dtype=_U)
            self.down = np.cumprod(np.concatenate([np.ones(1, _U), np.full(size - 1, _INVERSE, _U)]), dtype=_U)
        return self.up, self.down


_powers = _Powers()


class RangeHash:
    """Hashes of ranges of a sequence of 64-bit values, from one prefix sum."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, _U)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def hash_bytes(data: np.ndarray) -> RangeHash:
    return RangeHash(_BYTE_VALUES[data])


@dataclass
class Chunk:
    """Some rows of a batch: ``data`` holds their texts end to end, text i at ``offsets[i]:offsets[i + 1]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES,
           rows: int = 1 << 20) -> Iterator[Chunk]:
    """Cut Arrow batches into chunks of at most ``size`` text bytes and ``rows`` rows, or one row; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            last = min(last, first + rows)
            own = offsets[first:last + 1]
            yield Chunk(batch.slice(first, last - first), data[own[0]:own[-1]], own - own[0])
            first = last


@dataclass
class Words:
    """Words of a chunk in order: byte ranges, and the range of words of each text."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def byte_table(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\x0b\x0c\r")


def find_words(chunk: Chunk, table: np.ndarray = SPACED) -> Words:
    """Maximal runs of word bytes; a run ends where its text ends."""
    inside = np.zeros(len(chunk.data) + 1, np.int8)
    inside[:-1] = table[chunk.data]
    before = np.zeros(len(chunk.data) + 1, np.int8)
    before[1:] = inside[:-1]
    limits = chunk.offsets
    before[limits] = 0
    starts = np.flatnonzero(inside[:-1] > before[:-1])
    after = np.zeros(len(chunk.data) + 1, np.int8)
    after[:-1] = inside[1:] if len(inside) > 1 else 0
    after[limits[1:][limits[1:] > 0] - 1] = 0
    ends = np.flatnonzero(inside[:-1] > after[:-1]) + 1
    return Words(starts, ends, np.searchsorted(starts, limits))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for the letters U+00C0 to U+00DE, whose two bytes keep their length."""
    low = lower_ascii(data)
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] >= 0x80) & (data[second] <= 0x9E) & (data[second] != 0x97)]
    low[second] += 32
    return low


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the position of its first smallest value.

    Works by doubling: the minimum of 2w values is the smaller of two minima of w.
    """
    best = np.arange(len(values))
    span = 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best
