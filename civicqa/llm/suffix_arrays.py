"""Strings of 100 bytes that occur earlier in a corpus, by hash-compared suffix sorts.

The stretches of text around an anchor are sorted twice: by what follows the
anchor, and by what precedes it, read backwards.  Two suffixes are compared by
finding their common extension with prefix hashes and binary search, so a
comparison takes a logarithmic number of steps however long they agree.  Sorted
neighbours are then compared byte by byte, so a collision of hashes cannot
pass for a match.

A window that starts o bytes before the anchor equals another one if they agree
in o bytes backwards and the rest forwards: in either order such suffixes are
neighbours with no shorter common extension between them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.llm.repeats import Stretches, remove_repeats
from civicqa.llm.text_arrays import hash_bytes

WINDOW, PREFIX = 100, 20


class _Suffixes:
    """Suffixes of one byte array, each up to its own end and at most ``depth`` long."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int) -> None:
        self.data, self.start = np.append(data, np.zeros(depth + 1, np.uint8)), start
        self.length = np.minimum(end - start, depth)
        self.hashes, self.depth = hash_bytes(data), depth

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes a and b have in common, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        x, y = self.start[a], self.start[b]
        for _ in range(self.depth.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes(x, x + middle) == self.hashes(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """True where suffix a sorts before suffix b."""
        n = self.extension(a, b)
        x = np.where(n < self.length[a], self.data[self.start[a] + n].astype(np.int64), -1)
        y = np.where(n < self.length[b], self.data[self.start[b] + n].astype(np.int64), -1)
        return x < y

    def sort(self, group: np.ndarray) -> np.ndarray:
        """The suffixes in order within each group, by merging runs of doubling length side by side.

        A suffix's place in a merged run is its place in its own run plus the number of the
        other run's suffixes before it, found by binary search.
        """
        order, n = np.arange(len(group)), len(group)
        first = np.searchsorted(group, group)            # where each one's group begins
        last = np.searchsorted(group, group, "right")
        place, run = np.arange(n) - first, 1
        longest = int((last - first).max())
        while run < longest:
            mine = place // run
            other = first + (mine ^ 1) * run
            low = np.minimum(other, last)
            high = np.minimum(other + run, last)
            begin, right = low.copy(), mine % 2 == 1
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                own, their = order[open_], order[middle]
                # Equal suffixes keep their order: those of the left run come first.
                ahead = np.where(right[open_], ~self.before(own, their), self.before(their, own))
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            target = first + (mine // 2) * 2 * run + place % run + low - begin
            merged = np.empty_like(order)
            merged[target] = order
            order, run = merged, 2 * run
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """Bytes that each suffix truly shares with the one before it in ``order``."""
        common = np.zeros(len(order), np.int64)
        step = np.arange(self.depth)
        for a in range(1, len(order), 8192):
            x, y = order[a - 1:a + 8191][:len(order) - a], order[a:a + 8192]
            x = x[:len(y)]
            differ = self.data[self.start[x][:, None] + step] != self.data[self.start[y][:, None] + step]
            first = np.where(differ.any(1), differ.argmax(1), self.depth)
            common[a:a + 8192] = np.minimum(first, np.minimum(self.length[x], self.length[y]))
        return common


def earlier_windows(group: Stretches, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, window start) of the windows that also start earlier, in a smaller document or before in the same one."""
    begin, end = group.chunk.offsets[:-1], group.chunk.offsets[1:]
    anchor, total = begin + group.anchor, len(group.chunk.data)
    keys = np.cumsum(np.append(True, group.key[1:] != group.key[:-1]))
    ahead = _Suffixes(group.chunk.data, anchor, end, width)
    back = _Suffixes(group.chunk.data[::-1].copy(), total - anchor, total - begin, width)
    after, behind = ahead.sort(keys), back.sort(keys)
    shared_after, shared_behind = ahead.shared(after), back.shared(behind)
    new_after, new_behind = (np.append(True, keys[o][1:] != keys[o][:-1]) for o in (after, behind))
    rank = np.empty(len(keys), np.int64)
    rank[np.lexsort((group.first, group.id))] = np.arange(len(keys))
    rows, starts = [], []
    right, left = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    for o in range(int(group.anchor.max()) + 1):
        has = np.flatnonzero((group.anchor >= o) & (group.anchor - o < group.n))
        if len(has) < 2:
            continue
        right[after] = np.cumsum(new_after | (shared_after < width - o))
        left[behind] = np.cumsum(new_behind | (shared_behind < o))
        same = right[has] * (len(keys) + 1) + left[has]
        order = np.lexsort((rank[has], same))
        again = has[order[1:][same[order][1:] == same[order][:-1]]]
        rows.append(again)
        starts.append((group.first + group.anchor - o)[again])
    return (np.concatenate(rows), np.concatenate(starts)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def remove_earlier_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (runs of removed bytes) and ``kept``, the bytes that stay."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = remove_repeats(rows, earlier_windows, by_word=False, width=WINDOW, prefix=PREFIX, within=True)
    return found.select(F.col("id").alias(id_column), F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept")
