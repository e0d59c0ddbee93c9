"""Near-duplicate vectors by counting window collisions over sorted projections.

Vectors of length one are projected onto every direction of a random orthonormal
basis.  Two vectors collide on a direction if one lies in a window around the
other.  Squared differences over the whole basis add up to the squared distance,
so a pair as near as the wanted cosine can miss only a few windows.  The count of
collisions that a pair must reach follows from that: no near pair falls below it,
and nearly all others do.  Pairs that reach it are confirmed on the vectors.

Each projection of a block is sorted once, with a bitmap of the first n vectors
for every n.  A window is then the difference of two bitmaps, and collisions are
added up for 64 pairs at a time.  A task returns a row per linked vector rather than
per link, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicqa.operators.components import connected_components
from civicqa.session import checkpoint_dir

#: Distinct vectors of a label on one side of a comparison task; smaller labels are cut too, to use more tasks.
SIDE, LEAST_SIDE, SMALL_CUTS = 65_536, 2_048, 8

#: Vectors whose bitmaps are held at a time.
BLOCK = 1_024

#: The share of directions on which a near pair may miss the window; it sets the window's width.
MISSES = 0.22


class _Totals:
    """Counters for many pairs at once: plane i holds bit i of every counter."""

    def __init__(self, shape: tuple[int, int], start: int, planes: int) -> None:
        full = ~np.uint64(0)
        self.planes = [np.full(shape, full if start >> i & 1 else 0, np.uint64) for i in range(planes)]
        self._waiting: list[np.ndarray | None] = [None] * planes

    def add(self, bits: np.ndarray, at: int = 0) -> None:
        """Add ``bits`` with weight 2**at; two of a weight are added together, so most sums touch low planes only."""
        if at == len(self.planes):
            return
        other, self._waiting[at] = self._waiting[at], None
        if other is None:
            self._waiting[at] = bits
            return
        either = other ^ bits
        carry = (other & bits) | (either & self.planes[at])
        self.planes[at] ^= either
        self.add(carry, at + 1)

    def top(self) -> np.ndarray:
        """The highest plane, once everything is added."""
        for at in range(len(self.planes)):
            if self._waiting[at] is not None:
                self.add(np.zeros_like(self.planes[at]), at)
        return self.planes[-1]


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of all pairs of a left and a right vector whose cosine is at least ``least``, a bounded number at a time."""
    width = left.shape[1]
    basis = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]
    sizes = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    asking, lying = (left / sizes[0][:, None]) @ basis, (right / sizes[1][:, None]) @ basis
    misses = int(MISSES * width)
    window = sqrt((2 - 2 * least) / (misses + 1)) + 1e-9
    planes = width.bit_length() + 1  # the highest is set once a counter has gone from its start past 2**(planes - 1)
    start = (1 << planes - 1) - (width - misses)
    for b in range(0, len(right), BLOCK):
        block = lying[b:b + BLOCK]
        order = np.argsort(block, axis=0, kind="stable")
        place = np.arange(len(block))
        own = np.zeros((len(block), -(-len(block) // 64)), np.uint64)
        own[place, place // 64] = np.uint64(1) << (place % 64).astype(np.uint64)
        first = np.zeros((width, len(block) + 1, own.shape[1]), np.uint64)
        for k in range(width):
            np.bitwise_or.accumulate(own[order[:, k]], axis=0, out=first[k, 1:])
        for a in range(0, len(left), BLOCK):
            totals = _Totals((len(asking[a:a + BLOCK]), own.shape[1]), start, planes)
            for k in range(width):
                line, x = block[order[:, k], k], asking[a:a + BLOCK, k]
                totals.add(first[k, np.searchsorted(line, x + window, "right")] ^ first[k, np.searchsorted(line, x - window)])
            bits = np.unpackbits(totals.top().astype("<u8").view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(bits[:, :len(block)])
            i, j = i + a, j + b
            for at in range(0, len(i), 1 << 16):
                m, n = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
                near = (left[m] * right[n]).sum(1) / (sizes[0][m] * sizes[1][n]) >= least
                yield m[near], n[near]


class _Groups:
    """Groups of linked places: each place points at the smallest one of its group."""

    def __init__(self, size: int) -> None:
        self.least = np.arange(size)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            i, j = self.least[i], self.least[j]
            apart = i != j
            i, j = np.minimum(i, j)[apart], np.maximum(i, j)[apart]
            np.minimum.at(self.least, j, i)
            while (further := self.least[self.least]).tobytes() != self.least.tobytes():
                self.least = further


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _linked(distinct: DataFrame, least: float) -> DataFrame:
    """(u, v, others) per comparison task and vector with links in it: the smallest vector of its group there, and how many rows it links with."""
    group = ["label", "width"]
    cuts = distinct.groupBy(*group).count().select(*group, F.greatest(
        F.ceil(F.col("count") / SIDE), F.least(F.lit(SMALL_CUTS), F.ceil(F.col("count") / LEAST_SIDE))).cast("int").alias("cuts"))
    cut = distinct.join(cuts, group).withColumn("cut", F.pmod(F.xxhash64("id"), "cuts").cast("int"))
    side = [*group, "id", "n", "vector"]
    asking = cut.select(*side, F.col("cut").alias("i"), F.explode(F.sequence("cut", F.col("cuts") - 1)).alias("j"))
    lying = cut.select(*(F.col(c).alias(c) for c in side), F.explode(F.sequence(F.lit(0), "cut")).alias("i"), F.col("cut").alias("j"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        within = left.num_rows and right.num_rows and left["i"][0] == left["j"][0]
        ids, place = np.unique(np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()]), return_inverse=True)
        asking, lying = place[:left.num_rows], place[left.num_rows:]
        groups, others = _Groups(len(ids)), np.zeros(len(ids), np.int64)
        for i, j in close_pairs(_matrix(left["vector"]), _matrix(right["vector"]), least) if left.num_rows and right.num_rows else ():
            if within:  # both sides hold the same vectors, so each link comes up from either end
                i, j = i[asking[i] != lying[j]], j[asking[i] != lying[j]]
            else:
                np.add.at(others, lying[j], left["n"].to_numpy()[i])
            np.add.at(others, asking[i], right["n"].to_numpy()[j])
            groups.link(asking[i], lying[j])
        linked = others > 0
        return pa.table({"u": ids[linked], "v": ids[groups.least[linked]], "others": others[linked]})

    tile = [*group, "i", "j"]
    return asking.groupBy(*tile).cogroup(lying.groupBy(*tile)).applyInArrow(compare, "u bigint, v bigint, others bigint")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors are linked if they have the same label and a cosine of at least
    ``least``.  Equal vectors are compared once for all their rows.  A vector
    links with nothing if its label is null, or if it is null, zero or holds null
    or non-finite components; vectors of different lengths do not link either.
    Ids should be whole numbers and unique; rows that repeat an id count as
    vectors of their own, and rows without an id are left out.  Other columns are
    ignored.  An empty table gives no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector")).where("id IS NOT NULL")
    able = F.col("label").isNotNull() & _usable(F.col("vector"))
    distinct = (rows.where(able).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
                .withColumn("width", F.size("vector")).checkpoint())
    found = _linked(distinct, least).checkpoint()
    linked = found.groupBy(F.col("u").alias("id")).agg(F.sum("others").alias("others"))
    known = (distinct.join(linked, "id", "left").join(connected_components(found), "id", "left")
             .select("label", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    answered = rows.where(able).join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~able).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return answered.unionByName(alone).select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
