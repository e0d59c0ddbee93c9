"""Exact order statistics per group without putting a group in one task.

A median by ``percentile_disc`` or a window sorted per group would send every
value of a group to one task; a group holding a large share of the rows would
then dominate the stage.  Here the counts of equal values are range-partitioned
on (group, value), so a large group is split across many tasks at sampled
boundaries; each task adds up its own counts, and a small per-(task, group)
table gives each task's rank offset within the group and the group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicqa.session import checkpoint_dir

_PID = "_pid"
# Largest table of wanted ranks (groups x fractions rows) sent whole to every task.
BROADCAST_WANTED_ROWS = 1_000_000


def _keys_equal(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    # Group keys may be NULL (a NULL agency is a group), so they compare null-safely.
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[prefix + k])
    return cond


def counted_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The rows of each group and value as ``_c``, dealt to tasks in order of group and value.

    They are checkpointed, so that several statistics can be taken without another look at the rows.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    return (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(*order)
            .withColumn(_PID, F.spark_partition_id()).checkpoint())


def values_at_fractions(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float],
                        broadcast_rows: int = BROADCAST_WANTED_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """Per group: n and, for each named fraction q, the value at rank ceil(q * n) ascending.

    This is the discrete percentile (no interpolation): for q = 0.5 it is the
    lower median.  NULL values are left out; one row per group with at least
    one value.

    Equal values are counted first, so a value that most rows hold is one row
    per task before anything is shuffled.  The counts are range-partitioned
    and checkpointed: the ranks and the sizes read the same partitions.  A caller
    who has the ``counted_values`` of ``df`` already passes them as ``counted``.

    The table of wanted ranks has at most one row per group and fraction.
    When that bound, from the distinct groups among the counts, is at most
    ``broadcast_rows``, the table is broadcast; otherwise both sides are
    shuffled on (task, group).
    """
    has_value = F.col(value).isNotNull()
    pos = counted_values(df.where(has_value), keys, value) if counted is None else counted.where(has_value)
    within = Window.partitionBy(_PID, *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)

    # One row per (task, group): its rows, those of the group in earlier tasks, and the group's size.
    counts = pos.groupBy(_PID, *keys).agg(F.sum("_c").alias("_n"))
    by_group = Window.partitionBy(*keys)
    earlier = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PID).alias("_o" + _PID), *[F.col(k).alias("_o" + k) for k in keys], "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(by_group).alias("_size"))
    targets = {name: F.greatest(F.ceil(F.col("_size") * F.lit(q)), F.lit(1)) for name, q in fractions.items()}
    # Keep only the (task, group) pairs holding a wanted rank: at most one
    # per group and fraction, so this side stays small.
    holds = F.lit(False)
    for t in targets.values():
        holds = holds | ((t > F.col("_offset")) & (t <= F.col("_offset") + F.col("_n")))
    offsets = offsets.where(holds)
    groups = pos.select(*keys).distinct().count() if keys else 1
    if groups * len(fractions) <= broadcast_rows:
        offsets = F.broadcast(offsets)

    cond = (pos[_PID] == offsets["_o" + _PID]) & _keys_equal(pos, offsets, keys, "_o")
    # Only counts beside a wanted rank are sorted.
    ranked = pos.join(offsets, cond, "inner").withColumn("_last", F.col("_offset") + F.sum("_c").over(within))
    picks = [F.max(F.when((t <= F.col("_last")) & (t > F.col("_last") - F.col("_c")), F.col(value))).alias(name)
             for name, t in targets.items()]
    return ranked.groupBy(*keys).agg(F.max("_size").alias("n"), *picks)


def top_k_per_group(rows: DataFrame, keys: list[str], order: list[Column], k: int,
                    spread: int = 64, item: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k as ``rank``.

    A window over a whole group would sort all of its rows in one task.
    Instead each group is first cut into ``spread`` slices by a hash of
    ``item`` (the columns that identify a row within its group), the top
    ``k`` of every slice is kept, and only those survivors, at most
    ``spread * k`` per group, are ranked per group.  ``order`` must be a
    total order within a group (end it with the item columns), so the result
    equals a plain per-group ranking.
    """
    item = item or [c for c in rows.columns if c not in keys]
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in item]), F.lit(spread)))
    local = Window.partitionBy(*keys, "_slice").orderBy(*order)
    survivors = (sliced.withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= k).drop("_local", "_slice"))
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= k)
