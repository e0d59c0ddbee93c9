"""Where flagged rows come from: groups whose flag rate far exceeds that of every wider group.

Rows are counted once per combination of all attributes; every smaller combination is added
up from these counts.  A group with too few flagged rows is dropped before groups are
compared: no narrower one can have more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.operators.flags import RULES

ATTRIBUTES = ["agency_code", "complaint_type", "location_type", "city", "channel"]


def flag_sources(flagged: DataFrame, least: int = 5, factor: int = 2, attributes: list[str] = ATTRIBUTES, rules=RULES) -> DataFrame:
    """One row per flag and segment with ``least`` flagged rows or more and ``factor`` times the rate of each wider group.

    A segment is all rows that share values, NULL included, in one or more attributes; the groups one attribute
    wider, up to all rows, are what it is compared with.  ``lift`` is its rate over the highest of theirs.
    """
    totals = ["total_rows", *[r.short for r in rules]]
    whole = flagged.groupBy(*attributes).agg(F.count("*").alias("total_rows"), *[F.sum(r.column().cast("bigint")).alias(r.short) for r in rules])
    used = [F.when(F.grouping(a) == 0, F.lit(a)) for a in attributes]
    cube = whole.cube(*attributes).agg(F.array_compact(F.array(*used)).alias("used"), *[F.sum(n).alias(n) for n in totals])
    segment = F.struct("used", *attributes)
    counts = F.array(*[F.struct(F.lit(r.label).alias("dq_issue"), F.col(r.short).alias("affected_rows")) for r in rules])
    long = (cube.select(segment.alias("segment"), "total_rows", F.explode(counts).alias("c")).select("segment", "total_rows", "c.*")
            .where(F.col("affected_rows") >= least).checkpoint())

    dropped = long.select("*", F.explode("segment.used").alias("_less"))
    wider = F.struct(F.array_remove("segment.used", F.col("_less")).alias("used"),
                     *[F.when(F.col("_less") != a, F.col(f"segment.{a}")).alias(a) for a in attributes])
    above = long.select(F.col("segment").alias("wider"), "dq_issue", F.col("total_rows").alias("_rows"), F.col("affected_rows").alias("_affected"))
    product = lambda *columns: reduce(lambda a, b: a * b, [F.col(c).cast("decimal(19,0)") for c in columns])  # exact
    own, others = product("affected_rows", "_rows"), product("_affected", "total_rows")
    found = (dropped.withColumn("wider", wider).join(above, ["wider", "dq_issue"]).groupBy("dq_issue", "segment", "total_rows", "affected_rows")
             .agg(F.bool_and(own >= others * factor).alias("_far"), F.min(own.cast("double") / others.cast("double")).alias("lift")).where("_far"))
    return found.select("dq_issue", F.array_join("segment.used", ",").alias("attributes"), *[f"segment.{a}" for a in attributes],
                        "total_rows", "affected_rows", "lift")
