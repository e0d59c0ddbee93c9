"""How the feed develops: backlogs by month and the mix of categories by load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicqa.operators.flags import flag_inverted
from civicqa.operators.staging import stage_requests
from civicqa.operators.versions import rows_of_latest_load
from civicqa.schema import CLOSED_STATUS, LOADED_AT

CATEGORY_COLUMNS = ["agency_code", "complaint_type", "status", "borough", "channel"]


def backlog_by_month(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per agency and month: requests opened, closed, and still open when the month ends.

    Requests count as their latest load has them.  Those without a usable
    timeline are left out: no creation time before ``as_of``, closed before
    they were created, or closed without a closing time.  An agency has every
    month from its first request to the last month that is over at ``as_of``.
    """
    rows = stage_requests(rows_of_latest_load(raw).distinct()).select("agency_code", "created_at", "closed_at", "status")
    unclosed = F.coalesce(F.col("status") == CLOSED_STATUS, F.lit(False)) & F.col("closed_at").isNull()
    rows = rows.where((F.col("created_at") < F.lit(as_of)) & ~flag_inverted(F.col("created_at"), F.col("closed_at")) & ~unclosed)
    event = lambda at, opened, closed: F.struct(
        F.trunc(at, "month").alias("month"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    events = rows.select("agency_code", F.explode(F.array(event("created_at", 1, 0), event("closed_at", 0, 1))).alias("_e"))
    last = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    counts = (events.select("agency_code", "_e.*").where(F.col("month") <= last)
              .groupBy("agency_code", "month").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    quiet = counts.groupBy("agency_code").agg(F.min("month").alias("_first")).select(
        "agency_code", F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(0).cast("bigint").alias("opened"), F.lit(0).cast("bigint").alias("closed"))
    months = counts.unionByName(quiet).groupBy("agency_code", "month").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("agency_code").orderBy("month")  # one row per month
    return months.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def category_drift(staged: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per load and column: how far the load's mix of values is from that of all earlier loads.

    ``drift`` is half the summed difference of the values' shares: 0 for the
    same mix, 1 for no common value.  Values that a load lacks add their
    earlier share; since those shares sum to 1, only the load's own values are
    needed.  Counts are multiplied as exact decimals before the one division.
    """
    values = staged.select(LOADED_AT, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_v"))
    counts = values.groupBy(LOADED_AT, "_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("_n"))
    before = lambda *key: Window.partitionBy(*key).orderBy(LOADED_AT).rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy(LOADED_AT, "column_name").agg(F.sum("_n").alias("load_rows"))
              .withColumn("_earlier_rows", F.sum("load_rows").over(before("column_name"))))
    seen = counts.withColumn("_seen", F.coalesce(F.sum("_n").over(before("column_name", "value")), F.lit(0)))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    expected = exact("_seen") * exact("load_rows")
    excess = F.abs(exact("_n") * exact("_earlier_rows") - expected) - expected
    whole = exact("load_rows") * exact("_earlier_rows")
    new = F.col("_seen") == 0
    return (seen.join(totals.where("_earlier_rows IS NOT NULL"), [LOADED_AT, "column_name"])
            .groupBy(LOADED_AT, "column_name", "load_rows", "_earlier_rows")
            .agg(F.sum(excess).alias("_excess"), F.count_if(new).alias("new_values"),
                 F.coalesce(F.sum(F.when(new, F.col("_n"))), F.lit(0)).alias("new_value_rows"))
            .select(LOADED_AT, "column_name", "load_rows",
                    ((F.col("_excess") + whole).cast("double") / (2 * whole.cast("double"))).alias("drift"),
                    "new_values", "new_value_rows"))
