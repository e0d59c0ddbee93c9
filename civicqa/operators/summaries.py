"""Quality summaries: one pass over the flagged rows, then an unpivot to one row per rule."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicqa.functions import percent_half_up
from civicqa.operators.flags import RULES, any_blocking


def _flag_sum(c: Column) -> Column:
    # sum, not count_if: an empty input must give NULL, as the summary promises.
    return F.sum(c.cast("int")).cast("bigint")


def flag_totals(flagged: DataFrame, rules=RULES) -> DataFrame:
    """One wide row: total rows and the count of each flag."""
    return flagged.agg(F.count(F.lit(1)).alias("total_rows"),
                       *[_flag_sum(r.column()).alias(r.short) for r in rules])


def _unpivot_rules(wide: DataFrame, ids: list[str], rules=RULES) -> DataFrame:
    """Turn per-rule count columns (named by label) into one row per rule.

    DataFrame.unpivot keeps rows whose value is NULL, unlike SQL UNPIVOT,
    and reads its input once.
    """
    long = wide.unpivot(ids + ["total_rows"], [r.label for r in rules], "dq_issue", "affected_rows")
    return long.select(*ids, "dq_issue", "affected_rows", "total_rows",
                       percent_half_up("affected_rows", "total_rows").alias("pct_affected"))


def _rule_aggregates(rules=RULES) -> list[Column]:
    return [F.count(F.lit(1)).alias("total_rows")] + [_flag_sum(r.column()).alias(r.label) for r in rules]


def quality_summary(flagged: DataFrame, rules=RULES) -> DataFrame:
    """Six rows (dq_issue, affected_rows, total_rows, pct_affected), most affected first."""
    wide = flagged.agg(*_rule_aggregates(rules))
    return issues_by_count(_unpivot_rules(wide, [], rules))


def summary_from_totals(totals: DataFrame, rules=RULES) -> DataFrame:
    """The six-row summary from a one-row frame of total_rows and per-flag counts (flag_totals)."""
    wide = totals.select("total_rows", *[F.col(r.short).alias(r.label) for r in rules])
    return issues_by_count(_unpivot_rules(wide, [], rules))


def grouped_quality_summary(flagged: DataFrame, keys: list, rules=RULES) -> DataFrame:
    """The six-rule summary per group: six rows for every group present."""
    wide = flagged.groupBy(*keys).agg(*_rule_aggregates(rules))
    names = [n for n in wide.columns if n not in {"total_rows", *[r.label for r in rules]}]
    return _unpivot_rules(wide, names, rules)


def scoped_summary(flagged: DataFrame, condition: Column, rules=RULES) -> DataFrame:
    """The summary over the rows meeting ``condition``; rates are shares of those rows."""
    return quality_summary(flagged.where(condition), rules)


def issues_by_count(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("affected_rows").desc_nulls_first(), F.col("dq_issue"))


def issues_by_percent(summary: DataFrame) -> DataFrame:
    """The report query: the summary by percentage affected, highest first."""
    return summary.orderBy(F.col("pct_affected").desc_nulls_first(), F.col("dq_issue"))


def flag_overlap(flagged: DataFrame, rules=RULES) -> DataFrame:
    """2x2 co-occurrence counts for every unordered pair of flags, in one pass."""
    pairs = list(combinations(rules, 2))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (a, b) in enumerate(pairs):
        ca, cb = a.column(), b.column()
        aggs += [F.count_if(ca & cb).alias(f"both_{i}"), F.count_if(ca & ~cb).alias(f"a_{i}"),
                 F.count_if(~ca & cb).alias(f"b_{i}")]
    wide = flagged.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a.flag).alias("flag_a"), F.lit(b.flag).alias("flag_b"),
                 F.col(f"both_{i}").alias("both_rows"), F.col(f"a_{i}").alias("a_only_rows"),
                 F.col(f"b_{i}").alias("b_only_rows"),
                 (F.col("n") - F.col(f"both_{i}") - F.col(f"a_{i}") - F.col(f"b_{i}")).alias("neither_rows"))
        for i, (a, b) in enumerate(pairs)])
    return wide.select(F.inline(rows))


def rollup_flag_counts(flagged: DataFrame, rules=RULES) -> DataFrame:
    """Flag counts by (agency, complaint type) with agency subtotals and a grand total."""
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [_flag_sum(r.column()).alias(r.short) for r in rules]
    rolled = flagged.rollup("agency_code", "complaint_type").agg(
        F.grouping_id().alias("_gid"), *aggs)
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "agency").otherwise("total"))
    return rolled.select(level.alias("level"), "agency_code", "complaint_type", "total_rows",
                         *[F.coalesce(F.col(r.short), F.lit(0)).cast("bigint").alias(r.short) for r in rules])


def fact_reconciliation(flagged: DataFrame) -> DataFrame:
    """Per agency: all rows, rows kept out of the fact, and fact rows."""
    blocked = any_blocking()
    return flagged.groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(blocked).alias("blocked_rows"),
        F.count_if(~blocked).alias("fact_rows"))
