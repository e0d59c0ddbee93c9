"""Declarative data checks evaluated as Spark aggregates.

A check names a relation, a column and a kind.  Each relation is given as a
base DataFrame plus an optional row predicate, so several relations derived
from one base (staged, flagged and fact rows of one flagged frame) share a
single scan: all row-level checks of a base become one aggregate, and all
checks that group by a value another.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicqa.functions import decimal_text, timestamp_text

ROW_LEVEL_KINDS = ("not_null", "between", "length_between")
REPORT_COLUMNS = ["check_id", "relation", "column_name", "kind", "severity", "failures", "status"]
# Most rows one task builds from a single chunk of a key's leaked pairs.
PAIR_CHUNK = 100_000


@dataclass(frozen=True)
class Check:
    check_id: str
    relation: str
    column_name: str
    kind: str
    severity: str = "error"
    where_sql: str | None = None
    accepted: tuple[str, ...] | None = None
    min_value: str | None = None
    max_value: str | None = None


@dataclass
class Relation:
    """Rows of ``base`` meeting ``predicate`` (all rows when it is None).

    A partner to compare with is a condition on the same base, or rows of another one.
    """

    base: DataFrame
    predicate: Column | None = None
    partners: dict = field(default_factory=dict)

    def scope(self, where_sql: str | None) -> Column:
        parts = [p for p in (self.predicate, F.expr(where_sql) if where_sql else None) if p is not None]
        if not parts:
            return F.lit(True)
        return F.coalesce(reduce(lambda a, b: a & b, parts), F.lit(False))

    def rows(self) -> DataFrame:
        return self.base if self.predicate is None else self.base.where(self.predicate)


def load_checks(rules: DataFrame) -> list[Check]:
    """Read a declared check table into Check values.

    The table is configuration, one row per declared check, so bringing it
    to the driver to build the plan is bounded by the number of checks.
    """
    out = []
    for r in rules.orderBy("check_id").collect():
        d = r.asDict()
        out.append(Check(d["check_id"], d["relation"], d["column_name"], d["kind"],
                         d.get("severity") or "error", d.get("where_sql"),
                         tuple(d["accepted"]) if d.get("accepted") is not None else None,
                         d.get("min_value"), d.get("max_value")))
    return out


def _bound(text: str | None, dtype: T.DataType, as_of: dt.datetime) -> Column | None:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(as_of) if text is None else F.lit(text).cast("timestamp")
    if text is None:
        return None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.lit(float(Decimal(text)))
    return F.lit(Decimal(text))


def violation(check: Check, df: DataFrame, as_of: dt.datetime) -> Column:
    """Row-level violation predicate of a check; never NULL."""
    c = F.col(check.column_name)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "between":
        dtype = df.schema[check.column_name].dataType
        lo, hi = _bound(check.min_value, dtype, as_of), _bound(check.max_value, dtype, as_of)
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (c >= lo)
        if hi is not None:
            inside = inside & (c <= hi)
        return c.isNotNull() & ~inside
    if check.kind == "length_between":
        n = F.length(c)
        return c.isNotNull() & ~n.between(int(check.min_value), int(check.max_value))
    raise ValueError(f"not a row-level check kind: {check.kind}")


def value_text(check: Check, df: DataFrame) -> Column:
    """The checked value as text for violation listings."""
    if check.kind == "not_null":
        return F.lit(None).cast("string")
    c = F.col(check.column_name)
    dtype = df.schema[check.column_name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return decimal_text(c.cast("decimal(38,18)"))
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        return decimal_text(c)
    return c.cast("string")


def _group_by_base(checks, relations):
    groups: dict[int, tuple[DataFrame, list]] = {}
    for ch in checks:
        rel = relations[ch.relation]
        groups.setdefault(id(rel.base), (rel.base, []))[1].append(ch)
    return groups.values()


def _row_level_failures(base: DataFrame, checks, relations, as_of) -> DataFrame | None:
    row_checks = [c for c in checks if c.kind in ROW_LEVEL_KINDS]
    if not row_checks:
        return None
    aggs = [F.count_if(relations[c.relation].scope(c.where_sql) & violation(c, base, as_of)).alias(c.check_id)
            for c in row_checks]
    return base.agg(*aggs).unpivot([], [c.check_id for c in row_checks], "check_id", "failures")


def _partner_here(c: Check, relations: dict[str, Relation]) -> bool:
    """Whether a leak check compares rows of one base, so that it needs no scan of its own."""
    return c.kind == "no_blocked_match" and isinstance(relations[c.relation].partners["blocked"], Column)


def _keyed_failures(base: DataFrame, checks, relations) -> DataFrame | None:
    """All checks that group rows by a value, in one scan and one shuffle.

    A row gives an entry for each checked column whose value some check counts; values that are
    accepted give none.  Entries are counted per column and value, partially on each task.
    """
    keyed = [c for c in checks if c.kind in ("unique", "accepted_values") or _partner_here(c, relations)]
    if not keyed:
        return None
    rules: list[tuple[str, str, Column]] = []  # (name of the count, checked column, rows that it counts)
    for c in keyed:
        scope = relations[c.relation].scope(c.where_sql)
        if c.kind == "accepted_values":
            scope = scope & ~F.col(c.column_name).isin(list(c.accepted or ()))
        if c.kind == "no_blocked_match":
            rules.append((f"{c.check_id} partners", c.column_name, relations[c.relation].partners["blocked"]))
        rules.append((c.check_id, c.column_name, scope))

    def entry(column: str) -> Column:
        counts = [F.coalesce(rows, F.lit(False)) if own == column else F.lit(False) for _, own, rows in rules]
        counted = F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"),
                           *[x.alias(name) for (name, *_), x in zip(rules, counts, strict=True)])
        return F.when(F.col(column).isNotNull() & reduce(Column.__or__, counts), counted)

    entries = F.array(*[entry(column) for column in dict.fromkeys(c.column_name for c in keyed)])
    per_value = (base.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e")).select("_e.*")
                 .groupBy("column", "value").agg(*[F.count_if(F.col(f"`{name}`")).alias(name) for name, *_ in rules]))

    def failures(c: Check) -> Column:
        n = F.col(f"`{c.check_id}`")
        if c.kind == "no_blocked_match":
            return F.coalesce(F.sum(n * F.col(f"`{c.check_id} partners`")), F.lit(0))
        return F.count_if(n > (1 if c.kind == "unique" else 0))

    return per_value.agg(*[failures(c).cast("bigint").alias(c.check_id) for c in keyed]).unpivot(
        [], [F.col(f"`{c.check_id}`") for c in keyed], "check_id", "failures")


def leaked_pair_count(rows: DataFrame, partner_blocked: DataFrame, key: str = "unique_key") -> DataFrame:
    """Pairs of (row, blocked partner row) sharing a non-NULL key, as one count.

    Counted by key on the union of both key sets instead of joining the two
    large sides: per key, pairs = rows x blocked, so no pair is materialised.
    """
    tagged = (rows.select(F.col(key), F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(partner_blocked.select(F.col(key), F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    per_key = (tagged.where(F.col(key).isNotNull()).groupBy(key)
               .agg((F.sum("_a") * F.sum("_b")).alias("pairs")))
    return per_key.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("failures"))


def check_failures(relations: dict[str, Relation], checks: list[Check], as_of: dt.datetime) -> DataFrame:
    """(check_id, failures) for every check, as one lazily planned DataFrame."""
    parts: list[DataFrame] = []
    for base, cks in _group_by_base(checks, relations):
        row = _row_level_failures(base, cks, relations, as_of)
        if row is not None:
            parts.append(row)
        keyed = _keyed_failures(base, cks, relations)
        if keyed is not None:
            parts.append(keyed)
    for c in checks:
        if c.kind == "no_blocked_match" and not _partner_here(c, relations):
            rel = relations[c.relation]
            partner = rel.partners["blocked"]
            counted = leaked_pair_count(rel.rows().where(rel.scope(c.where_sql)), partner, c.column_name)
            parts.append(counted.select(F.lit(c.check_id).alias("check_id"), "failures"))
    known = {"not_null", "between", "length_between", "unique", "accepted_values", "no_blocked_match"}
    unknown = [c.check_id for c in checks if c.kind not in known]
    if unknown:
        raise ValueError(f"checks of unknown kind: {unknown}")
    return reduce(DataFrame.unionByName, [p.select("check_id", F.col("failures").cast("bigint")) for p in parts])


def checks_frame(spark: SparkSession, checks: list[Check]) -> DataFrame:
    rows = [(c.check_id, c.relation, c.column_name, c.kind, c.severity) for c in checks]
    return spark.createDataFrame(rows, "check_id string, relation string, column_name string, kind string, severity string")


def run_checks(spark: SparkSession, relations: dict[str, Relation], checks: list[Check],
               as_of: dt.datetime) -> DataFrame:
    """One report row per check: failures and pass / warn / fail status."""
    failures = check_failures(relations, checks, as_of)
    meta = checks_frame(spark, checks)
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == "warn", "warn").otherwise("fail"))
    # The check list is declared configuration, bounded by the number of checks.
    return (meta.join(F.broadcast(failures), "check_id", "left")
            .select("check_id", "relation", "column_name", "kind", "severity",
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), status.alias("status"))
            .orderBy("check_id"))


def violation_rows(relations: dict[str, Relation], checks: list[Check], as_of: dt.datetime,
                   key: str = "unique_key") -> DataFrame:
    """Every violating row of every row-level check, one scan per base relation."""
    parts = []
    for base, cks in _group_by_base([c for c in checks if c.kind in ROW_LEVEL_KINDS], relations):
        hits = F.array(*[
            F.when(relations[c.relation].scope(c.where_sql) & violation(c, base, as_of),
                   F.struct(F.lit(c.check_id).alias("check_id"), value_text(c, base).alias("value")))
            for c in cks])
        key_col = F.col(key) if key in base.columns else F.lit(None).cast("string")
        parts.append(base.select(key_col.alias("unique_key"),
                                 F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_v"))
                     .select("_v.check_id", "unique_key", "_v.value"))
    return reduce(DataFrame.unionByName, parts)


def accepted_value_violations(relations: dict[str, Relation], checks: list[Check]) -> DataFrame:
    """(check_id, value, rows) for each distinct value outside a check's allowed set."""
    parts = []
    for base, cks in _group_by_base([c for c in checks if c.kind == "accepted_values"], relations):
        hits = F.array(*[
            F.when(relations[c.relation].scope(c.where_sql) & F.col(c.column_name).isNotNull()
                   & ~F.col(c.column_name).isin(list(c.accepted or ())),
                   F.struct(F.lit(c.check_id).alias("check_id"), F.col(c.column_name).cast("string").alias("value")))
            for c in cks])
        parts.append(base.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_v"))
                     .groupBy("_v.check_id", "_v.value").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: str = "unique_key") -> DataFrame:
    """(key, cnt) for non-NULL keys on more than one row."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1))


def leaked_rows(fact: DataFrame, flagged_blocked: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per (fact row, blocked flagged row) pair with an equal non-NULL key.

    Pairs are counted per key after a single aggregation of both key sets and
    expanded only for keys that actually leak, so no join of the two large
    inputs is planned.  A key's pairs expand in chunks of at most
    ``PAIR_CHUNK`` rows, and the chunks are spread over tasks by (key, chunk),
    so a key with very many pairs neither builds one huge array nor lands in
    a single task.
    """
    tagged = (fact.select(F.col(key), F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(flagged_blocked.select(F.col(key), F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    per_key = (tagged.where(F.col(key).isNotNull()).groupBy(key)
               .agg((F.sum("_a") * F.sum("_b")).alias("_pairs")).where(F.col("_pairs") > 0))
    chunks = per_key.select(key, "_pairs", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.expr(f"(_pairs - 1) div {PAIR_CHUNK}"))).alias("_chunk"))
    rows_in_chunk = F.least(F.lit(PAIR_CHUNK).cast("bigint"), F.col("_pairs") - F.col("_chunk") * PAIR_CHUNK)
    return (chunks.repartition(key, "_chunk")
            .select(F.explode(F.array_repeat(F.col(key), rows_in_chunk.cast("int"))).alias(key)))


def append_report(report: DataFrame, path: str, run_at: dt.datetime) -> None:
    """Append one run's check report, stamped with the run's time, to the report history at ``path``."""
    (report.select(F.lit(run_at).cast("timestamp").alias("run_at"), *REPORT_COLUMNS)
     .write.mode("append").parquet(path))


def report_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored run of every check, with the change in failures since that check's previous run.

    The window holds one row per run of a check, so it grows with the
    number of runs, not with the data checked.
    """
    w = Window.partitionBy("check_id").orderBy("run_at")
    return spark.read.parquet(path).select(
        "run_at", *REPORT_COLUMNS, (F.col("failures") - F.lag("failures").over(w)).alias("failures_change"))
