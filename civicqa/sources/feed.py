"""The paged JSON feed: landing deliveries as raw text rows, validating and profiling them.

Deliveries are rows of (delivery_id, run_id, page_offset, fetched_at,
payload).  Parsing runs JVM-side: ``from_json`` with an all-text schema for
landing (a nested value read as text keeps its JSON form), and the VARIANT
type for the JSON type of each top-level field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicqa.functions.parse import parse_timestamp
from civicqa.functions.timing import MICROS_PER_HOUR, elapsed_micros
from civicqa.operators.ranks import values_at_fractions
from civicqa.schema import FIELDS_AS_TEXT, LOADED_AT, RAW_FIELDS

PAGE_SIZE = 50_000
MAX_ROWS = 500_000

# Fields that may legitimately carry a nested object.
NESTED_FIELDS = {"location"}


# A number outside strings, after everything since the last one.  Possessive, so that long strings need no backtracking.
NUMBER_TOKEN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def numbers_as_strings(payload: Column) -> Column:
    """JSON text with every number in quotes, so that reading it keeps the number's own digits."""
    return F.regexp_replace(payload, NUMBER_TOKEN, '$1"$2"')


def parsed_fields(payload: Column) -> Column:
    """The 27 raw fields of a JSON object as a struct of text.

    Strings come as they are, numbers as they are written (``1.50``, ``1e3``, any number of digits),
    booleans and objects and arrays as JSON text; absent keys and JSON null give NULL and other
    keys are dropped.  Field names match exactly.

    A JSON reader turns numbers into values and writes those anew.  Payloads with numbers are
    therefore read a second time with the numbers quoted, which gives the text of plain numbers;
    objects and arrays keep theirs from the first reading.
    """
    quoted = numbers_as_strings(payload)
    both = F.array(F.struct(F.from_json(payload, FIELDS_AS_TEXT).alias("read"), F.from_json(quoted, FIELDS_AS_TEXT).alias("exact")))

    def exact(pair: Column) -> Column:  # bound once by transform, so that each text is parsed once for all fields
        read = {f: pair["read"][f] for f in RAW_FIELDS}
        return F.struct(*[F.when(x.isNull() | x.startswith("{") | x.startswith("["), x).otherwise(pair["exact"][f]).alias(f) for f, x in read.items()])

    return F.when(quoted != payload, F.get(F.transform(both, exact), F.lit(0))).otherwise(F.from_json(payload, FIELDS_AS_TEXT))


def land_records(records: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """One raw all-text row per delivery, stamped with one load time."""
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    return (records.select(parsed_fields(F.col("payload")).alias("_r"), stamp.cast("timestamp").alias(LOADED_AT))
            .select(*[F.col(f"_r.{f}").alias(f) for f in RAW_FIELDS], LOADED_AT))


def nested_to_json(df: DataFrame) -> DataFrame:
    """Objects and arrays in any column become JSON text; other columns pass through."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def land_as_text(df: DataFrame, loaded_at: dt.datetime | Column, columns: list[str] = RAW_FIELDS) -> DataFrame:
    """Already-parsed records (for example read with a JSON schema) as the raw all-text table.

    Nested values become JSON text, everything else is cast to text, absent
    columns become NULL and extra columns are dropped; nothing is cleaned.
    """
    flat = nested_to_json(df)
    present = set(flat.columns)
    return stamp_load_time(flat.select(*[(F.col(c).cast("string") if c in present else F.lit(None).cast("string"))
                                         .alias(c) for c in columns]), loaded_at)


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Add ``_loaded_at``: one instant for the whole load."""
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    return df.withColumn(LOADED_AT, stamp.cast("timestamp"))


def delivered_key(payload: Column) -> Column:
    """The payload's unique_key as text (a JSON number as it is written); NULL when absent."""
    key = F.get_json_object(payload, "$.unique_key")
    return F.when(key.rlike("^-?[0-9].*[.eE]"), F.get_json_object(numbers_as_strings(payload), "$.unique_key")).otherwise(key)


def _top_level(records: DataFrame) -> DataFrame:
    """(delivery_id, payload_type, field, json_type) for every top-level field of each payload."""
    v = F.try_parse_json("payload")
    typed = records.select("delivery_id", v.alias("_v"))
    fields = F.expr("try_cast(_v AS map<string, variant>)")
    return (typed.select("delivery_id", F.schema_of_variant("_v").alias("_payload_type"), F.explode_outer(fields).alias("field", "_value"))
            .select("delivery_id", "_payload_type", "field", F.schema_of_variant("_value").alias("_type"))
            .select("delivery_id", "_payload_type", "field", json_type(F.col("_type")).alias("json_type")))


def json_type(t: Column) -> Column:
    """JSON type name of a VARIANT value's schema: string, number, boolean, null, object or array."""
    return (F.when(t.isNull(), F.lit(None))
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .otherwise("number"))


def payload_field_profile(records: DataFrame) -> DataFrame:
    """Deliveries per (top-level field, JSON type), over payloads that are JSON objects."""
    return (_top_level(records).where(F.col("_payload_type").startswith("OBJECT") & F.col("field").isNotNull())
            .groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("deliveries")))


def with_payload_problems(records: DataFrame) -> DataFrame:
    """Records with ``_problems``: every way the payload breaks the landing schema, as an array of
    (problem, field), empty when the delivery is landable.

    The payload is parsed once into a VARIANT and checked without a shuffle.
    """
    parsed = records.withColumn("_v", F.try_parse_json("payload")).withColumn("_fields", F.expr("try_cast(_v AS map<string, variant>)"))
    is_object = F.col("_fields").isNotNull()
    key_ok = F.coalesce((F.schema_of_variant(F.expr("_v:unique_key")) == "STRING")
                        & (F.expr("cast(_v:unique_key as string)") != ""), F.lit(False))
    problem = "struct<problem:string,field:string>"

    def entry(kind: str, field: Column) -> Column:
        return F.struct(F.lit(kind).alias("problem"), field.cast("string").alias("field"))

    raw_fields = F.array(*[F.lit(f) for f in RAW_FIELDS])
    text_only = F.array(*[F.lit(f) for f in RAW_FIELDS if f not in NESTED_FIELDS])
    known = F.filter(F.map_entries("_fields"), lambda e: F.array_contains(text_only, e["key"]))
    typed = F.transform(known, lambda e: F.struct(e["key"].alias("key"), F.schema_of_variant(e["value"]).alias("type")))
    non_text = F.transform(F.filter(typed, lambda e: ~e["type"].isin("STRING", "VOID")), lambda e: entry("non_text_field", e["key"]))
    extra = F.transform(F.filter(F.map_keys("_fields"), lambda k: ~F.array_contains(raw_fields, k)),
                        lambda k: entry("extra_field", k))
    problems = F.when(~is_object, F.array(entry("not_object", F.lit(None)))).otherwise(F.concat(
        F.when(~key_ok, F.array(entry("missing_key", F.lit(None)))).otherwise(F.array().cast(f"array<{problem}>")),
        F.coalesce(non_text, F.array().cast(f"array<{problem}>")),
        F.coalesce(extra, F.array().cast(f"array<{problem}>"))))
    return parsed.withColumn("_problems", problems).drop("_v", "_fields")


def validate_payloads(records: DataFrame) -> DataFrame:
    """(delivery_id, problem, field) for every way a delivery breaks the landing schema.

    One pass, no shuffle: each payload's problem array is exploded.
    """
    return (with_payload_problems(records.select("delivery_id", "payload"))
            .select("delivery_id", F.explode("_problems").alias("_p"))
            .select("delivery_id", "_p.problem", "_p.field"))


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landable deliveries, deliveries set apart for review) by their payload problems.

    A filter on each row's own problem list, so neither side needs a join
    or a shuffle.
    """
    checked = with_payload_problems(records)
    clean = F.size("_problems") == 0
    return checked.where(clean).drop("_problems"), checked.where(~clean).drop("_problems")


def run_delivery_summary(records: DataFrame) -> DataFrame:
    """Per run: pages, deliveries, distinct keys, repeated deliveries and fetch window.

    Payloads are compared by SHA-256 digest, so the shuffle for distinct
    payloads moves 32-byte digests rather than whole payload texts.
    """
    base = records.select("run_id", "page_offset", "fetched_at", delivered_key(F.col("payload")).alias("_key"),
                          F.sha2(F.col("payload"), 256).alias("_digest"))
    totals = base.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    pages = base.select("run_id", "page_offset").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"))
    keys = (base.where(F.col("_key").isNotNull()).select("run_id", "_key").distinct()
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_keys")))
    digests = base.select("run_id", "_digest").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("_payloads"))
    out = totals.join(pages, "run_id").join(digests, "run_id").join(keys, "run_id", "left")
    return out.select("run_id", "pages", "deliveries", F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
                      (F.col("deliveries") - F.col("_payloads")).alias("repeated_deliveries"),
                      "first_fetched_at", "last_fetched_at")


def new_vs_updated_keys(records: DataFrame, landed: DataFrame, key: str = "unique_key") -> DataFrame:
    """Per run: distinct delivered keys, those already landed, and new ones."""
    delivered = (records.select("run_id", delivered_key(F.col("payload")).alias("_key"))
                 .where(F.col("_key").isNotNull() & (F.col("_key") != "")).distinct())
    existing = landed.where(F.col(key).isNotNull()).select(F.col(key).alias("_known")).distinct()
    marked = delivered.join(existing, delivered["_key"] == existing["_known"], "left")
    counts = marked.groupBy("run_id").agg(F.count(F.lit(1)).alias("delivered_keys"),
                                          F.count("_known").alias("existing_keys"))
    runs = records.select("run_id").distinct()  # a run without any key has a row too
    return (runs.join(counts, "run_id", "left").fillna(0, ["delivered_keys", "existing_keys"])
            .select("run_id", "delivered_keys", "existing_keys",
                    (F.col("delivered_keys") - F.col("existing_keys")).alias("new_keys")))


def page_plan(records: DataFrame, page_size: int = PAGE_SIZE, max_rows: int = MAX_ROWS) -> DataFrame:
    """Which pages a capped, paged load takes: one row per (run_id, page_offset) with ``loaded``.

    Per run, pages load in offset order while fewer than ``max_rows`` rows
    are loaded; a short page is the last, and a gap in the offsets ends the
    run.  The plan works on page counts, one row per page, so its windows
    stay small whatever the page size.
    """
    pages = records.groupBy("run_id", "page_offset").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("run_id").orderBy("page_offset")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    n = F.row_number().over(w)
    rows_before = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    short_before = F.coalesce(F.sum(F.when(F.col("_rows") < page_size, 1).otherwise(0)).over(before), F.lit(0))
    gap_through = F.max(F.when(F.col("page_offset") != (n - 1) * page_size, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    loaded = (rows_before < max_rows) & (short_before == 0) & (gap_through == 0)
    return pages.select("run_id", "page_offset", "_rows", loaded.alias("loaded"))


def capped_page_counts(plan: DataFrame) -> DataFrame:
    """Per run: pages and rows a capped load takes."""
    return plan.groupBy("run_id").agg(
        F.count_if("loaded").alias("pages_loaded"),
        F.coalesce(F.sum(F.when(F.col("loaded"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_loaded"))


def capped_records(records: DataFrame, plan: DataFrame) -> DataFrame:
    """The deliveries on loaded pages."""
    taken = plan.where("loaded").select(F.col("run_id").alias("_run"), F.col("page_offset").alias("_offset"))
    cond = (records["run_id"] == taken["_run"]) & (records["page_offset"] == taken["_offset"])
    return records.join(taken, cond, "left_semi")


def delivery_lag_by_fetch_hour(records: DataFrame) -> DataFrame:
    """Per hour of fetch: how long after their creation deliveries arrive.

    The lag is fetch time minus the payload's ``created_date`` (read
    leniently: text that does not parse counts as untimed).  Per hour:
    deliveries, timed deliveries, deliveries created after they were
    fetched (clock problems), and the exact 50th and 90th percentile and
    the largest lag in hours.  Percentiles are discrete, the lag at rank
    ceil(q * n), and are computed without putting an hour's rows in one
    task, so a burst hour does not stall the job.  The percentiles size how
    long a stream must keep state for late deliveries.
    """
    created = parse_timestamp(F.get_json_object(F.col("payload"), "$.created_date"), strict=False)
    rows = records.select(F.date_trunc("hour", "fetched_at").alias("fetch_hour"),
                          elapsed_micros(created, F.col("fetched_at")).alias("_lag_us"))
    counts = rows.groupBy("fetch_hour").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("_lag_us").alias("timed_deliveries"),
        F.count_if(F.col("_lag_us") < 0).alias("created_after_fetch"), F.max("_lag_us").alias("_max_us"))
    ranks = values_at_fractions(rows, ["fetch_hour"], "_lag_us", {"_p50_us": 0.5, "_p90_us": 0.9})
    hours = {name: F.col(f"_{name}_us") / F.lit(MICROS_PER_HOUR) for name in ("p50", "p90", "max")}
    return (counts.join(ranks.drop("n"), counts["fetch_hour"].eqNullSafe(ranks["fetch_hour"]), "left")
            .select(counts["fetch_hour"], "deliveries", "timed_deliveries", "created_after_fetch",
                    hours["p50"].alias("p50_lag_hours"), hours["p90"].alias("p90_lag_hours"),
                    hours["max"].alias("max_lag_hours")))
