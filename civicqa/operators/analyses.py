"""Analyses over the flagged layer and the clean fact.

Every analysis is a DataFrame transformation: grouped aggregates with partial
(map-side) aggregation, windows over already aggregated rows, and top-k by
``orderBy().limit()`` which plans as a per-task top-k, not a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicqa.functions import (
    MICROS_PER_DAY, MICROS_PER_HOUR, blank_or_null, elapsed_micros, parse_decimal, percent_half_up,
)
from civicqa.functions.timing import MICROS_PER_MINUTE, epoch_micros
from civicqa.operators.flags import FLAG_COLUMNS, any_blocking, flag_bad_coordinates
from civicqa.operators.joins import left_join_splitting_hot_keys
from civicqa.operators.ranks import BROADCAST_WANTED_ROWS, counted_values, top_k_per_group, values_at_fractions
from civicqa.schema import BOROUGHS, CLOSED_STATUS, MAX_RESPONSE_DAYS


def attach_flags(fact: DataFrame, flagged: DataFrame, flags: list[str] = FLAG_COLUMNS,
                 key: str = "unique_key") -> DataFrame:
    """Fact rows with the flags of every flagged row sharing their non-NULL key.

    A left join: unmatched fact rows keep NULL flags, and repeated keys
    multiply rows.  Both sides grow with the data, so no side is broadcast
    by hint; the planner shuffles both on the key (or broadcasts at run time
    when a side turns out small).  NULL-key fact rows are spread over tasks
    rather than hashed into one, and so are the rows of a key that is frequent on
    both sides.
    """
    right = flagged.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), *flags)
    return left_join_splitting_hot_keys(fact, right, key, "_k")


def _absent(c: Column) -> Column:
    return c.isNull() | (c == "")


def coordinate_failure_reasons(raw: DataFrame) -> DataFrame:
    """Rows with failed geocoding, counted by first cause: missing, unparseable, zero, outside_box."""
    lat_text, lon_text = F.col("latitude"), F.col("longitude")
    lat, lon = parse_decimal(lat_text), parse_decimal(lon_text)
    reason = (F.when(_absent(lat_text) | _absent(lon_text), "missing")
              .when(lat.isNull() | lon.isNull(), "unparseable")
              .when((lat == 0) | (lon == 0), "zero")
              .otherwise("outside_box"))
    return (raw.where(flag_bad_coordinates(lat, lon))
            .groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows")))


def duration_anomalies(flagged: DataFrame, by: str = "complaint_type") -> DataFrame:
    """Per group: short and long inversions, sub-minute and over-long closures, longest time."""
    d = elapsed_micros(F.col("created_at"), F.col("closed_at"))
    return flagged.groupBy(by).agg(
        F.count_if((d >= -MICROS_PER_HOUR) & (d < 0)).alias("inverted_within_hour"),
        F.count_if(d < -MICROS_PER_HOUR).alias("inverted_longer"),
        F.count_if((d >= 0) & (d < MICROS_PER_MINUTE)).alias("sub_minute"),
        F.count_if(d > MAX_RESPONSE_DAYS * MICROS_PER_DAY).alias("over_5_years"),
        F.max("response_time_hours").alias("max_hours"),
    )


def documented_closures(flagged: DataFrame) -> DataFrame:
    """Rows fit for response-time analysis: a response time, no blocking flag, a resolution."""
    return flagged.where(F.col("response_time_hours").isNotNull() & ~any_blocking()
                         & ~F.col("is_missing_resolution"))


def response_time_stats(rows: DataFrame, by: str = "agency_code") -> DataFrame:
    """Per group: count, mean, min, max and the lower median of response_time_hours."""
    counted = counted_values(rows, [by], "response_time_hours")
    hours = F.col("response_time_hours")
    simple = counted.groupBy(by).agg(
        F.sum("_c").alias("requests"), (F.sum(hours * F.col("_c")) / F.sum(F.when(hours.isNotNull(), F.col("_c")))).alias("mean_hours"),
        F.min(hours).alias("min_hours"), F.max(hours).alias("max_hours"))
    medians = values_at_fractions(rows, [by], "response_time_hours", {"median_hours": 0.5}, counted=counted)
    medians = medians.select(F.col(by).alias("_m"), "median_hours")
    return (simple.join(medians, simple[by].eqNullSafe(medians["_m"]), "left")
            .select(by, "requests", "mean_hours", "min_hours", "max_hours", "median_hours"))


# Lower bounds of the response-time buckets, in hours; the last bucket ends at
# 43800 hours (five years) inclusive.
HISTOGRAM_BOUNDS = [0.0, 1.0, 4.0, 24.0, 168.0, 720.0, 8760.0]
HISTOGRAM_TOP = 43800.0


def response_time_histogram(fact: DataFrame, bounds: list[float] = HISTOGRAM_BOUNDS,
                            top: float = HISTOGRAM_TOP) -> DataFrame:
    """Fact rows per fixed hour bucket; every bucket is present, empty ones with 0."""
    h = F.col("response_time_hours")
    bucket = None
    # Built from the lowest bound up, so the outermost test is the highest bound.
    for lo in sorted(bounds):
        cond = h >= F.lit(lo)
        bucket = F.when(cond, F.lit(lo)) if bucket is None else F.when(cond, F.lit(lo)).otherwise(bucket)
    counts = (fact.where(h.isNotNull() & (h >= bounds[0]) & (h <= top))
              .groupBy(bucket.alias("_lower")).agg(F.count(F.lit(1)).alias("_rows")))
    spark = fact.sparkSession
    all_buckets = spark.createDataFrame([(b,) for b in bounds], "lower_hours double")
    return (all_buckets.join(counts, all_buckets["lower_hours"] == counts["_lower"], "left")
            .select("lower_hours", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows")))


def open_backlog(staged: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Open requests per (agency, status): count, oldest creation, how many older than ``days``."""
    age = F.lit(int(as_of.timestamp() * 1_000_000)) - epoch_micros(F.col("created_at"))
    return (staged.where(F.col("closed_at").isNull())
            .groupBy("agency_code", "status").agg(
                F.count(F.lit(1)).alias("open_rows"),
                F.min("created_at").alias("oldest_created_at"),
                F.count_if(age > days * MICROS_PER_DAY).alias("over_30_days")))


def due_date_compliance(fact: DataFrame, by: str = "agency_code") -> DataFrame:
    """Closed requests with a due date per group: on time, late and the on-time share."""
    counted = (fact.where(F.col("closed_at").isNotNull() & F.col("due_at").isNotNull())
               .groupBy(by).agg(F.count(F.lit(1)).alias("with_due_date"),
                                F.count_if(F.col("closed_at") <= F.col("due_at")).alias("on_time")))
    return counted.select(by, "with_due_date", "on_time",
                          (F.col("with_due_date") - F.col("on_time")).alias("late"),
                          percent_half_up("on_time", "with_due_date").alias("pct_on_time"))


def requests_by_day_and_borough(staged: DataFrame) -> DataFrame:
    return (staged.groupBy(F.to_date("created_at").alias("created_day"), "borough")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("closed_at").alias("closed")))


def approx_response_percentiles(fact: DataFrame, by: str = "complaint_type",
                                accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile hours per group.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so memory does not grow with a group's size.  Its
    rank error is at most n / accuracy.
    """
    h = F.col("response_time_hours")
    agg = (fact.where(h.isNotNull()).groupBy(by)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.percentile_approx(h, [0.5, 0.9, 0.99], accuracy).alias("_p")))
    return agg.select(by, "rows", F.col("_p")[0].alias("p50_hours"), F.col("_p")[1].alias("p90_hours"),
                      F.col("_p")[2].alias("p99_hours"))


def approx_distinct_keys(staged: DataFrame, by: str = "agency_code", rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct keys per group."""
    return staged.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                                  F.approx_count_distinct("unique_key", rsd).alias("approx_distinct_keys"))


def _top_ranked(counts: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of ``counts`` by ``order`` with rank 1..k.

    orderBy + limit plans as a per-task top-k merged on one task, so only
    k rows per task move; the rank window then runs over k rows.
    """
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def geocoding_failures_by_zip(flagged: DataFrame, k: int = 20) -> DataFrame:
    counts = flagged.groupBy("incident_zip").agg(
        F.count_if(F.col("is_geocoding_failed")).alias("failed_rows"), F.count(F.lit(1)).alias("total_rows"))
    return _top_ranked(counts, [F.col("failed_rows").desc(), F.col("incident_zip").asc_nulls_last()], k)


def top_types_by_missing_resolution(flagged: DataFrame, k: int = 10) -> DataFrame:
    counts = flagged.groupBy("complaint_type").agg(
        F.count_if(F.col("status") == CLOSED_STATUS).alias("closed_rows"),
        F.count_if(F.col("is_missing_resolution")).alias("missing_rows"))
    counts = counts.withColumn("pct_missing", percent_half_up("missing_rows", "closed_rows"))
    return _top_ranked(counts, [F.col("missing_rows").desc(), F.col("complaint_type").asc_nulls_last()], k)


def board_borough(board: Column) -> Column:
    """The borough a community board names ('12 BRONX' -> 'BRONX'), else NULL."""
    after = F.regexp_extract(board, r"(?s)\A[^ ]* (.*)\z", 1)
    name = F.upper(F.trim(after))
    return F.when(name.isin(BOROUGHS), name)


def recover_borough(staged: DataFrame) -> DataFrame:
    """Count rows by staged borough and the borough their community board names."""
    named = board_borough(F.upper(F.trim(F.col("community_board"))))
    resolved = F.when(F.col("borough").isin(BOROUGHS), F.col("borough")).otherwise(F.col("board_borough"))
    return (staged.select("borough", named.alias("board_borough"))
            .groupBy("borough", "board_borough")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("borough", "board_borough", resolved.alias("resolved_borough"), "rows"))


def zip_class(z: Column) -> Column:
    """Format class of ZIP text: null, blank, zeros, zip5, zip9 or other."""
    return (F.when(z.isNull(), "null").when(z == "", "blank").when(z == "00000", "zeros")
            .when(z.rlike(r"\A[0-9]{5}\z"), "zip5").when(z.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), "zip9")
            .otherwise("other"))


def zip_format_profile(staged: DataFrame) -> DataFrame:
    cls = zip_class(F.col("incident_zip"))
    zip5 = F.when(cls.isin("zip5", "zip9"), F.substring("incident_zip", 1, 5))
    return (staged.select("borough", cls.alias("zip_class"), zip5.alias("_zip5"))
            .groupBy("borough", "zip_class")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_zip5").alias("distinct_zip5")))


def grid_cell(c: Column) -> Column:
    """A coordinate rounded down to a multiple of 0.01 degree, as an exact decimal."""
    return F.floor(c, F.lit(2)).cast("decimal(6,2)")


def grid_density(fact: DataFrame) -> DataFrame:
    """Requests and distinct keys per 0.01-degree cell and complaint type."""
    return (fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(grid_cell(F.col("latitude")).alias("cell_lat"), grid_cell(F.col("longitude")).alias("cell_lon"),
                     "complaint_type")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("unique_key").alias("distinct_keys")))


def normalized_address(c: Column) -> Column:
    return F.upper(F.regexp_replace(F.trim(c), " {2,}", " "))


def address_episodes(staged: DataFrame, gap_days: int = 7, min_requests: int = 3) -> DataFrame:
    """Episodes of repeated complaints of one type at one address.

    Requests are ordered by creation per (address, type); a gap of more than
    ``gap_days`` starts a new episode.  Two requests in the same slot of
    ``gap_days`` width are less than the gap apart, so a slot never splits
    an episode: rows first aggregate (partially on each task) to one row per
    (address, type, slot) with its first and last creation and its count,
    and the gap window runs over those slots.  A busy address therefore
    costs the window one row per slot of the data's time span, however many
    requests it holds.  Episodes with at least ``min_requests`` requests are
    returned.
    """
    if gap_days <= 0:
        raise ValueError("gap_days must be positive")
    width = gap_days * MICROS_PER_DAY
    t = epoch_micros(F.col("created_at"))
    slots = (staged.where(~blank_or_null(F.col("incident_address")) & F.col("created_at").isNotNull())
             .select(normalized_address(F.col("incident_address")).alias("address"), "complaint_type",
                     "created_at", (t - F.pmod(t, F.lit(width))).alias("_slot"))
             .groupBy("address", "complaint_type", "_slot")
             .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
                  F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("address", "complaint_type").orderBy("_slot")
    gap = epoch_micros(F.col("_first")) - epoch_micros(F.lag("_last").over(w))
    starts = slots.withColumn("_new", F.when(gap > width, 1).otherwise(0))
    numbered = starts.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("address", "complaint_type", "_episode")
            .agg(F.min("_first").alias("episode_start"), F.max("_last").alias("episode_end"),
                 F.sum("_n").alias("requests"))
            .where(F.col("requests") >= min_requests)
            .select("address", "complaint_type", "episode_start", "episode_end", "requests"))


def monthly_median_change(rows: DataFrame, by: str = "agency_code") -> DataFrame:
    """Per group and UTC month: lower median hours and its change from the group's previous month."""
    monthly = rows.select(by, F.trunc("created_at", "month").alias("month"), "response_time_hours")
    med = values_at_fractions(monthly, [by, "month"], "response_time_hours", {"median_hours": 0.5})
    w = Window.partitionBy(by).orderBy(F.col("month").asc_nulls_first())
    prev = F.lag("median_hours").over(w)
    return med.select(by, "month", F.col("n").alias("requests"), "median_hours",
                      prev.alias("prev_median_hours"),
                      (F.col("median_hours") - prev).alias("change_hours"))


def top_types_per_borough(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent complaint types per borough with their row counts.

    Counts are exact (partial aggregation per task, one shuffle of the
    (borough, type) pairs), which is within any error bound; ranking runs
    over the aggregated pairs through ``top_k_per_group``, so a borough with
    very many types is not sorted whole in one task.
    """
    counts = staged.groupBy("borough", "complaint_type").agg(F.count(F.lit(1)).alias("est_rows"))
    order = [F.col("est_rows").desc(), F.col("complaint_type").asc_nulls_last()]
    return (top_k_per_group(counts, ["borough"], order, k, item=["complaint_type"])
            .select("borough", F.col("rank").cast("int").alias("rank"), "complaint_type", "est_rows"))


def agency_borough_matrix(staged: DataFrame) -> DataFrame:
    """Rows per (agency, borough) and, per agency, the share of rows whose borough is not one of the five.

    The per-agency share is a window over the aggregated (agency, borough)
    pairs, so it never sorts or holds the raw rows of an agency.
    """
    pairs = staged.groupBy("agency_code", "borough").agg(F.count(F.lit(1)).alias("rows"))
    by_agency = Window.partitionBy("agency_code")
    total = F.sum("rows").over(by_agency)
    unknown = F.sum(F.when(~F.coalesce(F.col("borough").isin(BOROUGHS), F.lit(False)), F.col("rows"))
                    .otherwise(0)).over(by_agency)
    return pairs.select("agency_code", "borough", "rows", total.alias("agency_rows"),
                        unknown.alias("_unknown")).select(
        "agency_code", "borough", "rows", "agency_rows",
        percent_half_up("_unknown", "agency_rows").alias("pct_unknown_borough"))


def stale_open_by_board(flagged: DataFrame, as_of: dt.datetime, fraction: float = 0.9,
                        broadcast_rows: int = BROADCAST_WANTED_ROWS) -> DataFrame:
    """Per community board: open requests, and how many are older than the board usually needs.

    "Usually" is the board's own ``fraction`` percentile of response hours
    over documented closures (exact, discrete).  A request is open when it
    has no closing time; its age is measured at ``as_of``, and one without a creation time is never stale.  Per board: open
    requests, those older than the threshold, the oldest creation time,
    documented closures behind the threshold and the threshold itself
    (NULL, and nothing counted as stale, for a board without closures).

    The threshold table has one row per board; it is broadcast when a count
    of distinct boards among closures bounds it under
    ``broadcast_rows``, so open requests are compared where they are read
    and a busy board is never gathered into one task.
    """
    closures = documented_closures(flagged)
    thresholds = values_at_fractions(closures, ["community_board"], "response_time_hours", {"_threshold": fraction})
    thresholds = thresholds.select(F.col("community_board").alias("_b"), F.col("n").alias("_closures"), "_threshold")
    age_hours = (F.lit(int(as_of.timestamp() * 1_000_000)) - epoch_micros(F.col("created_at"))) / F.lit(MICROS_PER_HOUR)
    open_rows = (flagged.where(F.col("closed_at").isNull())
                 .select("community_board", "created_at", age_hours.alias("_age")))
    if closures.select("community_board").distinct().count() <= broadcast_rows:
        thresholds = F.broadcast(thresholds)
    joined = open_rows.join(thresholds, open_rows["community_board"].eqNullSafe(thresholds["_b"]), "left")
    return joined.groupBy("community_board").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.count_if(F.col("_age") > F.col("_threshold")).alias("stale_requests"),
        F.min("created_at").alias("oldest_open_created_at"),
        F.coalesce(F.max("_closures"), F.lit(0)).alias("closures"),
        F.max("_threshold").alias("closure_hours_threshold"))


# Dates like 3/14/2024 or 2024-03-14, and any other run of digits, in resolution text.
DATE_IN_TEXT = r"\b[0-9]{1,4}[/-][0-9]{1,2}[/-][0-9]{1,4}\b"
DIGITS_IN_TEXT = r"[0-9]+"


def resolution_template(text: Column) -> Column:
    """Resolution text with dates and numbers masked and runs of white space made one space."""
    masked = F.regexp_replace(F.regexp_replace(text, DATE_IN_TEXT, "<date>"), DIGITS_IN_TEXT, "<n>")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def resolution_templates(staged: DataFrame, k: int = 10) -> DataFrame:
    """Per agency, the ``k`` most common resolution templates of closed requests.

    Dates and numbers are masked, so texts differing only in them count as
    one template.  Per agency and template: rows, the share of the agency's
    closed requests with a resolution text, the agency's number of distinct
    templates, and the rank (ties by template text).  Ranking runs through
    ``top_k_per_group``, so an agency with very many distinct texts is not
    sorted in one task.
    """
    closed = staged.where((F.col("status") == CLOSED_STATUS) & ~blank_or_null(F.col("resolution_description")))
    counts = (closed.groupBy("agency_code", resolution_template(F.col("resolution_description")).alias("template"))
              .agg(F.count(F.lit(1)).alias("rows")))
    per_agency = (counts.groupBy("agency_code")
                  .agg(F.sum("rows").alias("_closed"), F.count(F.lit(1)).alias("distinct_templates"))
                  .withColumnRenamed("agency_code", "_a"))
    top = top_k_per_group(counts, ["agency_code"], [F.col("rows").desc(), F.col("template").asc()], k,
                          item=["template"])
    return (top.join(per_agency, top["agency_code"].eqNullSafe(per_agency["_a"]), "left")
            .select("agency_code", "rank", "template", "rows",
                    (F.col("rows") / F.col("_closed")).alias("share"), "distinct_templates"))
