"""Runnable jobs over a data folder, each a function of (spark, data_dir).

``data_dir`` holds the landed tables as Parquet (``service_requests``,
``api_records``, ``check_rules``).  Every job reads whole tables and returns
a DataFrame; jobs that publish also write their tables under the session's
warehouse folder, and stateful jobs keep their state under the folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicqa import session
from civicqa.operators import analyses as an
from civicqa.operators import dimension as dim
from civicqa.operators import raw_audit as audit
from civicqa.operators import dependencies, incidents, places, staging, trends
from civicqa.operators import summaries as summ
from civicqa.operators import versions as ver
from civicqa.operators.checks import (
    accepted_value_violations, append_report, duplicate_keys, leaked_rows, load_checks, report_history, run_checks,
    violation_rows,
)
from civicqa.operators.clustering import name_clusters
from civicqa.operators.flag_sources import flag_sources
from civicqa.operators.flags import FLAG_COLUMNS, any_blocking
from civicqa.operators.imputation import holdout_accuracy, impute_borough
from civicqa.plans.build import gated_build
from civicqa.plans import quarantine, refresh
from civicqa.plans.pipeline import Layers, build_layers, with_created_month
from civicqa.schema import CLOSED_STATUS, FACT_COLUMNS
from civicqa.sources import feed
from civicqa.sources.database import export_table
from civicqa.sources.paged_load import resumable_load
from civicqa.sources.stores import clustered_by_partition, merge_by_key, read_store, write_partitions
from civicqa.sources.tables import publish_table, read_raw_requests, read_table
from civicqa.streaming import feed_stream as fs

# The check time and report date used by the packaged jobs.
CHECK_AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
BACKLOG_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
STATE_AS_OF = dt.datetime(2025, 7, 3, 12, tzinfo=dt.timezone.utc)
# The load time stamped on feed deliveries landed by the packaged jobs.
FEED_LOADED_AT = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


# -- inputs ---------------------------------------------------------------------

def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_raw_requests(spark, f"{data_dir}/service_requests.parquet")


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, f"{data_dir}/api_records.parquet")


def layers(spark: SparkSession, data_dir: str) -> Layers:
    return build_layers(raw_requests(spark, data_dir)).expose()


def check_list(spark: SparkSession, data_dir: str):
    return load_checks(spark.read.parquet(f"{data_dir}/check_rules.parquet"))


def _root(spark: SparkSession) -> str:
    return session.lake_root(spark)


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{_root(spark)}/stores/{name}-{session.input_tag(data_dir)}"


def _checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{session.checkpoint_dir(spark)}/{name}-{session.input_tag(data_dir)}"


# -- layers and marts -------------------------------------------------------------

def stage_requests(spark, data_dir):
    """The staged layer, also exposed to SQL as ``staged_requests``."""
    return layers(spark, data_dir).staged


def flag_requests(spark, data_dir):
    """The flagged layer, also exposed to SQL as ``flagged_requests``."""
    return layers(spark, data_dir).flagged


def build_clean_fact(spark, data_dir):
    return publish_table(layers(spark, data_dir).fact, _root(spark), "marts", "fct_requests")


def build_agency_dimension(spark, data_dir):
    return publish_table(layers(spark, data_dir).dimension, _root(spark), "marts", "dim_agency")


def build_quality_summary(spark, data_dir):
    stored = publish_table(layers(spark, data_dir).summary, _root(spark), "marts", "mart_dq_summary")
    return summ.issues_by_count(stored)


def issues_by_percent(spark, data_dir):
    """The report query over the stored summary (rebuilt from the data first)."""
    stored = publish_table(layers(spark, data_dir).summary, _root(spark), "marts", "mart_dq_summary")
    return summ.issues_by_percent(stored)


def flag_totals(spark, data_dir):
    return summ.flag_totals(layers(spark, data_dir).flagged)


def agency_name_variants(spark, data_dir):
    return dim.rank_variants(dim.variant_counts(layers(spark, data_dir).staged))


def agency_name_variants_by_year(spark, data_dir):
    return dim.variants_by_year(layers(spark, data_dir).staged)


def fact_with_canonical_agency(spark, data_dir):
    lay = layers(spark, data_dir)
    return dim.attach_canonical_name(lay.fact, lay.dimension)


def attach_flags_to_fact(spark, data_dir):
    lay = layers(spark, data_dir)
    return an.attach_flags(lay.fact, lay.flagged, FLAG_COLUMNS)


def leaked_dirty_rows(spark, data_dir):
    lay = layers(spark, data_dir)
    return leaked_rows(lay.fact, lay.flagged.where(any_blocking()))


def cluster_agency_name_variants(spark, data_dir):
    return name_clusters(layers(spark, data_dir).staged)


def impute_unknown_borough(spark, data_dir):
    return impute_borough(layers(spark, data_dir).staged)


def borough_imputation_accuracy(spark, data_dir):
    """Held-out accuracy of the borough model per evidence column, against always guessing the top borough."""
    return holdout_accuracy(layers(spark, data_dir).staged)


# -- summaries ----------------------------------------------------------------------

def closed_scope_summary(spark, data_dir):
    return summ.scoped_summary(layers(spark, data_dir).flagged, F.col("status") == CLOSED_STATUS)


def quality_summary_by_agency(spark, data_dir):
    return summ.grouped_quality_summary(layers(spark, data_dir).flagged, ["agency_code"])


def quality_summary_by_month(spark, data_dir):
    month = F.trunc("created_at", "month").alias("created_month")
    return summ.grouped_quality_summary(layers(spark, data_dir).flagged, [month])


def quality_summary_by_channel(spark, data_dir):
    return summ.grouped_quality_summary(layers(spark, data_dir).flagged, ["channel"])


def quality_summary_by_load(spark, data_dir):
    """The six-rule summary per load, to see whether each new load is cleaner than the last."""
    return summ.grouped_quality_summary(layers(spark, data_dir).flagged, ["_loaded_at"])


def agency_borough_matrix(spark, data_dir):
    """Requests per agency and staged borough, with each agency's share of unknown boroughs."""
    return an.agency_borough_matrix(layers(spark, data_dir).staged)


def weekly_flag_rate_trend(spark, data_dir):
    week = F.date_trunc("week", "created_at").cast("date").alias("week_start")
    return summ.grouped_quality_summary(layers(spark, data_dir).flagged, [week])


def flag_overlap_matrix(spark, data_dir):
    return summ.flag_overlap(layers(spark, data_dir).flagged)


def quality_rollup_agency_complaint(spark, data_dir):
    return summ.rollup_flag_counts(layers(spark, data_dir).flagged)


def fact_exclusion_reconciliation(spark, data_dir):
    return summ.fact_reconciliation(layers(spark, data_dir).flagged)


# -- checks -------------------------------------------------------------------------

def check_report_history(spark, data_dir):
    """Run the check suite, append its report with the run time, and return every stored run.

    Failures per check can then be trended across builds; each row also
    carries the change since that check's previous run.
    """
    lay = layers(spark, data_dir)
    report = run_checks(spark, lay.relations(), check_list(spark, data_dir), CHECK_AS_OF)
    path = _store(spark, data_dir, "check_report_history")
    append_report(report, path, dt.datetime.now(dt.timezone.utc))
    return report_history(spark, path)


def run_check_suite(spark, data_dir):
    lay = layers(spark, data_dir)
    report = run_checks(spark, lay.relations(), check_list(spark, data_dir), CHECK_AS_OF)
    return publish_table(report, _root(spark), "audit", "check_report").orderBy("check_id")


def gated_build_and_publish(spark, data_dir):
    """Stage, flag, check, publish the allowed marts; one row per mart with what blocked it."""
    result = gated_build(spark, layers(spark, data_dir), check_list(spark, data_dir), CHECK_AS_OF, _root(spark))
    return result.marts


def quarantine_and_publish(spark, data_dir, as_of: dt.datetime | None = CHECK_AS_OF):
    """Set rows that break checks aside, publish the marts from the rest; the outcome of every raw row.

    With ``as_of=None`` checks use the current time.
    """
    return quarantine.quarantine_and_publish(
        spark, raw_requests(spark, data_dir), check_list(spark, data_dir), _root(spark), as_of).outcomes


def check_violation_rows(spark, data_dir):
    lay = layers(spark, data_dir)
    return violation_rows(lay.relations(), check_list(spark, data_dir), CHECK_AS_OF)


def accepted_values_violations(spark, data_dir):
    lay = layers(spark, data_dir)
    return accepted_value_violations(lay.relations(), check_list(spark, data_dir))


def duplicate_unique_keys(spark, data_dir):
    return duplicate_keys(layers(spark, data_dir).staged)


# -- raw audits ----------------------------------------------------------------------

def exact_duplicate_rows(spark, data_dir):
    return audit.exact_duplicate_rows(raw_requests(spark, data_dir))


def conflicting_key_versions(spark, data_dir):
    return audit.conflicting_key_versions(raw_requests(spark, data_dir))


def raw_column_profile(spark, data_dir):
    return audit.raw_column_profile(raw_requests(spark, data_dir))


def raw_value_variants(spark, data_dir):
    return audit.raw_value_variants(raw_requests(spark, data_dir))


def unparseable_timestamps(spark, data_dir):
    """Unparseable timestamp texts; rows holding them are written to a quarantine table."""
    raw = raw_requests(spark, data_dir)
    _, quarantined = audit.split_unparseable(raw)
    publish_table(quarantined, _root(spark), "quarantine", "service_requests_bad_timestamps")
    return audit.unparseable_timestamps(raw)


def load_batch_audit(spark, data_dir):
    return audit.load_batch_audit(raw_requests(spark, data_dir))


# -- versions ------------------------------------------------------------------------

def latest_request_versions(spark, data_dir):
    return ver.latest_versions(raw_requests(spark, data_dir))


def request_state_as_of(spark, data_dir, as_of: dt.datetime = STATE_AS_OF):
    return ver.state_as_of(raw_requests(spark, data_dir), as_of)


def status_transitions_between_loads(spark, data_dir):
    return ver.status_transitions(raw_requests(spark, data_dir))


def request_history_versions(spark, data_dir):
    """Bring the stored history up to date with the raw table and return it.

    Every load of the raw table is merged with the stored versions, so late
    loads and rows added to a known load are kept as well.
    """
    raw = raw_requests(spark, data_dir)
    path = _store(spark, data_dir, "request_history")
    return merge_by_key(spark, path, raw, "unique_key", ver.update_history).select(*ver.HISTORY_COLUMNS)


def request_versions(spark, data_dir):
    """All versions of each request with their arrival: landed rows, then feed deliveries."""
    landed = raw_requests(spark, data_dir)
    versions = landed.where(F.col("unique_key").isNotNull()).select(
        *[c for c in landed.columns if c != "_loaded_at"], F.col("_loaded_at").alias("arrived_at"))
    return versions.unionByName(fs.delivered_versions(api_records(spark, data_dir)))


def request_field_changes(spark, data_dir):
    """Every change to a request's fields across loads and deliveries."""
    return ver.field_changes(request_versions(spark, data_dir))


# -- analyses ------------------------------------------------------------------------

def coordinate_failure_reasons(spark, data_dir):
    return an.coordinate_failure_reasons(raw_requests(spark, data_dir))


def duration_anomalies_by_type(spark, data_dir):
    return an.duration_anomalies(layers(spark, data_dir).flagged)


def response_time_stats_by_agency(spark, data_dir):
    return an.response_time_stats(an.documented_closures(layers(spark, data_dir).flagged))


def response_time_histogram(spark, data_dir):
    return an.response_time_histogram(layers(spark, data_dir).fact)


def open_request_backlog(spark, data_dir):
    return an.open_backlog(layers(spark, data_dir).staged, BACKLOG_AS_OF)


def stale_open_requests_by_board(spark, data_dir):
    """Open requests per community board older than the board's own 90th percentile of closure time."""
    return an.stale_open_by_board(layers(spark, data_dir).flagged, BACKLOG_AS_OF)


def resolution_text_templates(spark, data_dir):
    """The ten most common resolution texts per agency once numbers and dates are masked."""
    return an.resolution_templates(layers(spark, data_dir).staged)


def due_date_compliance_by_agency(spark, data_dir):
    return an.due_date_compliance(layers(spark, data_dir).fact)


def requests_by_day_and_borough(spark, data_dir):
    return an.requests_by_day_and_borough(layers(spark, data_dir).staged)


def approx_response_time_percentiles(spark, data_dir):
    return an.approx_response_percentiles(layers(spark, data_dir).fact)


def approx_distinct_requests_by_agency(spark, data_dir):
    return an.approx_distinct_keys(layers(spark, data_dir).staged)


def approx_top_complaint_types(spark, data_dir):
    return an.top_types_per_borough(layers(spark, data_dir).staged)


def geocoding_failures_by_zip(spark, data_dir):
    return an.geocoding_failures_by_zip(layers(spark, data_dir).flagged)


def top_complaint_types_by_missing_resolution(spark, data_dir):
    return an.top_types_by_missing_resolution(layers(spark, data_dir).flagged)


def recover_borough_from_board(spark, data_dir):
    return an.recover_borough(layers(spark, data_dir).staged)


def zip_format_profile(spark, data_dir):
    return an.zip_format_profile(layers(spark, data_dir).staged)


def geocoded_grid_density(spark, data_dir):
    return an.grid_density(layers(spark, data_dir).fact)


def recurring_address_episodes(spark, data_dir):
    latest = ver.latest_versions(raw_requests(spark, data_dir))
    return an.address_episodes(build_layers(latest).staged)


def monthly_response_change_by_agency(spark, data_dir):
    return an.monthly_median_change(an.documented_closures(layers(spark, data_dir).flagged))


def recover_coordinates_from_address(spark, data_dir):
    """Coordinates for requests whose geocoding failed, from others at the same address."""
    return places.recover_coordinates(layers(spark, data_dir).flagged)


def publish_repaired_fact(spark, data_dir):
    """The fact of current rows, with coordinates and boroughs recovered from other rows, published beside the strict one."""
    repaired = places.repaired_fact(refresh.current_rows(layers(spark, data_dir).flagged))
    return publish_table(repaired, _root(spark), "marts", "fct_requests_repaired")


def repeat_callers_by_address_and_day(spark, data_dir):
    """Requests that repeat an open one of the same type, address and day, with the newest load included."""
    recent = read_raw_requests(spark, f"{data_dir}/recent_requests.parquet")
    rows = ver.rows_of_latest_load(raw_requests(spark, data_dir).unionByName(recent))
    return places.repeat_callers(build_layers(rows).staged)


def borough_boundary_mismatch(spark, data_dir):
    """Per agency, requests located in another borough than the one they name."""
    return places.boundary_mismatches(layers(spark, data_dir).flagged, read_table(spark, f"{data_dir}/borough_boxes.parquet"))


def agency_backlog_by_month(spark, data_dir):
    """Requests opened, closed and still open per agency and month."""
    return trends.backlog_by_month(raw_requests(spark, data_dir), BACKLOG_AS_OF)


def category_drift_by_load(spark, data_dir):
    """How far each load's mix of categories is from that of all earlier loads."""
    return trends.category_drift(layers(spark, data_dir).staged)


def trace_flags_to_source(spark, data_dir):
    """Combinations of agency, complaint type, place type, city and channel that bring far more bad rows than any wider group."""
    return flag_sources(layers(spark, data_dir).flagged)


def field_dependencies(spark, data_dir):
    """How far each category or place field determines every other one, over current rows."""
    return dependencies.field_dependencies(refresh.current_rows_of_table(layers(spark, data_dir).raw, staging.stage_requests))


def link_reports_of_one_incident(spark, data_dir):
    """Requests old and new that report one incident, with the incident they belong to."""
    recent = read_raw_requests(spark, f"{data_dir}/recent_requests.parquet")
    place = {"x": "x_coordinate_state_plane", "y": "y_coordinate_state_plane"}
    raw = raw_requests(spark, data_dir).unionByName(recent).withColumns({c: incidents.whole_number(F.col(text)) for c, text in place.items()})
    current = refresh.current_rows_of_table(raw, lambda rows: staging.stage_requests(rows, keep=list(place)))
    needed = ["unique_key", "complaint_type", "created_at", *place]
    rest = F.hash(*[c for c in current.columns if c not in needed])  # worked out too, so that malformed times are noticed
    return incidents.linked_reports(current.select(*needed, rest.alias("_rest")).checkpoint())


# -- the feed --------------------------------------------------------------------------

def land_api_records(spark, data_dir, loaded_at: dt.datetime = FEED_LOADED_AT):
    """Land every delivery as a raw row and replace the raw table (the old one stays if this fails)."""
    landed = feed.land_records(api_records(spark, data_dir), loaded_at)
    return publish_table(landed, _root(spark), "raw", "service_requests")


def refresh_marts_from_feed(spark, data_dir):
    """Bring the published marts up to date run by run with the feed's new and changed requests; the fact after the last run."""
    session.checkpoint_dir(spark)
    records = api_records(spark, data_dir)
    marts = refresh.start_marts(spark, raw_requests(spark, data_dir), _root(spark))
    for run_id, in records.select("run_id").distinct().orderBy("run_id").collect():  # a few runs
        landed = feed.land_records(records.where(F.col("run_id") == run_id), F.col("fetched_at"))
        marts = refresh.apply_run(spark, landed, _root(spark))
    return marts["fct_requests"]


def capped_paged_load(spark, data_dir, page_size: int = feed.PAGE_SIZE, max_rows: int = feed.MAX_ROWS):
    records = api_records(spark, data_dir)
    plan = feed.page_plan(records, page_size, max_rows).checkpoint(eager=True)
    landed = feed.land_records(feed.capped_records(records, plan), FEED_LOADED_AT)
    publish_table(landed, _root(spark), "raw", "service_requests_capped")
    return feed.capped_page_counts(plan)


def resume_interrupted_load(spark, data_dir):
    path = _store(spark, data_dir, "paged_landing")
    return resumable_load(spark, api_records(spark, data_dir), f"{path}/pages", f"{path}/progress", pages_per_commit=1_000)


def validate_api_payloads(spark, data_dir):
    """Schema problems per delivery; bad deliveries are also written apart for review.

    Only bad deliveries have problems, so the problem rows are listed from
    the quarantine table just written: all payloads are parsed once, and
    only the bad ones a second time.
    """
    _, bad = feed.split_valid(api_records(spark, data_dir))
    quarantined = publish_table(bad, _root(spark), "quarantine", "api_records_invalid")
    return feed.validate_payloads(quarantined)


def payload_field_profile(spark, data_dir):
    return feed.payload_field_profile(api_records(spark, data_dir))


def delivery_lag_by_fetch_hour(spark, data_dir):
    """Per fetch hour, how long after creation deliveries arrive (p50, p90, max), to size stream state."""
    return feed.delivery_lag_by_fetch_hour(api_records(spark, data_dir))


def run_delivery_summary(spark, data_dir):
    return feed.run_delivery_summary(api_records(spark, data_dir))


def new_vs_updated_keys(spark, data_dir):
    return feed.new_vs_updated_keys(api_records(spark, data_dir), raw_requests(spark, data_dir))


def end_to_end_feed_build(spark, data_dir):
    """Land the feed (replacing raw), then the gated build over the landed rows; returns their summary."""
    raw = land_api_records(spark, data_dir)
    lay = build_layers(raw).expose()
    gated_build(spark, lay, check_list(spark, data_dir), CHECK_AS_OF, _root(spark))
    return lay.summary


# -- stores ----------------------------------------------------------------------------

def partitioned_fact_rebuild(spark, data_dir):
    """Write the fact partitioned by creation month, replacing every month that this build has requests of.

    A month whose requests are all blocked is replaced too: each month holds
    one marker row, left out on reading, so that it is written even without facts.
    """
    path = _store(spark, data_dir, "fct_requests_by_month")
    lay = layers(spark, data_dir)
    months = with_created_month(lay.staged).select("created_month").distinct().withColumn("_is_fact", F.lit(False))
    rows = (with_created_month(lay.fact).withColumn("_is_fact", F.lit(True))
            .unionByName(months, allowMissingColumns=True))
    write_partitions(clustered_by_partition(rows, ["created_month"]), path, ["created_month"])
    return spark.read.schema(rows.schema).parquet(path).where("_is_fact").select(*FACT_COLUMNS, "created_month")


def incremental_upsert_requests(spark, data_dir):
    """Merge landed versions, then feed deliveries, into the keyed current-state table."""
    path = _store(spark, data_dir, "current_requests")
    merged = merge_by_key(spark, path, request_versions(spark, data_dir), "unique_key", fs.keep_latest)
    return merged.select(*ver.CURRENT_COLUMNS)


def export_fact_to_database(spark, data_dir, url: str | None = None):
    """Write the fact into a database table in batches of 1,000 and read it back.

    Without a ``url`` an embedded in-memory database inside this process is used.
    """
    return export_table(layers(spark, data_dir).fact, url, "fct_requests")


# -- streams ---------------------------------------------------------------------------

def stream_land_api_records(spark, data_dir):
    sink = _store(spark, data_dir, "raw_stream")
    fs.land_stream(fs.read_deliveries(spark, f"{data_dir}/api_records.parquet"), sink,
                   _checkpoint(spark, data_dir, "land_stream"))
    return spark.read.parquet(sink)


def stream_dedupe_deliveries(spark, data_dir):
    sink = _store(spark, data_dir, "distinct_payloads")
    fs.dedupe_stream(fs.read_deliveries(spark, f"{data_dir}/api_records.parquet"), sink,
                     _checkpoint(spark, data_dir, "distinct_payloads"))
    return fs.deduped_deliveries(spark, sink)


def stream_quality_counts(spark, data_dir):
    sink = _store(spark, data_dir, "quality_stream")
    fs.quality_count_stream(fs.read_deliveries(spark, f"{data_dir}/api_records.parquet"), sink,
                            _checkpoint(spark, data_dir, "quality_stream"))
    return fs.quality_counts(spark, sink)


def stream_hourly_request_counts(spark, data_dir):
    sink = _store(spark, data_dir, "hourly_stream")
    fs.hourly_request_stream(fs.read_deliveries(spark, f"{data_dir}/api_records.parquet"), sink,
                             _checkpoint(spark, data_dir, "hourly_stream"))
    return fs.hourly_requests(spark, sink)


def stream_upsert_current_requests(spark, data_dir):
    """Seed the current-state table from landed versions, then merge the delivery stream into it."""
    path = _store(spark, data_dir, "current_requests_stream")
    landed = raw_requests(spark, data_dir)
    versions = landed.where(F.col("unique_key").isNotNull()).select(
        *[c for c in landed.columns if c != "_loaded_at"], F.col("_loaded_at").alias("arrived_at"))
    merge_by_key(spark, path, versions, "unique_key", fs.keep_latest_landed, read_back=False)
    fs.upsert_stream(fs.read_deliveries(spark, f"{data_dir}/api_records.parquet"), path,
                     _checkpoint(spark, data_dir, "upsert_stream"))
    return read_store(spark, path, "unique_key").select(*ver.CURRENT_COLUMNS)
