"""Each job gives exactly the rows of its independent DuckDB statement at sf0.01."""

from __future__ import annotations

import os

import pytest

from civicqa.plans import jobs
from civicqa.plans import reference_sql as sql
from tests.conftest import duck, norm_rows

PAIRS = {
    "stage_requests": sql.STAGED_LAYER,
    "flag_requests": sql.FLAGGED_LAYER,
    "build_clean_fact": sql.CLEAN_FACT,
    "build_agency_dimension": sql.AGENCY_DIMENSION,
    "build_quality_summary": sql.QUALITY_SUMMARY,
    "issues_by_percent": sql.QUALITY_SUMMARY_BY_PERCENT,
    "flag_totals": sql.FLAG_TOTALS,
    "agency_name_variants": sql.NAME_VARIANTS,
    "agency_name_variants_by_year": sql.NAME_VARIANTS_BY_YEAR,
    "closed_scope_summary": sql.CLOSED_SCOPE_SUMMARY,
    "quality_summary_by_agency": sql.QUALITY_SUMMARY_BY_AGENCY,
    "quality_summary_by_channel": sql.QUALITY_SUMMARY_BY_CHANNEL,
    "quality_summary_by_month": sql.QUALITY_SUMMARY_BY_MONTH,
    "weekly_flag_rate_trend": sql.WEEKLY_FLAG_RATES,
    "flag_overlap_matrix": sql.FLAG_PAIR_COUNTS,
    "quality_rollup_agency_complaint": sql.QUALITY_ROLLUP,
    "fact_exclusion_reconciliation": sql.FACT_RECONCILIATION,
    "duplicate_unique_keys": sql.DUPLICATE_KEYS,
    "leaked_dirty_rows": sql.LEAKED_DIRTY_ROWS,
    "attach_flags_to_fact": sql.FACT_WITH_FLAGS,
    "exact_duplicate_rows": sql.EXACT_DUPLICATE_ROWS,
    "conflicting_key_versions": sql.CONFLICTING_KEY_VERSIONS,
    "raw_column_profile": sql.RAW_COLUMN_PROFILE,
    "raw_value_variants": sql.RAW_VALUE_VARIANTS,
    "load_batch_audit": sql.LOAD_BATCH_AUDIT,
    "unparseable_timestamps": sql.UNPARSEABLE_TIMESTAMPS,
    "coordinate_failure_reasons": sql.COORDINATE_FAILURE_REASONS,
    "duration_anomalies_by_type": sql.DURATION_ANOMALIES,
    "response_time_stats_by_agency": sql.RESPONSE_TIME_STATS,
    "monthly_response_change_by_agency": sql.MONTHLY_MEDIAN_CHANGE,
    "response_time_histogram": sql.RESPONSE_TIME_HISTOGRAM,
    "open_request_backlog": sql.OPEN_BACKLOG,
    "due_date_compliance_by_agency": sql.DUE_DATE_COMPLIANCE,
    "requests_by_day_and_borough": sql.REQUESTS_BY_DAY_AND_BOROUGH,
    "geocoding_failures_by_zip": sql.GEOCODING_FAILURES_BY_ZIP,
    "top_complaint_types_by_missing_resolution": sql.TOP_TYPES_MISSING_RESOLUTION,
    "recover_borough_from_board": sql.RECOVER_BOROUGH,
    "zip_format_profile": sql.ZIP_FORMAT_PROFILE,
    "geocoded_grid_density": sql.GRID_DENSITY,
    "run_delivery_summary": sql.RUN_DELIVERY_SUMMARY,
    "new_vs_updated_keys": sql.NEW_VS_UPDATED_KEYS,
    "payload_field_profile": sql.PAYLOAD_FIELD_PROFILE,
    "capped_paged_load": sql.CAPPED_PAGE_COUNTS,
    "quality_summary_by_load": sql.QUALITY_SUMMARY_BY_LOAD,
    "agency_borough_matrix": sql.AGENCY_BOROUGH_MATRIX,
    "land_api_records": sql.LANDED_DELIVERIES,
    "end_to_end_feed_build": sql.FEED_QUALITY_SUMMARY,
    "stream_quality_counts": sql.FEED_QUALITY_SUMMARY,
    "stream_hourly_request_counts": sql.FEED_HOURLY_DISTINCT_REQUESTS,
    "stream_dedupe_deliveries": sql.DISTINCT_PAYLOADS,
    "fact_with_canonical_agency": sql.FACT_WITH_CANONICAL_NAME,
    "accepted_values_violations": sql.ACCEPTED_VALUE_VIOLATIONS,
    "partitioned_fact_rebuild": sql.FACT_BY_MONTH,
    "export_fact_to_database": sql.CLEAN_FACT,
    "validate_api_payloads": sql.PAYLOAD_PROBLEMS,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, sf_small, name):
    got = getattr(jobs, name)(spark, sf_small)
    want = duck(sf_small).sql(PAIRS[name])
    assert list(got.columns) == [c for c in want.columns], name
    assert norm_rows(got.collect()) == norm_rows(want.fetchall())


@pytest.mark.parametrize("name", ["build_quality_summary", "flag_totals", "raw_column_profile",
                                  "agency_name_variants", "load_batch_audit", "leaked_dirty_rows",
                                  "build_agency_dimension", "fact_with_canonical_agency", "build_clean_fact",
                                  "duplicate_unique_keys", "exact_duplicate_rows", "conflicting_key_versions",
                                  "attach_flags_to_fact", "response_time_stats_by_agency"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    # The odd copy holds NULLs, repeated rows and repeated keys.
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    got = getattr(jobs, name)(spark, folder)
    want = duck(folder).sql(PAIRS[name])
    assert norm_rows(got.collect()) == norm_rows(want.fetchall())
