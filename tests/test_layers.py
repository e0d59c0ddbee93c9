"""Staging, flags, the fact and the summary on hand-built edge rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicqa.operators.flags import flag_requests
from civicqa.operators.staging import stage_requests
from civicqa.operators.summaries import flag_totals, quality_summary
from civicqa.plans.pipeline import build_layers
from tests.rows import raw_frame


def staged_one(spark, **fields):
    return stage_requests(raw_frame(spark, [fields])).collect()[0]


def flagged_one(spark, **fields):
    return flag_requests(stage_requests(raw_frame(spark, [fields]))).collect()[0]


@pytest.mark.parametrize("text,expected", [
    ("40.7", Decimal("40.7")), ("40.", Decimal("40")), ("-73.95", Decimal("-73.95")), ("0", Decimal("0")),
    (" 40.7", None), ("40.7\n", None), (".5", None), ("+40.71", None), ("4.07e1", None), ("n/a", None),
    ("", None), (None, None),
])
def test_coordinates_parse_only_plain_decimal_text(spark, text, expected):
    assert staged_one(spark, latitude=text)["latitude"] == expected


def test_text_is_stripped_of_spaces_only(spark):
    row = staged_one(spark, unique_key=" 7 ", agency=" hsv ", agency_name="\tName  x ",
                     borough=None, status=" closed", incident_zip="  ")
    assert row["unique_key"] == " 7 "
    assert row["agency_code"] == "HSV"
    assert row["agency_name"] == "\tName  x "
    assert row["borough"] == "UNSPECIFIED"
    assert row["status"] == "CLOSED"
    assert row["incident_zip"] == ""
    assert staged_one(spark, borough="")["borough"] == ""


def test_empty_timestamp_is_null_and_malformed_text_fails(spark):
    assert staged_one(spark, closed_date="")["closed_at"] is None
    with pytest.raises(PySparkException):
        staged_one(spark, closed_date="03/02/2024")


def test_layers_keep_every_row_and_column_order(spark):
    raw = raw_frame(spark, [{}, {}, {"unique_key": None}])
    lay = build_layers(raw)
    assert lay.staged.count() == lay.flagged.count() == 3
    assert lay.flagged.columns[:25] == lay.staged.columns


@pytest.mark.parametrize("closed,inverted,outlier,hours", [
    ("2024-03-01T10:00:00.000", False, False, 0.0),
    ("2024-03-01T09:00:00.000", True, True, None),
    ("2029-02-28T10:00:00.000", False, False, 1825 * 24.0),
    ("2029-02-28T10:00:01.000", False, True, 1825 * 24.0 + 1 / 3600),
    (None, False, False, None),
])
def test_time_flags(spark, closed, inverted, outlier, hours):
    row = flagged_one(spark, created_date="2024-03-01T10:00:00.000", closed_date=closed)
    assert row["is_timeline_inverted"] is inverted
    assert row["is_response_time_outlier"] is outlier
    assert row["response_time_hours"] == pytest.approx(hours) if hours is not None else row["response_time_hours"] is None


@pytest.mark.parametrize("lat,lon,failed", [
    ("40.4", "-74.26", False), ("40.95", "-73.70", False), ("40.950000000000001", "-73.9", True),
    ("40.39", "-73.9", True), ("0", "-73.9", True), ("40.7", None, True), ("40.7", "-73.69", True),
])
def test_geocoding_flag_compares_exact_decimals(spark, lat, lon, failed):
    assert flagged_one(spark, latitude=lat, longitude=lon)["is_geocoding_failed"] is failed


def test_text_flags_are_never_null(spark):
    row = flagged_one(spark, status=None, resolution_description=None, incident_address="\t", created_date=None)
    assert row["is_missing_resolution"] is False
    assert row["is_address_missing"] is False
    assert row["is_timeline_inverted"] is False
    assert flagged_one(spark, status="closed", resolution_description="   ")["is_missing_resolution"] is True
    assert flagged_one(spark, incident_address="  ")["is_address_missing"] is True


def test_summary_of_empty_input_keeps_six_rows_with_null_counts(spark):
    empty = flag_requests(stage_requests(raw_frame(spark, [{}]).limit(0)))
    rows = quality_summary(empty).collect()
    assert len(rows) == 6
    assert all(r["total_rows"] == 0 and r["affected_rows"] is None and r["pct_affected"] is None for r in rows)
    totals = flag_totals(empty).collect()[0]
    assert totals["total_rows"] == 0 and totals["timeline_inverted"] is None


@pytest.mark.parametrize("affected,total,pct", [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (1, 800, 0.13),
                                                (201, 20000, 1.01), (0, 5, 0.0)])
def test_percentages_round_half_away_from_zero(spark, affected, total, pct):
    rows = [{"borough": None}] * affected + [{}] * (total - affected)
    flagged = flag_requests(stage_requests(raw_frame(spark, rows)))
    got = {r["dq_issue"]: r for r in quality_summary(flagged).collect()}
    assert got["Borough = UNSPECIFIED"]["pct_affected"] == pct


def test_fact_plus_blocked_rows_is_all_rows(spark, sf_small):
    from civicqa.plans import jobs
    lay = jobs.layers(spark, sf_small)
    blocked = lay.flagged.where(F.col("is_timeline_inverted") | F.col("is_response_time_outlier")
                                | F.col("is_geocoding_failed")).count()
    assert lay.fact.count() + blocked == lay.flagged.count()
    inverted_not_outlier = lay.flagged.where(F.col("is_timeline_inverted") & ~F.col("is_response_time_outlier"))
    assert inverted_not_outlier.count() == 0
