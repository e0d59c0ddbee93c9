"""Jobs run again after their input has changed, and typing at its edges; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from civicqa import __main__ as command
from civicqa.functions.parse import iso_timestamp_ok, parse_timestamp
from civicqa.operators import versions
from civicqa.operators.analyses import grid_cell
from civicqa.operators.ranks import values_at_fractions
from civicqa.plans import jobs
from civicqa.sources import feed
from tests.rows import LOAD_1, LOAD_2, raw_frame

BETWEEN = dt.datetime(2025, 7, 2, 12, 0)


def test_a_late_load_takes_its_place_in_the_history(spark):
    first = raw_frame(spark, [{"status": "Open"}]).unionByName(raw_frame(spark, [{"status": "Closed"}], LOAD_2))
    late = raw_frame(spark, [{"status": "Pending"}], BETWEEN)
    history = versions.update_history(versions.update_history(None, first), late)
    found = [(r["version"], r["status"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history.orderBy("version").collect()]
    assert found == [(1, "Open", LOAD_1, BETWEEN, False), (2, "Pending", BETWEEN, LOAD_2, False), (3, "Closed", LOAD_2, None, True)]


def test_a_month_that_turns_dirty_loses_its_old_facts(spark, scratch_dir):
    good, bad = {"unique_key": "1"}, {"unique_key": "1", "latitude": None, "longitude": None}
    april = {"unique_key": "2", "created_date": "2024-04-01T10:00:00.000", "closed_date": "2024-04-02T10:00:00.000"}
    for rows, keys in (([good, april], {"1", "2"}), ([bad], {"2"})):
        raw_frame(spark, rows).write.mode("overwrite").parquet(f"{scratch_dir}/service_requests.parquet")
        assert {r["unique_key"] for r in jobs.partitioned_fact_rebuild(spark, scratch_dir).collect()} == keys


@pytest.mark.parametrize("text", ["12:30", "2024", " 2024-01-01", "2024-13-01", "2024-01-01T10:00:00.000 "])
def test_malformed_timestamps_fail_and_the_audit_names_them(spark, text):
    row = spark.createDataFrame([(text,)], "t string")
    assert not row.select(iso_timestamp_ok(F.col("t"))).first()[0]
    assert row.select(parse_timestamp(F.col("t"), strict=False)).first()[0] is None
    with pytest.raises(Exception, match="unparseable"):
        row.select(parse_timestamp(F.col("t"))).collect()


def test_a_value_on_most_rows_is_counted_before_it_moves(spark):
    rows = spark.range(5000).select(F.lit("a").alias("g"), F.when(F.col("id") < 4000, 7).otherwise(F.col("id")).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = values_at_fractions(rows, ["g"], "v", {"half": 0.5, "late": 0.9}).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (found["n"], found["half"], found["late"]) == (5000, 7, 4499)


def test_cells_round_down_exactly(spark):
    cells = spark.sql("SELECT CAST('40.709999999999999999' AS DECIMAL(38, 18)) c UNION ALL SELECT CAST('-73.991' AS DECIMAL(38, 18))")
    assert {r[0] for r in cells.select(grid_cell(F.col("c"))).collect()} == {decimal.Decimal("40.70"), decimal.Decimal("-74.00")}


def test_a_run_without_keys_has_a_row(spark):
    records = spark.createDataFrame([(1, '{"unique_key": "5"}'), (2, "{}")], "run_id bigint, payload string")
    found = {tuple(r) for r in feed.new_vs_updated_keys(records, raw_frame(spark, [{"unique_key": "5"}])).collect()}
    assert found == {(1, 1, 1, 0), (2, 0, 0, 0)}


@pytest.mark.parametrize(("agency", "status"), [("HSV", 0), (None, 1)])
def test_the_build_command_ends_with_an_error_when_an_error_check_fails(spark, scratch_dir, agency, status):
    raw_frame(spark, [{"agency": agency}]).write.parquet(f"{scratch_dir}/service_requests.parquet")
    spark.createDataFrame([("T01", "staged", "agency_code", "not_null", "error", None, None, None, None)],
                          "check_id string, relation string, column_name string, kind string, severity string, where_sql string, "
                          "accepted array<string>, min_value string, max_value string").write.parquet(f"{scratch_dir}/check_rules.parquet")
    assert command.main(["build", scratch_dir]) == status
