"""Canonical names, declared checks, violation listings and the leak check on small inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicqa.operators.checks import Check, Relation, leaked_rows, run_checks, violation_rows
from civicqa.operators.dimension import canonical_names, rank_variants, variant_counts
from civicqa.plans import jobs
from civicqa.plans.pipeline import build_layers
from tests.rows import raw_frame

AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def test_canonical_name_counts_null_names_and_skips_null_codes(spark):
    raw = raw_frame(spark, [
        {"agency": "A", "agency_name": None}, {"agency": "A", "agency_name": None},
        {"agency": "A", "agency_name": "Alpha"}, {"agency": None, "agency_name": "Ghost"},
        {"agency": "", "agency_name": "Blank"},
        {"agency": "B", "agency_name": "Beta"}, {"agency": "B", "agency_name": "beta"},
    ])
    staged = build_layers(raw).staged
    dim = {r["agency_code"]: r for r in canonical_names(staged).collect()}
    assert set(dim) == {"A", "", "B"}
    assert dim["A"]["canonical_name"] is None and dim["A"]["name_occurrences"] == 2
    assert dim["A"]["distinct_name_variants"] == 2 and dim["A"]["has_name_inconsistency"]
    assert dim["B"]["name_occurrences"] == 1 and dim["B"]["distinct_name_variants"] == 2
    ranks = rank_variants(variant_counts(staged)).where(F.col("agency_code") == "B").collect()
    assert sorted(r["name_rank"] for r in ranks) == [1, 2]


def _relations(spark, rows):
    lay = build_layers(raw_frame(spark, rows))
    return lay.relations(), lay


def test_each_check_kind_counts_as_declared(spark):
    rows = [
        {"unique_key": None, "status": "Closed"}, {"unique_key": "1"}, {"unique_key": "1"}, {"unique_key": "2"},
        {"unique_key": "3", "status": "weird", "agency": "TOOLONGCODE1"}, {"unique_key": "4", "status": "also"},
        {"unique_key": "5", "created_date": "2009-12-31T23:59:59.000", "latitude": "41.5"},
    ]
    relations, _ = _relations(spark, rows)
    checks = [
        Check("key_present", "staged", "unique_key", "not_null"),
        Check("closed_key_present", "staged", "unique_key", "not_null", where_sql="status = 'CLOSED'"),
        Check("key_unique", "staged", "unique_key", "unique"),
        Check("status_known", "staged", "status", "accepted_values", accepted=("CLOSED", "OPEN")),
        Check("created_in_range", "staged", "created_at", "between", min_value="2010-01-01T00:00:00"),
        Check("agency_length", "staged", "agency_code", "length_between", min_value="1", max_value="10"),
        Check("lat_in_box", "staged", "latitude", "between", severity="warn", where_sql="latitude is not null",
              min_value="40.4", max_value="40.95"),
        Check("no_leaks", "fact", "unique_key", "no_blocked_match"),
    ]
    report = {r["check_id"]: r for r in run_checks(spark, relations, checks, AS_OF).collect()}
    assert report["key_present"]["failures"] == 1 and report["key_present"]["status"] == "fail"
    assert report["closed_key_present"]["failures"] == 1
    assert report["key_unique"]["failures"] == 1
    assert report["status_known"]["failures"] == 2
    assert report["created_in_range"]["failures"] == 1
    assert report["agency_length"]["failures"] == 1
    assert report["lat_in_box"]["failures"] == 1 and report["lat_in_box"]["status"] == "warn"
    assert report["no_leaks"]["failures"] == 0 and report["no_leaks"]["status"] == "pass"


def test_violation_rows_render_values_as_plain_text(spark):
    rows = [{"unique_key": "9", "latitude": "41.500", "created_date": "2009-01-01T00:00:00.250"}]
    relations, _ = _relations(spark, rows)
    checks = [Check("L", "staged", "latitude", "between", min_value="40.4", max_value="40.95"),
              Check("T", "staged", "created_at", "between", min_value="2010-01-01T00:00:00"),
              Check("N", "staged", "due_at", "not_null")]
    got = {(r["check_id"], r["unique_key"], r["value"]) for r in violation_rows(relations, checks, AS_OF).collect()}
    assert got == {("L", "9", "41.5"), ("T", "9", "2009-01-01 00:00:00.25"), ("N", "9", None)}


def test_leaked_rows_give_one_row_per_clean_and_dirty_pair(spark):
    rows = [{"unique_key": "k"}, {"unique_key": "k"}, {"unique_key": "k", "latitude": None},
            {"unique_key": "k", "latitude": "0"}, {"unique_key": None, "latitude": None}, {"unique_key": None}]
    lay = build_layers(raw_frame(spark, rows))
    blocked = lay.flagged.where(F.col("is_geocoding_failed"))
    assert sorted(r[0] for r in leaked_rows(lay.fact, blocked).collect()) == ["k"] * 4
    relations = lay.relations()
    report = run_checks(spark, relations, [Check("X", "fact", "unique_key", "no_blocked_match")], AS_OF).collect()
    assert report[0]["failures"] == 4


def test_relation_scope_treats_unknown_predicate_as_outside(spark):
    relations, _ = _relations(spark, [{"status": None, "unique_key": None}])
    rel: Relation = relations["staged"]
    got = rel.base.select(rel.scope("status = 'CLOSED'").alias("s")).collect()[0]["s"]
    assert got is False


def test_the_whole_suite_reads_the_raw_table_four_times(spark, sf_small):
    layers = jobs.layers(spark, sf_small)
    report = run_checks(spark, layers.relations(), jobs.check_list(spark, sf_small), AS_OF)
    scans = report._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("parquet")
    assert 0 < scans <= 4
    # The same figures as when each leak check reads both of its sides by itself.
    apart = layers.relations(fact=layers.fact)
    assert report.collect() == run_checks(spark, apart, jobs.check_list(spark, sf_small), AS_OF).collect()
