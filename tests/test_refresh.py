"""Marts brought up to date run by run against full builds of the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicqa.operators.dimension import canonical_names
from civicqa.operators.flags import clean_fact
from civicqa.operators.summaries import quality_summary
from civicqa.plans import jobs
from civicqa.plans.pipeline import build_layers
from tests.conftest import norm_rows
from tests.rows import LOAD_1, raw_frame

MARTS = ("fct_requests", "dim_agency", "mart_dq_summary")
LATER = [LOAD_1 + dt.timedelta(days=n) for n in range(1, 5)]


def full_build(raw) -> list:
    """The three marts from every row at once."""
    flagged = build_layers(raw).flagged.where("unique_key IS NOT NULL").distinct()
    latest = flagged.groupBy("unique_key").agg(F.max("_loaded_at").alias("_loaded_at"))
    current = flagged.join(latest, ["unique_key", "_loaded_at"]).select(flagged.columns)
    return [norm_rows(df.collect()) for df in (clean_fact(current), canonical_names(current), quality_summary(current))]


def stored(marts) -> list:
    return [norm_rows(marts[m].collect()) for m in MARTS]


def runs(spark) -> list:
    """Made-up loads: requests that enter the fact, change in it, leave it and change their agency's name."""
    first = raw_frame(spark, [{"unique_key": str(i), "agency": "AB"[i % 2], "agency_name": f"Name {i % 3}"} for i in range(12)]
                      + [{"unique_key": "3", "agency": "B", "agency_name": "Name 0"}, {"unique_key": "90", "latitude": "0"}, {"unique_key": None}])
    second = raw_frame(spark, [{"unique_key": "0", "latitude": None}, {"unique_key": "1", "agency_name": "New"}, {"unique_key": "90"},
                               {"unique_key": "50", "agency": None}, {"unique_key": "50", "status": "Open"}, {"unique_key": "50", "status": "Open"}], LATER[1])
    third = raw_frame(spark, [{"unique_key": "0"}, {"unique_key": "50", "agency": "C"}, {"unique_key": None, "agency": "Z"}], LATER[2])
    late = raw_frame(spark, [{"unique_key": "1", "agency_name": "Older than known"}, {"unique_key": "2", "resolution_description": " "}], LATER[0])
    return [first, second, third, late]


def test_the_feed_refresh_equals_a_full_build(spark, sf_tiny):
    fact = jobs.refresh_marts_from_feed(spark, sf_tiny)
    records = jobs.api_records(spark, sf_tiny)
    everything = jobs.raw_requests(spark, sf_tiny).unionByName(jobs.feed.land_records(records, F.col("fetched_at")))
    assert norm_rows(fact.collect()) == full_build(everything)[0]
