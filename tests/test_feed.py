"""Landing, validating and paging feed deliveries; payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from civicqa.sources import feed

T0 = dt.datetime(2025, 7, 1)


ODD_PAYLOADS = [
    json.dumps({"unique_key": "1", "incident_zip": 10001, "bbl": 3071654685, "agency": " hsv ",
                "location": {"latitude": "40.7", "human_address": "{\"a\": 1}"}, "extra": {"x": [1]}}),
    json.dumps({"unique_key": None, "city": "Café", "status": True}),
    json.dumps({"created_date": "2024-01-01T00:00:00.000", "Unique_Key": "2"}),
    json.dumps({"unique_key": ""}),
    json.dumps({"unique_key": 77, "descriptor": ["a", "b"]}),
    json.dumps(["not", "an", "object"]),
    "{broken",
]


def test_run_summary_and_new_keys(spark, sf_small):
    from civicqa.plans import jobs
    summary = jobs.run_delivery_summary(spark, sf_small).collect()
    assert sum(r["deliveries"] for r in summary) == jobs.api_records(spark, sf_small).count()
    for r in jobs.new_vs_updated_keys(spark, sf_small).collect():
        assert r["delivered_keys"] == r["existing_keys"] + r["new_keys"]
    landed = jobs.land_api_records(spark, sf_small)
    assert landed.count() == jobs.api_records(spark, sf_small).count()
    assert landed.where(F.col("_loaded_at") != F.lit(jobs.FEED_LOADED_AT)).count() == 0


def test_http_reader_fetches_pages_on_executors(spark, scratch_dir):
    from civicqa.sources.http_feed import page_count, page_url, read_feed
    # Made-up pages served as local files, so no server is needed.
    objects = [{"unique_key": str(i), "incident_zip": 10000 + i} for i in range(7)]
    for offset in range(0, 12, 3):
        with open(f"{scratch_dir}/page_{offset}.json", "w") as fh:
            json.dump(objects[offset:offset + 3], fh)
    rows = read_feed(spark, f"file://{scratch_dir}/page_{{offset}}.json", page_size=3, max_rows=7)
    got = rows.orderBy("page_offset", "position").collect()
    assert [json.loads(r["payload"])["unique_key"] for r in got] == [str(i) for i in range(7)]
    landed = feed.land_records(rows, T0).collect()
    assert sorted(r["incident_zip"] for r in landed) == [str(10000 + i) for i in range(7)]
    assert page_count(0, 3) == 0 and page_count(500_000, 50_000) == 10 and page_count(500_001, 50_000) == 11
    assert page_url("https://x/resource.json", 100, 50) == "https://x/resource.json?$limit=50&$offset=100&$order=:id"


def test_parsed_records_land_as_text(spark):
    schema = "unique_key long, location struct<latitude:string>, tags array<string>, status string, extra string"
    df = spark.createDataFrame([(5, ("40.7",), ["a"], " Open", "x"), (None, None, None, None, None)], schema)
    got = feed.land_as_text(df, T0).collect()
    assert got[0]["unique_key"] == "5" and json.loads(got[0]["location"]) == {"latitude": "40.7"}
    assert got[0]["status"] == " Open" and got[0]["borough"] is None and "extra" not in got[0].asDict()
    assert got[1]["location"] is None and got[0]["_loaded_at"] == T0


def test_http_reader_without_a_cap_reads_waves_until_a_short_page(spark, scratch_dir):
    from civicqa.sources.http_feed import read_feed_to_end
    # Made-up pages served as local files; pages past the end are empty, as a feed returns them.
    objects = [{"unique_key": str(i)} for i in range(11)]
    for offset in range(0, 30, 2):
        with open(f"{scratch_dir}/page_{offset}.json", "w") as fh:
            json.dump(objects[offset:offset + 2], fh)
    # A full page after the short one is never part of the load.
    with open(f"{scratch_dir}/page_12.json", "w") as fh:
        json.dump([{"unique_key": "late1"}, {"unique_key": "late2"}], fh)
    rows = read_feed_to_end(spark, f"file://{scratch_dir}/page_{{offset}}.json", page_size=2, pages_per_wave=2)
    got = [json.loads(r["payload"])["unique_key"] for r in rows.orderBy("page_offset", "position").collect()]
    assert got == [str(i) for i in range(11)]
    # Four objects in pages of two: both pages are full, so the next wave's empty page ends the load.
    for offset in range(0, 8, 2):
        with open(f"{scratch_dir}/even_{offset}.json", "w") as fh:
            json.dump(objects[offset:offset + 2] if offset < 4 else [], fh)
    exact = read_feed_to_end(spark, f"file://{scratch_dir}/even_{{offset}}.json", page_size=2, pages_per_wave=2)
    assert sorted(json.loads(r["payload"])["unique_key"] for r in exact.collect()) == ["0", "1", "2", "3"]


def test_pages_that_are_cut_off_or_no_array_fail():
    from civicqa.sources.http_feed import page_objects
    assert list(page_objects(' [ {"a": 1.50} , [1, 2],\n"x"] ')) == ['{"a": 1.50}', "[1, 2]", '"x"'] and list(page_objects("[]")) == []
    for page in ('[{"a": 1}, {"b"', '[{"a": 1}', '{"message": "down"}', ""):
        with pytest.raises(ValueError):
            list(page_objects(page))
