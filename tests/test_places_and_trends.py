"""Address, borough and load analyses against hand-built rows and plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from civicqa.operators import places, trends, versions
from civicqa.plans.pipeline import build_layers
from tests.rows import LOAD_1, LOAD_2, raw_frame

FAILED = {"latitude": None, "longitude": None}


def test_coordinates_come_from_the_commonest_pair_at_the_address(spark):
    home = {"incident_address": "1 Main  Street", "city": "Town"}
    raw = raw_frame(spark, [
        {**home, **FAILED, "unique_key": "lost", "incident_address": " 1 MAIN\tSTREET "}, {**FAILED, "unique_key": "nowhere", "incident_address": None},
        {**home, "latitude": "40.8"}, {**home, "latitude": "40.7"}, {**home, "latitude": "40.70", "city": "TOWN "}, {**home, "city": None, "latitude": "40.9"}])
    found = {r["unique_key"]: tuple(r)[1:] for r in places.recover_coordinates(build_layers(raw).flagged).collect()}
    assert found == {"lost": ("1 MAIN STREET", "TOWN", Decimal("40.7"), Decimal("-73.9"), 2, 2), "nowhere": (None, None, None, None, 0, 0)}


@pytest.mark.parametrize("seed", range(3))
def test_repeat_callers_equal_a_comparison_of_all_pairs(spark, seed):
    pick = random.Random(seed)
    at = lambda minute: f"2024-03-01T{minute // 60:02}:{minute % 60:02}:00.000"
    rows = []
    for _ in range(90):
        start = pick.randrange(0, 60)
        rows.append({"unique_key": str(pick.randrange(35)), "created_date": at(start), "incident_address": pick.choice(["a st", "A  ST", "b st", None]),
                     "closed_date": pick.choice([None, at(start + pick.randrange(0, 30))]), "status": pick.choice(["Closed", "Open", None]),
                     "complaint_type": pick.choice(["Noise", "noise", "Dirt"]), "open_data_channel_type": pick.choice(["PHONE", None])})
    staged = build_layers(raw_frame(spark, rows)).staged
    want: dict = {}
    for r in rows:
        for s in rows:
            same = r["incident_address"] and s["incident_address"] and r["incident_address"][0].upper() == s["incident_address"][0].upper()
            lasts = s["closed_date"] > r["created_date"] if s["closed_date"] else s["status"] != "Closed"
            if (same and lasts and r["unique_key"] != s["unique_key"] and s["created_date"] < r["created_date"]
                    and r["complaint_type"].upper() == s["complaint_type"].upper()):
                want.setdefault((f"{r['incident_address'][0].upper()} ST", r["open_data_channel_type"]), set()).add(r["unique_key"])
    found = {(r["address"], r["channel"]): r["repeat_requests"] for r in places.repeat_callers(staged).collect()}
    assert found == {k: len(v) for k, v in want.items()}


def test_a_row_in_its_own_box_is_no_mismatch(spark):
    boxes = spark.createDataFrame([("QUEENS", "40.6", "40.7", "-74", "-73.8"), ("BRONX", "40.7", "40.8", "-74", "-73.8")],
                                  "borough string, min_latitude string, max_latitude string, min_longitude string, max_longitude string")
    rows = [{"latitude": lat} for lat in ("40.7", "40.75", "40.9")] + [{"borough": "Unspecified"}, FAILED]
    found = places.boundary_mismatches(build_layers(raw_frame(spark, rows)).flagged, boxes).collect()
    assert [tuple(r) for r in found] == [("HSV", 3, 1, 1, 33.33)]


def test_the_backlog_has_every_month_and_adds_up(spark):
    rows = [{"unique_key": "1", "created_date": "2024-01-31T23:00:00", "closed_date": "2024-03-01T00:00:00"},
            {"unique_key": "2", "created_date": "2024-02-10T00:00:00", "closed_date": None, "status": "Open"},
            {"unique_key": "3", "closed_date": None}, {"unique_key": "4", "closed_date": "2020-01-01T00:00:00"}]
    raw = raw_frame(spark, rows + rows[:1])
    found = trends.backlog_by_month(raw, dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)).orderBy("month").collect()
    assert [(r["month"].month, *tuple(r)[2:]) for r in found] == [(1, 1, 0, 1), (2, 1, 0, 2), (3, 0, 1, 1), (4, 0, 0, 1)]


def test_drift_is_the_share_of_rows_that_moved(spark):
    raw = (raw_frame(spark, [{"agency": a} for a in "AAB"] * 2)
           .unionByName(raw_frame(spark, [{"agency": a} for a in ("A", "A", None, "C")], LOAD_2)))
    found = {r["column_name"]: tuple(r)[2:] for r in trends.category_drift(build_layers(raw).staged).collect()}
    assert found["agency_code"] == (4, 0.5, 2, 2) and found["borough"] == (4, 0.0, 0, 0)


def test_field_changes_take_the_greatest_value_of_an_arrival(spark):
    raw = (raw_frame(spark, [{"status": "Open", "city": ""}, {"status": "Closed", "city": None}])
           .unionByName(raw_frame(spark, [{"status": "closed", "city": None, "location": "{}"}], LOAD_2)))
    found = versions.field_changes(raw.withColumnRenamed("_loaded_at", "arrived_at")).orderBy("field").collect()
    assert [tuple(r) for r in found] == [("1", "city", LOAD_2, "", None), ("1", "status", LOAD_2, "Open", "closed")]
