"""Recovered coordinates and boroughs, on rows built for each rule and on whole tables."""

from __future__ import annotations

from civicqa.operators.places import repaired_fact
from civicqa.plans.pipeline import build_layers
from tests.rows import raw_frame


def test_each_repair_and_what_stays_out(spark):
    home = {"city": "North", "incident_address": "1 Main Street", "community_board": "0 Unspecified"}
    rows = [
        {**home, "unique_key": "a", "borough": "QUEENS"}, {**home, "unique_key": "b", "borough": "BRONX"},
        {**home, "unique_key": "c", "latitude": "40.8", "borough": "queens "},
        {**home, "unique_key": "lost", "latitude": None, "incident_address": " 1  MAIN street", "borough": "Unspecified"},
        {**home, "unique_key": "board", "borough": None, "community_board": "12 BRONX"},
        {**home, "unique_key": "elsewhere", "latitude": "0", "incident_address": "9 Side Street"},
        {**home, "unique_key": "nowhere", "latitude": "0", "incident_address": None},
        {**home, "unique_key": "inverted", "latitude": "0", "closed_date": "2024-02-01T00:00:00.000"},
        {**home, "unique_key": "unknown", "incident_address": "7 Far Street", "borough": "Atlantis"},
    ]
    found = {r["unique_key"]: r for r in repaired_fact(build_layers(raw_frame(spark, rows)).flagged).collect()}
    got = {k: (float(r["latitude"]), r["borough"], r["coordinates_recovered"], r["borough_recovered"]) for k, r in found.items()}
    assert got == {"a": (40.7, "QUEENS", False, False), "b": (40.7, "BRONX", False, False), "c": (40.8, "QUEENS", False, False),
                   "lost": (40.7, "QUEENS", True, True), "board": (40.7, "BRONX", False, True), "unknown": (40.7, "ATLANTIS", False, False)}
