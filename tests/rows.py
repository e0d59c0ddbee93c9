"""Building small raw tables for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from civicqa.schema import RAW_FIELDS, RAW_SCHEMA

LOAD_1 = dt.datetime(2025, 7, 2, 2, 0)
LOAD_2 = dt.datetime(2025, 7, 3, 2, 0)

# A well-formed row: closed after a day, geocoded inside the box, with an address.
BASE = {
    "unique_key": "1", "created_date": "2024-03-01T10:00:00.000", "closed_date": "2024-03-02T10:00:00.000",
    "agency": "HSV", "agency_name": "Housing Services", "complaint_type": "Noise", "status": "Closed",
    "resolution_description": "Done.", "incident_address": "1 MAIN STREET", "incident_zip": "10001",
    "borough": "QUEENS", "community_board": "07 QUEENS", "latitude": "40.7", "longitude": "-73.9",
    "open_data_channel_type": "PHONE",
}


def raw_frame(spark, rows: list[dict], loaded_at: dt.datetime = LOAD_1):
    """A raw service-request table: each row is BASE updated with the given fields."""
    out = []
    for r in rows:
        full = {**BASE, **r}
        out.append(tuple(full.get(f) for f in RAW_FIELDS) + (full.get("_loaded_at", loaded_at),))
    return spark.createDataFrame(out, RAW_SCHEMA)
