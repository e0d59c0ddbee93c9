"""The staged layer: raw text typed and normalised, one row per raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.functions import default_code, normalize_code, parse_decimal, parse_timestamp, strip_spaces
from civicqa.schema import BOROUGH_SENTINEL, STAGED_COLUMNS, TIMESTAMP_RENAMES

# Text columns whose outer spaces are stripped and which keep their names.
STRIPPED_TEXT = [
    "agency_name", "complaint_type", "descriptor", "location_type",
    "resolution_description", "incident_address", "street_name", "city",
    "incident_zip", "community_board", "bbl", "park_facility_name", "park_borough",
]


def stage_requests(raw: DataFrame, strict: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Type and normalise raw service requests into the 25 staged columns.

    Narrow, row-by-row projection: no shuffle, and Catalyst prunes the raw
    columns it drops (state-plane coordinates and ``location``).  The key is
    passed through untrimmed.  ``strict`` makes malformed timestamp text fail
    the job instead of becoming NULL.  Columns named in ``keep`` come along as they are.
    """
    c = F.col
    exprs = {
        "unique_key": c("unique_key"),
        **{new: parse_timestamp(c(old), strict, old) for old, new in TIMESTAMP_RENAMES.items()},
        "agency_code": normalize_code(c("agency")),
        "status": normalize_code(c("status")),
        "borough": default_code(c("borough"), BOROUGH_SENTINEL),
        "latitude": parse_decimal(c("latitude")),
        "longitude": parse_decimal(c("longitude")),
        "channel": normalize_code(c("open_data_channel_type")),
        "_loaded_at": c("_loaded_at"),
        **{name: strip_spaces(c(name)) for name in STRIPPED_TEXT},
    }
    return raw.select(*[exprs[name].alias(name) for name in STAGED_COLUMNS], *(keep or []))
