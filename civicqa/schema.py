"""Column lists, labels and thresholds of the service-request data model."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# The 27 text fields of the feed, in landing order.
RAW_FIELDS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "location_type", "incident_zip",
    "incident_address", "street_name", "city", "status", "due_date",
    "resolution_description", "resolution_action_updated_date",
    "community_board", "bbl", "borough", "x_coordinate_state_plane",
    "y_coordinate_state_plane", "open_data_channel_type", "park_facility_name",
    "park_borough", "latitude", "longitude", "location",
]
LOADED_AT = "_loaded_at"
RAW_COLUMNS = RAW_FIELDS + [LOADED_AT]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in RAW_FIELDS]
    + [T.StructField(LOADED_AT, T.TimestampType())]
)
FIELDS_AS_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in RAW_FIELDS])

# Raw timestamp text columns and their staged names.
TIMESTAMP_RENAMES = {
    "created_date": "created_at",
    "closed_date": "closed_at",
    "due_date": "due_at",
    "resolution_action_updated_date": "resolved_updated_at",
}

STAGED_COLUMNS = [
    "unique_key", "created_at", "closed_at", "due_at", "resolved_updated_at",
    "agency_code", "agency_name", "complaint_type", "descriptor", "location_type",
    "status", "resolution_description", "incident_address", "street_name", "city",
    "incident_zip", "borough", "community_board", "bbl", "park_facility_name",
    "park_borough", "latitude", "longitude", "channel", "_loaded_at",
]

FACT_COLUMNS = [
    "unique_key", "created_at", "closed_at", "due_at", "agency_code", "agency_name",
    "complaint_type", "descriptor", "location_type", "status",
    "resolution_description", "incident_address", "street_name", "city",
    "incident_zip", "borough", "community_board", "latitude", "longitude",
    "channel", "response_time_hours", "_loaded_at",
]

COORDINATE_TYPE = "decimal(38,18)"

# City bounding box for geocoded points, inclusive, compared as exact decimals.
LAT_MIN, LAT_MAX = Decimal("40.4"), Decimal("40.95")
LON_MIN, LON_MAX = Decimal("-74.26"), Decimal("-73.70")

# Response-time range in days accepted as plausible, inclusive.
MIN_RESPONSE_DAYS, MAX_RESPONSE_DAYS = 0, 1825

BOROUGH_SENTINEL = "UNSPECIFIED"
CLOSED_STATUS = "CLOSED"

# The five borough names a community board may carry.
BOROUGHS = ["MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND"]
