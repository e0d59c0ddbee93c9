"""Quality rules, the flagged layer and the clean fact.

One list of rules drives flagging, the fact filter, the summaries and the
leak check, so they cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicqa.functions import MICROS_PER_DAY, MICROS_PER_HOUR, blank_or_null, elapsed_micros
from civicqa.schema import (
    BOROUGH_SENTINEL, CLOSED_STATUS, FACT_COLUMNS, LAT_MAX, LAT_MIN, LON_MAX, LON_MIN,
    MAX_RESPONSE_DAYS, MIN_RESPONSE_DAYS,
)


def _never_null(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def flag_inverted(start: Column, end: Column) -> Column:
    """Closed strictly before created; false when either time is NULL."""
    return _never_null(end < start)


def flag_duration_outlier(start: Column, end: Column,
                          min_days: int = MIN_RESPONSE_DAYS, max_days: int = MAX_RESPONSE_DAYS) -> Column:
    """Elapsed time outside [min_days, max_days] inclusive; false when a time is NULL."""
    us = elapsed_micros(start, end)
    return _never_null(~us.between(min_days * MICROS_PER_DAY, max_days * MICROS_PER_DAY))


def flag_bad_coordinates(lat: Column, lon: Column, box=(LAT_MIN, LAT_MAX, LON_MIN, LON_MAX)) -> Column:
    """Either coordinate NULL or zero, or the point outside the box (exact decimals)."""
    lat_lo, lat_hi, lon_lo, lon_hi = (F.lit(b) for b in box)
    inside = (lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
              & (lat != F.lit(0)) & (lon != F.lit(0)))
    return ~_never_null(inside)


def flag_sentinel(c: Column, value: str) -> Column:
    return c.eqNullSafe(F.lit(value))


def flag_missing_when(text: Column, condition: Column) -> Column:
    """Text blank or NULL where ``condition`` holds; false where it is NULL."""
    return _never_null(condition) & blank_or_null(text)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Elapsed hours, unrounded; NULL when inverted or a time is NULL."""
    us = elapsed_micros(start, end)
    return F.when(us >= 0, us / F.lit(float(MICROS_PER_HOUR)))


@dataclass(frozen=True)
class Rule:
    """A quality rule: flag column, summary label, and whether it keeps rows out of the fact."""

    flag: str
    label: str
    short: str
    blocking: bool

    def column(self) -> Column:
        return F.col(self.flag)


# The six rules in flag order, with their report labels.
RULES = [
    Rule("is_timeline_inverted", "Timeline inverted (closed < created)", "timeline_inverted", True),
    Rule("is_response_time_outlier", "Response time outlier (> 5 yr / < 0)", "response_time_outlier", True),
    Rule("is_geocoding_failed", "Geocoding failed (null / zero / OOB)", "geocoding_failed", True),
    Rule("is_borough_unknown", "Borough = UNSPECIFIED", "borough_unknown", False),
    Rule("is_missing_resolution", "Closed with no resolution description", "missing_resolution", False),
    Rule("is_address_missing", "Incident address missing", "address_missing", False),
]
FLAG_COLUMNS = [r.flag for r in RULES]
BLOCKING_RULES = [r for r in RULES if r.blocking]


def rule_expressions() -> dict[str, Column]:
    c = F.col
    created, closed = c("created_at"), c("closed_at")
    return {
        "is_timeline_inverted": flag_inverted(created, closed),
        "is_response_time_outlier": flag_duration_outlier(created, closed),
        "is_geocoding_failed": flag_bad_coordinates(c("latitude"), c("longitude")),
        "is_borough_unknown": flag_sentinel(c("borough"), BOROUGH_SENTINEL),
        "is_missing_resolution": flag_missing_when(c("resolution_description"), c("status") == CLOSED_STATUS),
        "is_address_missing": blank_or_null(c("incident_address")),
        "response_time_hours": elapsed_hours(created, closed),
    }


def flag_requests(staged: DataFrame) -> DataFrame:
    """Append the six never-NULL flags and response_time_hours; drops no row."""
    return staged.withColumns(rule_expressions())


def any_blocking(rules=None) -> Column:
    """True when a row carries any flag that keeps it out of the fact."""
    rules = BLOCKING_RULES if rules is None else [r for r in rules if r.blocking]
    return reduce(lambda a, b: a | b, [r.column() for r in rules])


def clean_fact(flagged: DataFrame, columns=FACT_COLUMNS) -> DataFrame:
    """Rows free of every blocking flag, projected to the fact columns; no dedup."""
    return flagged.where(~any_blocking()).select(*columns)
