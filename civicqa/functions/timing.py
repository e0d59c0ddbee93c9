"""Elapsed time between timestamps, in integer microseconds.

Subtracting epoch microseconds measures true elapsed time; timestamp
subtraction or timestampdiff would follow the wall clock across
daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def elapsed_micros(start: Column, end: Column) -> Column:
    """end - start in microseconds; NULL when either is NULL."""
    return epoch_micros(end) - epoch_micros(start)
