"""Exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: str, total: str) -> Column:
    """100 * part / total rounded to 2 places, halves away from zero, as a double.

    Computed with integer division, so the rounding is exact for any count:
    floor((20000 * part + total) / (2 * total)) / 100.  NULL when total is 0
    or part is NULL.  Arguments are column names of non-negative counts.
    """
    return F.expr(
        f"CASE WHEN `{total}` > 0 THEN "
        f"CAST((CAST(`{part}` AS BIGINT) * 20000 + `{total}`) div (2 * `{total}`) AS DOUBLE) / 100 END"
    )
