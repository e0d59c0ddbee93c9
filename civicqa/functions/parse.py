"""Typing raw text: timestamps, decimals, and back to canonical text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicqa.schema import COORDINATE_TYPE

# An optional minus, digits, then optionally a point and more digits; anchored
# on the whole text, so a trailing newline or padding does not match.
DECIMAL_TEXT_PATTERN = r"\A-?[0-9]+(\.[0-9]*)?\z"

# ISO-8601 date, optional time with seconds and fraction, optional zone.
ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_timestamp(c: Column, strict: bool = True, name: str | None = None) -> Column:
    """Read ISO text as a timestamp in the session time zone.

    NULL and '' give NULL.  With ``strict`` a text that is not a full ISO date
    with an optional time fails the job; otherwise it gives NULL.
    """
    text = F.nullif(c, F.lit(""))
    typed = F.when(iso_timestamp_ok(text), text.try_cast("timestamp"))
    if not strict:
        return typed
    label = name or "timestamp"
    return F.when(text.isNotNull() & typed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {label}: "), text)).cast("timestamp")
                  ).otherwise(typed)


def iso_timestamp_ok(c: Column) -> Column:
    """True when the text is NULL, '' or ISO text with a real calendar date and time."""
    shaped = c.rlike(ISO_TIMESTAMP_PATTERN)
    real = F.replace(c, F.lit("Z"), F.lit("+00:00")).try_cast("timestamp").isNotNull()
    return c.isNull() | (c == "") | (shaped & real)


def parse_decimal(c: Column, type_name: str = COORDINATE_TYPE) -> Column:
    """Exact decimal of plain signed decimal text; anything else gives NULL."""
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast(type_name))


def decimal_text(c: Column) -> Column:
    """Plain decimal notation without exponent, trailing fraction zeros or bare point."""
    s = c.cast("string")
    # A decimal's string form is plain; drop trailing zeros of the fraction only.
    return F.when(F.instr(s, ".") > 0, F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)


def timestamp_text(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in the session zone, plus any non-zero fraction."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(c.isNotNull(), F.concat(base, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit(""))))
