"""Text normalisation on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column) -> Column:
    """Remove outer U+0020 spaces only; tabs, newlines and inner spaces stay."""
    return F.trim(c)


def normalize_code(c: Column) -> Column:
    """A code as compared downstream: outer spaces stripped, upper case."""
    return F.upper(F.trim(c))


def default_code(c: Column, default: str) -> Column:
    """normalize_code, with NULL replaced by ``default``; '' stays ''."""
    return F.coalesce(normalize_code(c), F.lit(default))


def blank_or_null(c: Column) -> Column:
    """True when the text is NULL or empty after stripping outer spaces; never NULL."""
    return F.coalesce(F.trim(c), F.lit("")) == F.lit("")


def place_name(c: Column) -> Column:
    """An address or city as compared: upper case, each run of spaces, tabs and line breaks one space; '' gives NULL."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(c, r"[ \t\r\n]+", " "))), F.lit(""))
