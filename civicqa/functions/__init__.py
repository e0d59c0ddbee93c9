"""Column-level building blocks: every function maps Columns to a Column.

They are built only from Spark SQL built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from civicqa.functions.parse import decimal_text, parse_decimal, parse_timestamp, timestamp_text
from civicqa.functions.rates import percent_half_up
from civicqa.functions.text import blank_or_null, default_code, normalize_code, place_name, strip_spaces
from civicqa.functions.timing import MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros

__all__ = [
    "MICROS_PER_DAY", "MICROS_PER_HOUR", "blank_or_null", "decimal_text",
    "default_code", "elapsed_micros", "normalize_code", "parse_decimal", "parse_timestamp",
    "percent_half_up", "place_name", "strip_spaces", "timestamp_text",
]
