"""Numeric parsing and helpers. The parsers return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    log1p,
    replace,
    rtrim,
    signum,
    when,
)

# Multiplier for each suffix used in abbreviated counts.
UNIT_MULTIPLIERS = {"千": 1_000.0, "万": 10_000.0}

_DIGITS = "[0-9]{1,10}"
_SUFFIXES = "".join(UNIT_MULTIPLIERS)


def whole_number(text: Column) -> Column:
    """Parse one to ten ASCII digits as a bigint."""
    return when(text.rlike(rf"\A{_DIGITS}\z"), text.cast("bigint"))


def grouped_number(text: Column) -> Column:
    """Parse an integer with optional thousands separators, such as `18,997`."""
    return whole_number(replace(text, lit(",")))


def abbreviated_count(text: Column) -> Column:
    """Parse a count such as `812`, `1.2千` or `3万` as a bigint.

    The product is computed in double precision and truncated, so `1.005千` yields 1004.
    """
    multiplier = lit(1.0)
    for suffix, factor in UNIT_MULTIPLIERS.items():
        multiplier = when(text.endswith(suffix), factor).otherwise(multiplier)
    number = rtrim(text, lit(_SUFFIXES)).cast("double")
    is_valid = text.rlike(rf"\A{_DIGITS}(?:\.[0-9]+)?[{_SUFFIXES}]?\z")
    return when(is_valid, (number * multiplier).cast("bigint"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return greatest(least(value, lit(high)), lit(low))


def log_bucket(value: Column, resolution: int = 64) -> Column:
    """Return a non-decreasing log-scale bucket index, with `resolution` buckets per factor of e.

    This splits values of unknown range into ordered buckets without scanning the data first.
    """
    return floor(signum(value) * log1p(F.abs(value)) * resolution)
