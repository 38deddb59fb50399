"""Date and timestamp helpers, always in UTC."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_MICROS_PER_SECOND = 1_000_000
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_LABEL_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"
# Two-digit years at or above the pivot are interpreted as 19xx.
_CENTURY_PIVOT = "69"


def parse_time(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def format_time(instant: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`; the inverse of `parse_time`."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(instant), lit("1970-01-01").cast("timestamp_ntz")
    )
    return timestamp_ntz.cast("string")


def parse_date(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd` date, returning null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_day_label(label: Column) -> Column:
    """Parse a spreadsheet date such as `3-Nov-18` or `03-NOV-18`, returning null if invalid."""
    year = substring_index(label, "-", -1)
    century = when(year >= _CENTURY_PIVOT, "-19").otherwise("-20")
    full_year_label = concat(substring_index(label, "-", 2), century, year)
    return when(
        label.rlike(_DATE_LABEL_PATTERN), try_to_date(full_year_label, "d-MMM-yyyy")
    )


def day_label(day: Column) -> Column:
    """Format a date as a spreadsheet label such as `3-Nov-18`."""
    return date_format(day, "d-MMM-yy")


def run_stamp(day: Column) -> Column:
    """Format a date as `ddMM`, as used in the names of delivered files."""
    return date_format(day, "ddMM")


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for the start of `day`."""
    return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `instant`, counted from the epoch."""
    return floor(unix_micros(instant) / (bucket_seconds * _MICROS_PER_SECOND))


def day_of(instant: Column) -> Column:
    """Extract the date from a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def hour_of(instant: Column) -> Column:
    """Extract the hour (0 to 23) from a timestamp."""
    return pmod(time_bucket(instant, SECONDS_PER_HOUR), lit(24)).cast("int")


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def add_seconds(instant: Column, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("bigint") * _MICROS_PER_SECOND
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND)
