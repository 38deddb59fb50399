"""Window functions for daily time series, whose size is bounded at one row per day."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_prepend,
    array_sort,
    avg,
    count,
    struct,
    when,
    zip_with,
)


def full_window_moving_mean(
    value: Column | str, window: WindowSpec, window_size: int
) -> Column:
    """Return the mean of the last `window_size` rows, or null if any is missing or null."""
    frame = window.rowsBetween(1 - window_size, 0)
    return when(count(value).over(frame) == window_size, avg(value).over(frame))


def every_nth(values: Column, stride: int) -> Column:
    """Return every `stride`-th element of an array, starting with the first."""
    return F.filter(values, lambda _, position: position % stride == 0)


def longest_gap(positions: Column, length: int) -> Column:
    """Find the longest run of indices from 0 to `length - 1` missing from the array `positions`.

    Returns a struct of `start` and `length`. Ties resolve to the earliest run.
    """
    sorted_positions = array_sort(positions)
    gaps = zip_with(
        array_prepend(sorted_positions, -1),
        array_append(sorted_positions, length),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1 - next_pos).alias("shortfall"), (prev_pos + 1).alias("start")
        ),
    )
    longest = array_min(gaps)
    return struct(
        longest["start"].alias("start"), (-longest["shortfall"]).alias("length")
    )
