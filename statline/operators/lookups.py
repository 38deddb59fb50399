"""Joins between a DataFrame with potentially skewed keys and a lookup table with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# The size of Spark's bitmaps.
_BITMAP_BITS = 32_768


def skew_aware_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on `keys` that lets Spark split skewed keys across tasks.

    Spark broadcasts `table` if it is small enough. Otherwise it splits a skewed partition only if
    the join does not share a shuffle with an upstream or downstream aggregation on the same keys.
    Adding the key hash to the join condition prevents that sharing without changing the result.
    """
    right_keys = [f"_their_{key}" for key in keys]
    lookup_df = table.withColumnsRenamed(dict(zip(keys, right_keys, strict=True)))
    conditions = [
        col(left) == col(right) for left, right in zip(keys, right_keys, strict=True)
    ]
    return df.join(
        lookup_df, [*conditions, F.hash(*keys) == F.hash(*right_keys)], how
    ).drop(*right_keys)


def with_membership(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether `members` has a row with the same keys."""
    member_keys = members.select(*keys).distinct().withColumn(flag_column, lit(True))
    return skew_aware_join(df, member_keys, keys, "left").fillna({flag_column: False})


def prefilter_by_bitmap(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in `members`. Fewer members mean fewer false positives.

    Member keys are hashed into a fixed-size bitmap, like a Bloom filter, so wide rows can be
    filtered during the scan. Callers must follow this with an exact join.
    """
    bit_index = pmod(xxhash64(key), lit(_BITMAP_BITS)).cast("int")
    bitmap = members.agg(bitmap_construct_agg(bit_index)).scalar()
    byte = conv(F.hex(substring(bitmap, shiftright(bit_index, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return df.filter(getbit(byte, bit_index % 8) == 1)
