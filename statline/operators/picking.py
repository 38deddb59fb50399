"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, max_by, min_by, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the maximum `order_by` per key. Tied rows must be exact duplicates.

    This is an aggregation, so it benefits from partial aggregation before the shuffle and from
    pruning of the columns that the caller does not use.
    """
    return _select_row_per_key(df, keys, order_by, max_by)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the minimum `order_by` per key. See `max_row_per_key` for details."""
    return _select_row_per_key(df, keys, order_by, min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], agg_func
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their row number in `place`.

    Spark applies the window group limit in each task before the shuffle, which mitigates skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is non-null and occurs exactly once, so a join on it cannot fan out."""
    agg_exprs = [first(name).alias(name) for name in df.columns if name != key]
    counts_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("_n"), *agg_exprs)
    )
    return counts_df.filter(col("_n") == 1).select(*df.columns)
