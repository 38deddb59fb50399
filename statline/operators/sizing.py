"""Route groups by size: a fast path if they fit in one task, otherwise an exact distributed one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from statline.operators.lookups import skew_aware_join

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    is_large: Column,
    small: Transform,
    large: Transform,
) -> DataFrame:
    """Apply `large` to groups where the aggregate `is_large` is true, and `small` to the rest.

    `df` is scanned more than once, so it should be materialized. Keys must be non-null.
    """
    groups_df = df.groupBy(*keys).agg(is_large.alias("_is_large"))
    large_keys_df = groups_df.filter("_is_large").select(*keys)
    if large_keys_df.isEmpty():
        return small(df)
    return small(skew_aware_join(df, large_keys_df, keys, "left_anti")).unionByName(
        large(skew_aware_join(df, large_keys_df, keys, "left_semi"))
    )
