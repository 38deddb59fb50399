"""Exact summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from statline.functions.numbers import log_bucket
from statline.operators.lookups import skew_aware_join
from statline.operators.ordered import with_preceding_aggregates

_QUANTILES = {"min_value": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_value": 1.0}


def to_long(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Unpivot `measures` into `measure` and `value` (double) columns, preserving nulls."""
    numeric_df = df.select(*keys, *[col(name).cast("double") for name in measures])
    return numeric_df.unpivot(list(keys), list(measures), "measure", "value")


def describe(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per key and measure.

    Each group's values are collected into an array, so use this only for bounded groups such as a
    team's daily rows. `DataFrame.summary` is unsuitable because it neither groups nor interpolates.
    """

    def summarize_measure(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("measure"),
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            sort_array(collect_list(value)).alias("values"),
        )

    def interpolate_quantile(q: float) -> Column:
        position = (col("n") - 1) * q
        lower, upper = (
            get("values", round_func(position).cast("int"))
            for round_func in (floor, ceil)
        )
        return lower + (upper - lower) * (position % 1)

    quantiles = [interpolate_quantile(q).alias(name) for name, q in _QUANTILES.items()]
    return (
        df.groupBy(*keys)
        .agg(array(*map(summarize_measure, measures)).alias("summaries"))
        .select(*keys, inline("summaries"))
        .select(*keys, "measure", "n", "mean", "std", *quantiles)
    )


def middle_value(keys: Sequence[str], value_col: str, frequency_col: str) -> Column:
    """Return the value for rows at their group's median position in a frequency table, else null.

    The mean of this column is the group's exact median. Only the frequency table is sorted, and
    nothing has to fit in memory. Null values are ignored.
    """
    weight = when(col(value_col).isNotNull(), col(frequency_col))
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint = F.sum(weight).over(full_frame) / 2
    return when(
        midpoint.between(cumulative_weight - weight, cumulative_weight), col(value_col)
    )


def with_mean_rank(
    df: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add 1-based ranks within each group. `rank_cols` maps output names to the columns to rank.

    Ties get their mean rank. The ranked columns must be non-null.
    """
    ranked_df = df
    for name, value_col in rank_cols.items():
        counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_ties"))
        cumulative_df = with_preceding_aggregates(
            counts_df,
            keys,
            [value_col],
            log_bucket(col(value_col)),
            totals={"_below": col("_ties")},
        )
        rank = col("_below") + (col("_ties") + 1) / 2
        ranked_df = skew_aware_join(
            ranked_df,
            cumulative_df.select(*keys, value_col, rank.alias(name)),
            [*keys, value_col],
        )
    return ranked_df


def aggregate_owner_ratios(
    df: DataFrame,
    owner_keys: Sequence[str],
    category_keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Compute count `n`, sum `total` and summed `ratios` to the owner mean per owner and category.

    Null values are ignored, and `ratios` is null where the owner mean is 0. Categories must have
    low cardinality, because each window partition holds one row per category.
    """
    aggregated_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*owner_keys, *category_keys)
        .agg(count("*").alias("n"), F.sum(value_col).alias("total"))
    )
    owner_window = Window.partitionBy(*owner_keys)
    owner_mean = F.sum("total").over(owner_window) / F.sum("n").over(owner_window)
    return aggregated_df.withColumn("ratios", try_divide("total", owner_mean))


def compute_lift(ratios_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up `aggregate_owner_ratios` output to count `n`, `mean` and `lift` (the mean ratio).

    Unlike the mean, a category's lift is not inflated by being common among large owners.
    """
    ratio_count = F.sum(when(col("ratios").isNotNull(), col("n")))
    return ratios_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        try_divide(F.sum("ratios"), ratio_count).alias("lift"),
    )
