"""Correlations between team value and audience and performance metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    lit,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from statline.operators.reuse import materialize
from statline.operators.statistics import to_long, with_mean_rank

VALUE_FACTORS = [
    "follower_cnt",
    "win_cnt",
    "home_attend_mean",
    "post_cnt",
    "like_avg",
    "viewer_avg",
]

# Means that are equal when rounded to this many decimal places are ranked as ties.
RANK_DECIMALS = 6


def compute_value_correlations(mart: DataFrame) -> DataFrame:
    """Compute each factor's Pearson, Spearman and regression slope coefficients for `total_value`."""
    pairs = materialize(
        to_long(mart, ["total_value"], VALUE_FACTORS)
        .dropna()
        .withColumn("level", F.round("value", RANK_DECIMALS))
    )
    ranked = with_mean_rank(
        pairs, ["measure"], {"factor_rank": "level", "value_rank": "total_value"}
    )
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("total_value") < F.max("total_value")
    )
    correlations = ranked.groupBy(col("measure").alias("driver")).agg(
        count("*").alias("n"),
        when(has_variance, _safe_corr("value", "total_value")).alias("pearson"),
        when(has_variance, _safe_corr("factor_rank", "value_rank")).alias("spearman"),
        when(has_variance, regr_slope("total_value", "value")).alias("slope"),
    )
    factors = mart.sparkSession.range(1).select(
        explode(lit(VALUE_FACTORS)).alias("driver")
    )
    return factors.join(correlations, "driver", "left").fillna({"n": 0})


def _safe_corr(x: str, y: str) -> Column:
    """Compute `corr`, returning null instead of raising if either column is constant."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
