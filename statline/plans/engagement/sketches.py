"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from statline.functions.text import hashtags
from statline.functions.times import day_of
from statline.plans.posts.records import POST_KEY, get_dated_posts
from statline.plans.roster import with_team

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

# With this many counters, a hashtag's count error is less than 0.1% of all uses. A threshold of
# 0.75% therefore includes every hashtag with at least 1% and none with less than 0.5%.
TRACKED_HASHTAGS = 4_000
MIN_REPORTED_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200


def estimate_like_quantiles(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of likes per league and month of posting."""
    posts_with_likes = with_team(
        get_dated_posts(posts).filter(col("likes").isNotNull()), teams
    )
    quantiles = percentile_approx("likes", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return posts_with_likes.groupBy(
        "league_id", trunc("day", "month").alias("month_start")
    ).agg(
        count("*").alias("n"),
        *[quantiles[idx].alias(name) for idx, name in enumerate(QUANTILES)],
    )


def estimate_distinct_posts(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct post counts per league, by month of scraping."""
    post_hashes = posts.select(
        "account",
        trunc(day_of(col("scraped_at")), "month").alias("month_start"),
        xxhash64(*POST_KEY).alias("post"),
    )
    monthly_sketches = (
        with_team(post_hashes, teams)
        .groupBy("league_id", "month_start")
        .agg(
            count("*").alias("row_cnt"),
            hll_sketch_agg("post", DISTINCT_PRECISION).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("league_id").orderBy("month_start")
    )
    return monthly_sketches.select(
        "league_id",
        "month_start",
        "row_cnt",
        hll_sketch_estimate("sketch").alias("month_posts"),
        hll_sketch_estimate(cumulative_sketch).alias("posts_to_date"),
    )


def estimate_top_hashtags(posts: DataFrame) -> DataFrame:
    """Estimate the heavy hitters: hashtags with about 1% or more of a month's uses."""
    post_hashtags = get_dated_posts(posts, hashtags=hashtags(col("txt"))).select(
        trunc("day", "month").alias("month_start"), explode("hashtags").alias("hashtag")
    )
    top_k = call_function(
        "approx_top_k", col("hashtag"), lit(_MAX_HEAVY_HITTERS), lit(TRACKED_HASHTAGS)
    )
    return (
        post_hashtags.groupBy("month_start")
        .agg(count("*").alias("total_uses"), top_k.alias("leaders"))
        .select(
            "month_start", inline("leaders").alias("hashtag", "est_uses"), "total_uses"
        )
        .filter(col("est_uses") >= MIN_REPORTED_SHARE * col("total_uses"))
        .select("month_start", "hashtag", "total_uses", "est_uses")
    )
