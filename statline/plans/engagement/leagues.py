"""Engagement within and across leagues: rankings, totals, posting hours, hashtags and formats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    get,
    grouping_id,
    lit,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from statline.functions.text import detect_attachments, hashtags
from statline.functions.times import hour_of
from statline.operators.ordered import with_rank_and_share
from statline.operators.statistics import (
    compute_lift,
    middle_value,
    aggregate_owner_ratios,
)
from statline.plans.posts.records import (
    COUNT_COLUMNS,
    get_current_posts,
    get_dated_posts,
)
from statline.plans.roster import with_team

# Rollup level names, indexed by the number of grouping columns that are aggregated away.
_ROLLUP_LEVELS = ["team_month", "team", "league", "all"]


def compute_weekly_ranking(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's weekly interactions, league rank and share, and weekly rank change."""
    week_start = date_sub("day", weekday("day"))
    interactions = sum(zeroifnull(measure) for measure in COUNT_COLUMNS)
    weekly_totals = (
        get_dated_posts(posts)
        .groupBy("account", week_start.alias("week_start"))
        .agg(count("*").alias("post_cnt"), F.sum(interactions).alias("interactions"))
    )
    team_weeks = with_team(weekly_totals, teams).select(
        "team_name", "week_start", "league_id", "post_cnt", "interactions"
    )
    ranked = with_rank_and_share(
        team_weeks, ["league_id", "week_start"], "interactions"
    )
    previous_week = (
        Window.partitionBy("team_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return ranked.withColumn(
        "places_gained", F.max("place").over(previous_week) - col("place")
    )


def rollup(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute engagement totals per team and month, per team, per league and overall."""
    daily_totals = (
        get_dated_posts(posts)
        .groupBy("account", "day")
        .agg(
            count("*").alias("posts"),
            *[F.sum(measure).alias(measure) for measure in COUNT_COLUMNS],
            count("likes").alias("posts_with_likes"),
            F.max("likes").alias("most_likes"),
        )
    )
    keys = ["league_id", "team_name", "month_start"]
    rolled_up = (
        with_team(daily_totals, teams)
        .withColumn("month_start", trunc("day", "month"))
        .rollup(*keys)
        .agg(
            get(lit(_ROLLUP_LEVELS), bit_count(grouping_id())).alias("level"),
            F.sum("posts").alias("post_cnt"),
            count_distinct("day").alias("active_days"),
            F.sum("likes").alias("like_sum"),
            F.sum("comments").alias("comment_sum"),
            F.sum("retweets").alias("retweet_sum"),
            try_divide(F.sum("likes"), F.sum("posts_with_likes")).alias("like_avg"),
            F.max("most_likes").alias("liked_max"),
        )
    )
    return rolled_up.select("level", *rolled_up.drop("level").columns)


def aggregate_by_hour(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate posts, accounts, and mean and exact median likes per league, weekday and hour."""
    keys = ["league_id", "weekday", "hour_of_day"]
    team_posts = with_team(get_dated_posts(posts), teams).withColumns(
        {"weekday": weekday("day") + 1, "hour_of_day": hour_of(col("posted_at"))}
    )
    # Grouping sets count each hour's posts by account and by like count in a single pass.
    post_counts = team_posts.groupingSets(
        [[*keys, "account"], [*keys, "likes"]], *keys, "account", "likes"
    ).agg(count("*").alias("posts"))
    # Each hour's per-account rows are aggregated into the single row with null likes.
    is_account_row = col("account").isNotNull()
    histogram = post_counts.groupBy(*keys, "likes").agg(
        count("account").alias("accounts"),
        F.sum(when(is_account_row, col("posts"))).alias("all_posts"),
        F.sum(when(col("likes").isNotNull(), col("posts"))).alias("posts"),
    )
    like_sum = F.sum(col("likes").cast("double") * col("posts"))
    return (
        histogram.withColumn("middle", middle_value(keys, "likes", "posts"))
        .groupBy(*keys)
        .agg(
            F.sum("all_posts").alias("post_cnt"),
            F.sum("accounts").alias("account_cnt"),
            try_divide(like_sum, F.sum("posts")).alias("like_avg"),
            avg("middle").alias("like_median"),
        )
    )


def aggregate_by_hashtag(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate posts, accounts and likes per league and hashtag."""
    post_hashtags = get_current_posts(posts, hashtags=hashtags(col("txt"))).select(
        "account", "likes", explode("hashtags").alias("hashtag")
    )
    account_stats = post_hashtags.groupBy("account", "hashtag").agg(
        count("*").alias("posts"),
        F.sum("likes").alias("likes"),
        count("likes").alias("posts_with_likes"),
        F.max("likes").alias("most_likes"),
    )
    return (
        with_team(account_stats, teams)
        .groupBy("league_id", "hashtag")
        .agg(
            F.sum("posts").alias("post_cnt"),
            count("*").alias("account_cnt"),
            try_divide(F.sum("likes"), F.sum("posts_with_likes")).alias("like_avg"),
            F.max("most_likes").alias("liked_max"),
        )
    )


def like_lift(
    current_posts: DataFrame, teams: DataFrame, *group_keys: str
) -> DataFrame:
    """Compute mean likes and lift over account baselines, grouped by league and `group_keys`."""
    account_ratios = aggregate_owner_ratios(
        current_posts, ["account"], group_keys, "likes"
    )
    lifts = compute_lift(with_team(account_ratios, teams), "league_id", *group_keys)
    return lifts.withColumnsRenamed(
        {"n": "post_cnt", "mean": "like_avg", "lift": "like_lift"}
    )


def compute_format_lift(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """The `like_lift` of each format, such as `picture+hashtag` or `plain`."""
    post_format = array_join(detect_attachments(col("txt")), "+")
    posts_with_format = get_current_posts(posts, format=post_format).replace(
        "", "plain", subset=["format"]
    )
    return like_lift(posts_with_format, teams, "format")
