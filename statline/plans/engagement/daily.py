"""Daily engagement per team, joined with its game and win calendars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
    when,
)

from statline.functions.times import day_of, parse_time
from statline.operators.partitioning import (
    repartition_for_write,
    bucket_filter,
    with_bucket,
)
from statline.operators.series import every_nth, full_window_moving_mean
from statline.operators.statistics import describe
from statline.plans.games.calendars import SHEETS, TEAM_DAY_KEY, team_days
from statline.plans.posts.records import get_dated_scrapes
from statline.plans.roster import with_team
from statline.sources.csv_files import WITH_HEADER, with_partition_columns
from statline.sources.store import TableWrite, replace

# Window size for the moving average of likes, and interval between axis labels, both in rows.
MOVING_ROWS = 5
TICK_STRIDE = 14
# A loss bar is one third the height of a win bar.
LOSS_BAR_DIVISOR = 3

POST_MEASURES = [
    "comment_avg",
    "like_avg",
    "retweet_avg",
    "comment_max",
    "liked_max",
    "retweet_max",
    "tweets_cnt",
]
DAY_MEASURES = [*POST_MEASURES, *SHEETS.values()]


def account_days(posts: DataFrame) -> DataFrame:
    """Compute mean and max engagement per account and day over all batch or streaming rows."""
    return (
        get_dated_scrapes(posts)
        .groupBy("account", "day")
        .agg(
            avg("comments").alias("comment_avg"),
            avg("likes").alias("like_avg"),
            avg("retweets").alias("retweet_avg"),
            F.max("comments").alias("comment_max"),
            F.max("likes").alias("liked_max"),
            F.max("retweets").alias("retweet_max"),
            count("comments").alias("tweets_cnt"),
        )
    )


def build_team_series(
    posts: DataFrame, teams: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Build a time series for each team with posts, one row per day in its posts or calendars.

    `has_game` and `win` are bar heights scaled to the team's highest daily `like_avg`. Posts and
    calendars are aggregated by day before the join, so high-volume accounts do not cause skew.
    """
    daily_stats = with_team(account_days(posts), teams).select(
        "account", *TEAM_DAY_KEY, *POST_MEASURES
    )
    joined = daily_stats.join(team_days(calendars), TEAM_DAY_KEY, "full")
    team_window = Window.partitionBy("team_name").orderBy("day")
    full_frame = team_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    smoothed = joined.withColumns(
        {
            "team_id": F.max("account").over(full_frame),
            "best_day": F.max("like_avg").over(full_frame),
            "like_avg_ma5": full_window_moving_mean(
                "like_avg", team_window, MOVING_ROWS
            ),
        }
    )
    bar_height = col("best_day")
    win_flag = col("win_flag")
    win = (
        when(win_flag > 0, bar_height)
        .when(win_flag < 0, bar_height / LOSS_BAR_DIVISOR)
        .otherwise(0.0)
    )
    return smoothed.filter(col("team_id").isNotNull()).select(
        "team_id",
        "day",
        "team_name",
        *DAY_MEASURES,
        when(col("game_flag") > 0, bar_height).otherwise(0.0).alias("has_game"),
        win.alias("win"),
        "like_avg_ma5",
    )


def with_record_counts(series: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the posts' total `record_cnt` per team and day to the series."""
    day = day_of(parse_time(col("post_time")))
    counts = posts.groupBy(col("account").alias("team_id"), day.alias("day")).agg(
        F.sum("record_cnt").alias("record_cnt")
    )
    return series.join(counts, ["team_id", "day"], "left").fillna({"record_cnt": 0})


def summary_stats(series: DataFrame) -> DataFrame:
    """Compute summary statistics per team and measure."""
    measures = [*DAY_MEASURES, "has_game", "win"]
    # Grouping by team_name as well preserves the series' partitioning and avoids a shuffle.
    return describe(series, ["team_name", "team_id"], measures).drop("team_name")


def build_stats_files_write(stats: DataFrame) -> TableWrite:
    """Build a write of the statistics as CSV with a header, partitioned by a hash of team_id."""
    bucketed = repartition_for_write(with_bucket(stats, "team_id"), "bucket")
    return replace(
        bucketed.sortWithinPartitions("bucket", "team_id"),
        with_partition_columns(WITH_HEADER, "bucket"),
    )


def read_team_stats(stats_files: DataFrame, team_id: str) -> DataFrame:
    """Read one team's rows from the `build_stats_files_write` output, using partition pruning."""
    return stats_files.filter(
        bucket_filter(team_id) & (col("team_id") == team_id)
    ).drop("bucket")


def build_chart_series(series: DataFrame) -> DataFrame:
    """Return one row per team with its chart data as arrays ordered by day."""
    points = sort_array(collect_list(struct("day", "win", "like_avg_ma5")))
    charts = series.groupBy("team_name", "team_id").agg(points.alias("points"))
    days = col("points.day").cast("array<string>")
    return charts.select(
        "team_id",
        "team_name",
        size("points").alias("point_cnt"),
        days.alias("days"),
        col("points.win").alias("win_bars"),
        col("points.like_avg_ma5").alias("like_line"),
        every_nth(days, TICK_STRIDE).alias("tick_labels"),
    )
