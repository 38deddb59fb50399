"""The game-level mart and its aggregation by team pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    zeroifnull,
)

from statline.operators.lookups import skew_aware_join
from statline.plans.games.results import FIXTURE_KEY, get_completed_games, to_team_games
from statline.plans.posts.records import get_current_posts
from statline.plans.posts.rollup import aggregate_daily_likes
from statline.plans.roster import with_team
from statline.plans.viewership import audience, feeds, videos


def game_audience(
    games: DataFrame,
    schedule_feeds: DataFrame,
    game_pages: DataFrame,
    posts: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Return completed games with attendance, replay viewers and both teams' game-day post totals."""
    fixtures = audience.get_feed_fixtures(
        feeds.get_scheduled_games(feeds.parse_feeds(schedule_feeds))
    )
    viewership = fixtures.join(
        videos.get_latest_replay_stats(game_pages), "mid", "left"
    )
    daily_engagement = with_team(
        aggregate_daily_likes(get_current_posts(posts)), teams
    ).select("team_name", col("day").alias("game_date"), "post_cnt", "like_sum")
    game_engagement = (
        skew_aware_join(
            to_team_games(get_completed_games(games)),
            daily_engagement,
            ["team_name", "game_date"],
            "left",
        )
        .groupBy(*FIXTURE_KEY)
        .agg(
            first("game_id").alias("game_id"),
            first(col("home_pts") - col("visitor_pts")).alias("margin"),
            first("attendance").alias("attendance"),
            F.sum(zeroifnull("post_cnt")).alias("post_cnt"),
            F.sum(zeroifnull("like_sum")).alias("like_sum"),
        )
    )
    return game_engagement.join(viewership, FIXTURE_KEY, "left").select(
        "game_id",
        *FIXTURE_KEY,
        "margin",
        "attendance",
        "mid",
        "viewer_avg",
        "post_cnt",
        "like_sum"
    )


def summarize_rivalries(mart: DataFrame) -> DataFrame:
    """Aggregate head-to-head results and audience metrics per team pair, regardless of venue."""
    team = least("home", "visitor")
    rival = greatest("home", "visitor")
    team_won = (col("margin") >= 0) == (col("home") == team)
    return mart.groupBy("league_id", team.alias("team_name"), rival.alias("rival")).agg(
        count("*").alias("game_cnt"),
        count_if(team_won).alias("win_cnt"),
        avg(F.abs("margin")).alias("margin_mean"),
        avg("attendance").alias("attend_mean"),
        avg("viewer_avg").alias("viewer_avg"),
        avg("like_sum").alias("likes_per_game"),
    )
