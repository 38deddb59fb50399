"""The team-level mart and its four stages, each with at most one row per team name."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    when,
)

from statline.operators.picking import max_row_per_key
from statline.plans.games.results import get_completed_games, to_team_games
from statline.plans.posts.records import get_current_posts
from statline.plans.roster import with_team
from statline.plans.valuation.charts import get_team_values
from statline.plans.viewership.audience import build_viewer_records_from_raw
from statline.sources.store import Store
from statline.sources.tables import read_table, read_tables

MART_COLUMNS = [
    "team_name",
    "league_id",
    "follower_cnt",
    "game_cnt",
    "win_cnt",
    "home_attend_mean",
    "post_cnt",
    "like_avg",
    "viewer_avg",
    "total_value",
]


def engagement_stage(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the count and average likes of each team's current posts."""
    account_stats = (
        get_current_posts(posts)
        .groupBy("account")
        .agg(count("*").alias("post_cnt"), avg("likes").alias("like_avg"))
    )
    return with_team(account_stats, teams).select("team_name", "post_cnt", "like_avg")


def season_stage(games: DataFrame) -> DataFrame:
    """Compute games played, wins and average home attendance per team name."""
    home_attendance = when(col("side") == "home", col("attendance"))
    return (
        to_team_games(get_completed_games(games))
        .groupBy("team_name")
        .agg(
            count("*").alias("game_cnt"),
            count_if("won").alias("win_cnt"),
            avg(home_attendance).alias("home_attend_mean"),
        )
    )


def viewership_stage(schedule_feeds: DataFrame, game_pages: DataFrame) -> DataFrame:
    """Compute average replay viewership per team name across home and away games."""
    team_name = explode(array_distinct(array("home", "visit"))).alias("team_name")
    team_games = build_viewer_records_from_raw(schedule_feeds, game_pages).select(
        team_name, "viewer_avg"
    )
    return (
        team_games.dropna()
        .groupBy("team_name")
        .agg(avg("viewer_avg").alias("viewer_avg"))
    )


def valuation_stage(valuation_charts: DataFrame) -> DataFrame:
    """Return each team name's valuation from the latest edition that has a value for it."""
    return max_row_per_key(
        get_team_values(valuation_charts), ["team_name"], ["edition"]
    )


class Stage(NamedTuple):
    """A stage's build function and input table names."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


STAGES = {
    "engagement": Stage(engagement_stage, ("posts", "teams")),
    "season": Stage(season_stage, ("games",)),
    "viewership": Stage(viewership_stage, ("schedule_feeds", "game_pages")),
    "valuation": Stage(valuation_stage, ("valuation_charts",)),
}
MART_INPUTS = [name for stage in STAGES.values() for name in stage.inputs]


def assemble_mart(teams: DataFrame, stages: Iterable[DataFrame]) -> DataFrame:
    """Left-join the stages into one row per roster team. Missing counts become 0; means stay null."""
    mart = teams
    for stage in stages:
        mart = mart.join(stage, "team_name", "left")
    return mart.select(*MART_COLUMNS).fillna(0, ["game_cnt", "win_cnt", "post_cnt"])


def read_mart(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Read `team_mart` from `mart_dir` if given, or build it from the inputs in one query plan."""
    if mart_dir:
        return Store(spark, mart_dir).read("team_mart")
    stages = [
        build(*read_tables(spark, data_dir, *inputs))
        for build, inputs in STAGES.values()
    ]
    return assemble_mart(read_table(spark, data_dir, "teams"), stages)
