"""Join the schedule with replay stats, the team roster and game results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    posexplode,
    struct,
    when,
)

from statline.functions import urls
from statline.operators.lookups import with_membership
from statline.operators.picking import min_row_per_key
from statline.operators.statistics import compute_lift, aggregate_owner_ratios
from statline.plans.games.results import FIXTURE_KEY, get_completed_games
from statline.plans.viewership import feeds, videos
from statline.season import RESUME_OFFSET

TO_FETCH = "to_fetch"

# Minimum point margin for each finish category.
FINISH_MARGIN_THRESHOLDS = {"thriller": 0, "close": 4, "clear": 10, "rout": 20}


def viewer_records(
    scheduled: DataFrame, game_pages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the fixture details, link and replay stats for each game flagged as `wanted`.

    `scheduled` is the output of `feeds.get_scheduled_games`. With `how="left"`, games without a
    replay are kept with null stats.
    """
    return (
        scheduled.filter("wanted")
        .join(
            videos.get_latest_replay_stats(game_pages).select(
                "mid", *videos.VIEWER_METRICS
            ),
            "mid",
            how,
        )
        .select(
            "mid",
            "league_id",
            "game_date",
            *feeds.FIXTURE_COLUMNS,
            urls.game_url(col("mid")).alias("link"),
            "viewer_min",
            "viewer_max",
            "viewer_avg",
        )
    )


def build_viewer_records_from_raw(
    schedule_feeds: DataFrame, game_pages: DataFrame
) -> DataFrame:
    """Build `viewer_records` directly from the two raw tables."""
    return viewer_records(
        feeds.get_scheduled_games(feeds.parse_feeds(schedule_feeds)), game_pages
    )


def aggregate_by_team(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each roster team's average home and away replay views and its most watched game."""
    appearances = records.select(
        "*", posexplode(array("home", "visit")).alias("side", "team_name")
    )
    is_home = col("side") == 0
    viewers = col("viewer_avg")
    opponent = when(is_home, col("visit")).otherwise(col("home"))
    game = struct((-col("viewer_max")).alias("rank"), "mid", opponent.alias("rival"))
    return (
        appearances.groupBy("team_name")
        .agg(
            count_if(is_home).alias("home_games"),
            count_if(~is_home).alias("away_games"),
            avg(when(is_home, viewers)).alias("home_viewer_avg"),
            avg(when(~is_home, viewers)).alias("away_viewer_avg"),
            F.min(game)["mid"].alias("top_mid"),
            F.max("viewer_max").alias("top_viewers"),
            F.min(game)["rival"].alias("top_rival"),
        )
        .join(teams.select("team_name"), "team_name")
    )


def aggregate_by_finish(records: DataFrame) -> DataFrame:
    """Return average views and lift over the home team's average, by league and finish category."""
    margin = F.abs(col("home_score") - col("visit_score"))
    thresholds_desc = reversed(FINISH_MARGIN_THRESHOLDS.items())
    finish = coalesce(
        *[when(margin >= minimum, name) for name, minimum in thresholds_desc]
    )
    categorized = records.withColumn("finish", finish).dropna(subset=["home", "finish"])
    ratios = aggregate_owner_ratios(
        categorized, ["league_id", "home"], ["finish"], "viewer_avg"
    )
    lifts = compute_lift(ratios, "league_id", "finish")
    return lifts.withColumnsRenamed(
        {"n": "game_cnt", "mean": "viewer_avg", "lift": "viewer_lift"}
    )


def get_feed_fixtures(scheduled: DataFrame) -> DataFrame:
    """Deduplicate current regular-season entries on `FIXTURE_KEY`, keeping the smallest mid."""
    valid_games = scheduled.filter(feeds.is_regular_season()).dropna(
        subset=["home", "visit"]
    )
    fixtures = valid_games.withColumnRenamed("visit", "visitor")
    return min_row_per_key(
        fixtures.select(*FIXTURE_KEY, "mid", "visit_score", "home_score"),
        FIXTURE_KEY,
        ["mid"],
    )


def reconcile_results(scheduled: DataFrame, games: DataFrame) -> DataFrame:
    """Join feed games to results on league, date and teams, and compare their scores."""
    scores_match = (col("visit_score") == col("visitor_pts")) & (
        col("home_score") == col("home_pts")
    )
    status = (
        when(col("game_id").isNull(), "feed_only")
        .when(col("mid").isNull(), "sheet_only")
        .when(col("visit_score").isNull() | col("home_score").isNull(), "no_score")
        .when(scores_match, "agree")
        .otherwise("score_differs")
    )
    joined = get_feed_fixtures(scheduled).join(
        get_completed_games(games), FIXTURE_KEY, "full"
    )
    return joined.select(*FIXTURE_KEY, "mid", "game_id", status.alias("status"))


def resume_plan(
    parsed: DataFrame, game_pages: DataFrame, offset: int = RESUME_OFFSET
) -> DataFrame:
    """Number each league's games in crawl order and set their state for a resume at `offset`."""
    games = with_membership(
        feeds.assign_crawl_order(parsed),
        videos.compute_page_replay_stats(game_pages),
        ["mid"],
        "has_replay",
    )
    state = (
        when(col("mid").isNull(), "no_mid")
        .when(col("has_replay"), "done")
        .when(col("seq_no") <= offset, "skipped")
        .otherwise(TO_FETCH)
    )
    return games.select(
        "league_id",
        "seq_no",
        "mid",
        urls.game_url(col("mid")).alias("url"),
        state.alias("state"),
    )
