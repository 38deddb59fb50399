"""Attendance metrics by home team streak and by visiting team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    trunc,
    when,
    zeroifnull,
)

from statline.operators.lookups import skew_aware_join
from statline.operators.ordered import with_preceding_aggregates
from statline.plans.games.results import (
    PLAY_ORDER,
    TEAM_KEY,
    get_completed_games,
    to_team_games,
)


def with_streak(team_games: DataFrame) -> DataFrame:
    """Add each team's pre-game `streak`, positive for wins and negative for losses."""
    week = trunc("game_date", "week")
    numbered = with_preceding_aggregates(
        team_games, TEAM_KEY, PLAY_ORDER, week, totals={"games_before": lit(1)}
    )
    game_number = col("games_before") + 1
    won = col("won")
    last_game_numbers = {
        "last_win": when(won, game_number),
        "last_loss": when(~won, game_number),
    }
    # The previous game is the last win or the last loss, so their difference is the signed streak.
    streak = zeroifnull("last_win") - zeroifnull("last_loss")
    return with_preceding_aggregates(
        numbered, TEAM_KEY, PLAY_ORDER, week, latest=last_game_numbers
    ).select(*team_games.columns, streak.cast("int").alias("streak"))


def aggregate_attendance_by_streak(games: DataFrame) -> DataFrame:
    """Aggregate attendance by league and home team streak, using peak attendance as capacity."""
    team_games = to_team_games(get_completed_games(games))
    has_home_attendance = (col("side") == "home") & (col("attendance") > 0)
    capacities = (
        team_games.filter(has_home_attendance)
        .groupBy(*TEAM_KEY)
        .agg(F.max("attendance").alias("capacity"))
    )
    return (
        skew_aware_join(
            with_streak(team_games).filter(has_home_attendance), capacities, TEAM_KEY
        )
        .groupBy("league_id", "streak")
        .agg(
            count("*").alias("game_cnt"),
            avg("attendance").alias("attend_mean"),
            avg(col("attendance") / col("capacity")).alias("fill_mean"),
            count_if(col("attendance") == col("capacity")).alias("sellout_cnt"),
        )
    )


def compute_visitor_draw(games: DataFrame) -> DataFrame:
    """Compare each visitor's attendance with its hosts' mean attendance against other visitors.

    The baseline subtracts the matchup's totals from the host's totals, which avoids a self-join.
    """
    host_key = ["league_id", "home"]
    matchups = (
        get_completed_games(games)
        .filter(col("attendance") > 0)
        .groupBy(*host_key, "visitor")
        .agg(count("*").alias("meetings"), F.sum("attendance").alias("crowd"))
    )
    host_totals = matchups.groupBy(*host_key).agg(
        F.sum("meetings").alias("host_games"), F.sum("crowd").alias("host_crowd")
    )
    game_count = col("meetings")
    attendance_sum = col("crowd")
    baseline = (col("host_crowd") - attendance_sum) / (col("host_games") - game_count)
    return (
        skew_aware_join(matchups, host_totals, host_key)
        .filter(col("host_games") > game_count)
        .groupBy("league_id", "visitor")
        .agg(
            F.sum(game_count).alias("game_cnt"),
            count("*").alias("host_cnt"),
            (F.sum(attendance_sum) / F.sum(game_count)).alias("attend_mean"),
            (F.sum(baseline * game_count) / F.sum(game_count)).alias("baseline_mean"),
            (F.sum(attendance_sum / baseline) / F.sum(game_count)).alias("draw_ratio"),
        )
    )
