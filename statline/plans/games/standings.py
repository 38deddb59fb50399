"""Season standings and per-team win and attendance statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from statline.functions.numbers import log_bucket
from statline.operators.ordered import with_preceding_aggregates
from statline.plans.games.results import (
    PLAY_ORDER,
    TEAM_KEY,
    get_completed_games,
    to_team_games,
    parse_games,
)
from statline.season import NOMINAL_AWAY_GAMES

# Rest days between games are capped at this value.
FULLY_RESTED_DAYS = 3


def season_stats(
    teams: DataFrame, games: DataFrame, away_games: int = NOMINAL_AWAY_GAMES
) -> DataFrame:
    """Aggregate wins and attendance for each roster team with both home and away games.

    All input rows are included. `visit_win` is `away_games` minus away losses, while
    `visit_win_counted` counts the recorded away wins. All metrics come from a single aggregation.
    """
    is_home = col("side") == "home"
    won = col("won")
    team_stats = (
        to_team_games(parse_games(games))
        .groupBy("team_name")
        .agg(
            (bool_or(is_home) & bool_or(~is_home)).alias("played_both_sides"),
            count_if(is_home & won).alias("home_win"),
            count_if(~is_home & ~won).alias("visit_lose"),
            count_if(~is_home & won).alias("visit_win_counted"),
            _best_attended_game(is_home).alias("best_home"),
            _best_attended_game(~is_home).alias("best_away"),
            avg(when(is_home, col("attendance"))).alias("home_attend_mean"),
            avg(when(~is_home, col("attendance"))).alias("visit_attend_mean"),
        )
        .filter("played_both_sides")
    )
    return teams.join(team_stats, "team_name").select(
        "team_name",
        "account_name",
        "team_id",
        "team_city",
        "link",
        "liked_cnt",
        "follower_cnt",
        "home_win",
        "visit_lose",
        (away_games - col("visit_lose")).alias("visit_win"),
        "visit_win_counted",
        col("best_home.opponent").alias("home_max_attend_rival"),
        col("best_home.attendance").alias("home_max_attend"),
        col("best_away.opponent").alias("visit_max_attend_rival"),
        col("best_away.attendance").alias("visit_max_attend"),
        "home_attend_mean",
        "visit_attend_mean",
    )


def _best_attended_game(side_filter: Column) -> Column:
    """Select the matching game with the highest attendance, breaking ties by lowest `game_id`."""
    game = struct("attendance", bitwise_not("game_id").alias("earliness"), "opponent")
    return F.max(when(side_filter & col("attendance").isNotNull(), game))


def build_league_table(games: DataFrame) -> DataFrame:
    """Rank teams per league by wins, point differential and name, with their longest win streak."""
    won = col("won")
    # Gaps and islands: wins with the same number of preceding losses belong to one streak.
    team_games = with_preceding_aggregates(
        to_team_games(get_completed_games(games)),
        TEAM_KEY,
        PLAY_ORDER,
        block=trunc("game_date", "week"),
        totals={"losses_before": (~won).cast("int")},
    )
    streaks = team_games.groupBy(*TEAM_KEY, "losses_before").agg(
        count_if(won).alias("wins"),
        count_if(~won).alias("losses"),
        F.sum("margin").alias("margin"),
    )
    team_stats = streaks.groupBy(*TEAM_KEY).agg(
        F.sum("wins").alias("win_cnt"),
        F.sum("losses").alias("loss_cnt"),
        (F.sum("wins") / (F.sum("wins") + F.sum("losses"))).alias("win_rate"),
        F.sum("margin").alias("point_diff"),
        F.max("wins").cast("int").alias("longest_win_streak"),
    )
    sort_keys = {"wins_behind": -col("win_cnt"), "points_behind": -col("point_diff")}
    ranked = with_preceding_aggregates(
        team_stats.withColumns(sort_keys),
        ["league_id"],
        ["wins_behind", "points_behind", "team_name"],
        block=struct("wins_behind", log_bucket(col("points_behind"))),
        totals={"teams_ahead": lit(1)},
    )
    return ranked.select(
        *team_stats.columns, (col("teams_ahead") + 1).cast("int").alias("place")
    )


def aggregate_results_by_rest_days(games: DataFrame) -> DataFrame:
    """Aggregate results by league, side and rest days since the team's previous game date.

    Each team's first game date is excluded. A window has at most two rows per date, one per side.
    """
    daily_totals = (
        to_team_games(get_completed_games(games))
        .groupBy(*TEAM_KEY, "side", "game_date")
        .agg(
            count("*").alias("games"),
            count_if("won").alias("wins"),
            F.sum("margin").alias("margin"),
        )
    )
    epoch_day = unix_date("game_date")
    prior_days_window = (
        Window.partitionBy(*TEAM_KEY)
        .orderBy(epoch_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rest_days = least("free_days", lit(FULLY_RESTED_DAYS))
    return (
        daily_totals.withColumn(
            "free_days", epoch_day - F.max(epoch_day).over(prior_days_window) - 1
        )
        .filter(col("free_days").isNotNull())
        .groupBy("league_id", "side", rest_days.alias("rest_days"))
        .agg(
            F.sum("games").alias("game_cnt"),
            (F.sum("wins") / F.sum("games")).alias("win_rate"),
            (F.sum("margin") / F.sum("games")).alias("margin_mean"),
        )
    )
