"""Job entry points for result sheets and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statline.plans.games import calendars, crowds, elo, results, standings, strength
from statline.plans.roster import read_teams
from statline.season import NOMINAL_AWAY_GAMES
from statline.sources.csv_files import (
    WITH_HEADER,
    read_calendar_sheets,
    read_result_sheets,
    with_index,
)
from statline.sources.store import Store, replace
from statline.sources.tables import read_table, read_tables


def result_sheets_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV result sheets as typed games and flag invalid rows.

    Writes `games` and, for review, `problem_games` and `quarantined_sheets`.
    """
    store = Store(spark, out_dir)
    lines = store.stage("sheet_lines", read_result_sheets(spark, data_dir))
    games = store.stage(
        "games", results.validate_games(results.get_accepted_games(lines))
    )
    store.commit(
        problem_games=replace(games.filter(col("problem").isNotNull()), WITH_HEADER),
        quarantined_sheets=replace(results.get_rejected_sheets(lines), WITH_HEADER),
    )
    return games


def result_sheets_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: str | None = None,
    index: bool = False,
) -> DataFrame:
    """Ingest result sheets by column header, summarize each sheet and export season statistics.

    `sheets` is the input path and defaults to `result_sheets` under `data_dir`. Sheets missing a
    required column go to `quarantined_sheets`; the rest populate `games` and `season_stats_csv`.
    If `index` is set, the CSV starts with an unnamed row index column.
    """
    store = Store(spark, out_dir)
    raw_lines = read_result_sheets(spark, sheets or f"{data_dir}/result_sheets")
    lines = store.stage("sheet_lines", raw_lines)
    games = results.get_accepted_games(lines)
    teams = read_table(spark, data_dir, "teams")
    stats = store.stage("season_stats", standings.season_stats(teams, games))
    return store.publish(
        "sheets",
        results.summarize_sheets(lines),
        games=replace(results.validate_games(games)),
        season_stats_csv=replace(
            with_index(stats, "team_name") if index else stats, WITH_HEADER
        ),
        quarantined_sheets=replace(results.get_rejected_sheets(lines), WITH_HEADER),
    )


def calendar_sheets_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of wide CSV calendars as one row per team and day.

    Writes the same tables as `calendar_long`.
    """
    return _store_team_days(
        Store(spark, out_dir), read_calendar_sheets(spark, data_dir)
    )


def calendar_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide game and win calendars to one row per team and day.

    Listed days are kept even if their cells are empty. Conflicting flags resolve to the maximum.

    Writes `team_days` and `quarantined_lines`.
    """
    return _store_team_days(
        Store(spark, out_dir), read_table(spark, data_dir, "calendars")
    )


def calendars_from_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each league's wide calendars from its results.

    Returns one row per sheet and day of the league's season, including days without games.

    Writes `calendars`, and `calendar_sheets` with one CSV file per league and sheet.
    """
    store = Store(spark, out_dir)
    games = read_table(spark, data_dir, "games")
    lines = store.stage("calendars", calendars.rebuild_calendars(games))
    store.commit(calendar_sheets=calendars.build_sheet_files_write(lines))
    return lines


def calendar_results_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team-days where the manually maintained calendars do not match the results.

    Each row holds the expected flags and the flags from the sheets. Empty cells are treated as 0.
    """
    return calendars.find_calendar_mismatches(
        *read_tables(spark, data_dir, "calendars", "games")
    )


def team_season_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    away_games: int = NOMINAL_AWAY_GAMES,
    roster_csv: str | None = None,
    index: bool = False,
) -> DataFrame:
    """Join each team's wins, mean attendance and best-attended games to its roster entry.

    All rows are included, even duplicates and unfinished games. `visit_win` assumes every team
    played `away_games` away games, while `visit_win_counted` counts the recorded away wins.

    `roster_csv` overrides the `teams` table. Writes `season_stats` and, with a header,
    `season_stats_csv`. If `index` is set, the CSV starts with an unnamed row index column.
    """
    teams = read_teams(spark, data_dir, roster_csv)
    games = read_table(spark, data_dir, "games")
    store = Store(spark, out_dir)
    stats = store.stage(
        "season_stats", standings.season_stats(teams, games, away_games)
    )
    csv_stats = with_index(stats, "team_name") if index else stats
    store.commit(season_stats_csv=replace(csv_stats, WITH_HEADER))
    return stats


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's teams and report their point differential and longest winning streak.

    Teams are ordered by wins, then point differential, then name.
    """
    return standings.build_league_table(read_table(spark, data_dir, "games"))


def rest_day_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare win rates and point margins by the number of rest days before a game."""
    return standings.aggregate_results_by_rest_days(
        read_table(spark, data_dir, "games")
    )


def streak_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance and arena fill rate by the home team's winning or losing streak.

    Streaks include home and away games and are negative for losses. Arena capacity is estimated
    as the team's maximum home attendance.
    """
    return crowds.aggregate_attendance_by_streak(read_table(spark, data_dir, "games"))


def visitor_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each visitor's attendance lift over its hosts' baselines.

    A host's baseline is its mean attendance against all other visitors, so a visitor is never
    compared with itself.
    """
    return crowds.compute_visitor_draw(read_table(spark, data_dir, "games"))


def team_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by their record and the strength of their opponents.

    Uses the Colley method. Each league is rated independently and has a mean rating of 0.5.
    """
    return strength.compute_colley_ratings(read_table(spark, data_dir, "games"))


def elo_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating history and the expected outcome of every game.

    Returns one row per completed game. Teams start at 1500 in each league, and home advantage is
    worth 100 rating points.
    """
    return elo.compute_rating_history(read_table(spark, data_dir, "games"))


def _store_team_days(store: Store, lines: DataFrame) -> DataFrame:
    return store.publish(
        "team_days",
        calendars.team_days(lines),
        quarantined_lines=replace(calendars.find_unreadable_lines(lines)),
    )
