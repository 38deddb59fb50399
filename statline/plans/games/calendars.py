"""Unpivot, rebuild and audit the wide-format game and win calendars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    date_from_unix_date,
    explode,
    first,
    inline,
    lit,
    map_from_entries,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from statline.functions.documents import csv_record
from statline.functions.times import day_label, parse_day_label
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import with_columns_evaluated_once
from statline.plans.games.results import TEAM_KEY, get_completed_games, to_team_games
from statline.sources.store import Layout, TableWrite, replace

# Maps each sheet to its flag column in long format.
SHEETS = {"game": "game_flag", "win": "win_flag"}
TEAM_DAY_KEY = ["team_name", "day"]

_SHEET_FILES_LAYOUT = Layout("text", partition_by=("league_id", "sheet"))


def explode_calendar_cells(calendars: DataFrame) -> DataFrame:
    """Return one row per cell with a team name and valid date, setting its sheet's flag column."""
    lines = with_columns_evaluated_once(
        calendars.filter(col("sheet").isin(*SHEETS)),
        day=parse_day_label(col("day_label")),
    )
    cells = lines.filter(col("day").isNotNull()).select(
        "sheet",
        "day",
        inline(arrays_zip("team_names", "flags")).alias("team_name", "flag"),
    )
    flags = [
        when(col("sheet") == sheet, col("flag")).alias(name)
        for sheet, name in SHEETS.items()
    ]
    return cells.filter(col("team_name").isNotNull()).select(*TEAM_DAY_KEY, *flags)


def team_days(calendars: DataFrame) -> DataFrame:
    """Return each sheet's maximum flag per team and day, keeping rows whose flags are null."""
    flags = [F.max(name).alias(name) for name in SHEETS.values()]
    return explode_calendar_cells(calendars).groupBy(*TEAM_DAY_KEY).agg(*flags)


def find_teams_in_both_sheets(calendars: DataFrame) -> DataFrame:
    """Return the team names that have at least one valid date in each of the two sheets."""
    is_valid = (
        col("sheet").isin(*SHEETS) & parse_day_label(col("day_label")).isNotNull()
    )
    headers = calendars.filter(is_valid).select("sheet", "team_names").distinct()
    sheet_teams = headers.select(
        "sheet", explode("team_names").alias("team_name")
    ).distinct()
    return (
        sheet_teams.groupBy("team_name")
        .count()
        .filter(col("count") == len(SHEETS))
        .drop("count")
    )


def find_unreadable_lines(calendars: DataFrame) -> DataFrame:
    """Return the rows whose `day_label` cannot be parsed as a date."""
    return calendars.filter(parse_day_label(col("day_label")).isNull())


def rebuild_calendars(games: DataFrame) -> DataFrame:
    """Rebuild each league's calendars from its results, with one row per sheet and season day."""
    team_games = to_team_games(get_completed_games(games))
    outcomes = team_games.groupBy(*TEAM_KEY, "game_date").agg(
        _day_outcome().alias("win")
    )
    team_seasons = outcomes.groupBy(*TEAM_KEY).agg(
        map_from_entries(collect_list(struct("game_date", "win"))).alias("win_by_day")
    )
    date_ranges = outcomes.groupBy("league_id").agg(
        sequence(unix_date(F.min("game_date")), unix_date(F.max("game_date"))).alias(
            "days"
        )
    )
    cell = struct("team_name", try_element_at("win_by_day", col("day")).alias("win"))
    lines = (
        skew_aware_join(team_seasons, date_ranges, ["league_id"])
        .withColumn("day", explode("days"))
        .withColumn("day", date_from_unix_date("day"))
        .groupBy("league_id", "day")
        .agg(sort_array(collect_list(cell)).alias("cells"))
    )
    flags_by_sheet = create_map(
        lit("game"),
        transform("cells.win", lambda win: F.abs(win)),
        lit("win"),
        col("cells.win"),
    )
    return lines.select("*", explode(flags_by_sheet).alias("sheet", "flags")).select(
        "league_id",
        "sheet",
        "day",
        day_label(col("day")).alias("day_label"),
        col("cells.team_name").alias("team_names"),
        "flags",
    )


def build_sheet_files_write(calendars: DataFrame) -> TableWrite:
    """Build a write that exports `rebuild_calendars` output as one CSV per league and sheet.

    Lines are written as text because Spark's CSV writer cannot give each file its own team columns.
    """
    partition_cols = _SHEET_FILES_LAYOUT.partition_by
    header = csv_record(array_prepend(first("team_names"), "Date"))
    headers = calendars.groupBy(*partition_cols).agg(header.alias("value"))
    cells = array_prepend(col("flags").cast("array<string>"), col("day_label"))
    lines = calendars.select(
        *partition_cols, "day", array_join(cells, ",", "").alias("value")
    )
    sorted_lines = (
        lines.unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("day"))
    )
    return replace(sorted_lines.select("value", *partition_cols), _SHEET_FILES_LAYOUT)


def find_calendar_mismatches(calendars: DataFrame, games: DataFrame) -> DataFrame:
    """Return the team-days whose calendar flags do not match the game results."""
    team_games = to_team_games(get_completed_games(games)).select(
        "team_name", col("game_date").alias("day"), "won"
    )
    comparison = (
        explode_calendar_cells(calendars)
        .filter(coalesce("game_flag", "win_flag").isNotNull())
        .unionByName(team_games, allowMissingColumns=True)
        .groupBy(*TEAM_DAY_KEY)
        .agg(
            (count("won") > 0).cast("int").alias("expected_game"),
            (F.max("game_flag") > 0).cast("int").alias("sheet_game"),
            _day_outcome().alias("expected_win"),
            signum(F.max("win_flag")).cast("int").alias("sheet_win"),
        )
        .fillna(0)
    )
    return comparison.filter(
        (col("expected_game") != col("sheet_game"))
        | (col("expected_win") != col("sheet_win"))
    )


def _day_outcome() -> Column:
    """Aggregate a team's games on one day to 1 for any win, -1 for no wins or null for no games."""
    return F.max(col("won").cast("int") * 2 - 1)
