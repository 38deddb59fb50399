"""Parse, validate and deduplicate game results, and reshape them to one row per team and game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from statline.functions.numbers import grouped_number
from statline.operators.picking import min_row_per_key

FIXTURE_KEY = ["league_id", "game_date", "home", "visitor"]
TEAM_KEY = ["league_id", "team_name"]
PLAY_ORDER = ["game_date", "game_id"]


def home_wins() -> Column:
    """Return whether the home team won. Ties and missing scores count as home wins."""
    return coalesce(col("visitor_pts") <= col("home_pts"), lit(True))


def parse_games(games: DataFrame) -> DataFrame:
    """Parse `attendance` as a number and add `home_won`."""
    return games.withColumns(
        {"attendance": grouped_number(col("attendance")), "home_won": home_wins()}
    )


def validate_games(games: DataFrame) -> DataFrame:
    """Parse each row and record its first failed validation check in `problem`."""
    problem = (
        when(coalesce(col("home") == col("visitor"), lit(True)), "team")
        .when(col("home_pts").isNull() | col("visitor_pts").isNull(), "points")
        .when(col("home_pts") == col("visitor_pts"), "level")
        .when(col("attendance").isNull(), "attendance")
    )
    return parse_games(games).select(
        *games.columns,
        col("home_won").cast("int").alias("home_win"),
        problem.alias("problem")
    )


def get_accepted_games(lines: DataFrame) -> DataFrame:
    """Filter `read_result_sheets` output to games from sheets with all required columns."""
    accepted = lines.filter(col("missing_column").isNull() & col("line_no").isNotNull())
    return accepted.drop("file_path", "missing_column", "line_no")


def get_rejected_sheets(lines: DataFrame) -> DataFrame:
    """Return the path and missing column of each invalid sheet in `read_result_sheets` output."""
    return lines.select("file_path", "missing_column").dropna().distinct()


def summarize_sheets(lines: DataFrame) -> DataFrame:
    """Count rows per sheet, adding home wins, mean attendance and best-attended game if accepted."""
    is_game = col("missing_column").isNull() & col("line_no").isNotNull()
    attendance = when(is_game, col("attendance"))
    game = struct(
        "attendance", bitwise_not("game_id").alias("earliness"), "home", "visitor"
    )
    top_game = F.max(when(attendance.isNotNull(), game))
    home_win_count = count_if(is_game & col("home_won"))
    return (
        parse_games(lines)
        .groupBy("file_path", "missing_column")
        .agg(
            count("line_no").alias("line_cnt"),
            when(col("missing_column").isNull(), home_win_count).alias("home_win_cnt"),
            avg(attendance).alias("attend_mean"),
            top_game["home"].alias("top_home"),
            top_game["visitor"].alias("top_visitor"),
        )
    )


def get_completed_games(games: DataFrame) -> DataFrame:
    """Return games with two distinct teams and both scores, deduplicated on `FIXTURE_KEY`."""
    completed = games.filter(col("home") != col("visitor")).dropna(
        subset=["home_pts", "visitor_pts"]
    )
    return min_row_per_key(parse_games(completed), FIXTURE_KEY, ["game_id"])


def to_team_games(games: DataFrame) -> DataFrame:
    """Explode each parsed game into a row per team with side, team_name, opponent, won and margin."""
    home_won = col("home_won")
    margin = col("home_pts").cast("bigint") - col("visitor_pts")

    def build_side(
        side: str, opponent_side: str, won: Column, team_margin: Column
    ) -> Column:
        return struct(
            lit(side).alias("side"),
            col(side).alias("team_name"),
            col(opponent_side).alias("opponent"),
            won.alias("won"),
            team_margin.alias("margin"),
        )

    sides = array(
        build_side("home", "visitor", home_won, margin),
        build_side("visitor", "home", ~home_won, -margin),
    )
    return games.select("*", inline(sides))
