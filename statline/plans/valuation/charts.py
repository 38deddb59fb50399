"""Flatten a chart's three parallel grids into tables, zipping them in-row to avoid a shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    get,
    posexplode,
    size,
    try_divide,
    when,
)

from statline.functions.numbers import whole_number
from statline.operators.lookups import skew_aware_join
from statline.operators.ordered import with_rank_and_share

GRIDS = ["components", "per_fan", "totals"]

# Maps each valuation table column to its source grid and cell index.
CELL_POSITIONS = {
    "team": ("components", 0),
    "sport": ("components", 1),
    "market": ("components", 2),
    "stadium": ("components", 3),
    "brand": ("components", 4),
    "rev_per_fan": ("per_fan", 1),
    "rev_total": ("totals", 1),
}
COMPONENTS = ["sport", "market", "stadium", "brand"]


def align_grid_rows(charts: DataFrame) -> DataFrame:
    """Zip the three grids by position and explode to one row per chart and data line."""
    zipped = charts.select(
        "chart_id",
        "league_id",
        "edition",
        size("components").alias("component_lines"),
        posexplode(arrays_zip(*GRIDS)).alias("line_no", "lines"),
    )
    return zipped.filter(col("line_no") > 0)


def build_valuation_table(charts: DataFrame) -> DataFrame:
    """Return one row of string cells per `components` data line. `rev_total` is the total value."""
    lines = align_grid_rows(charts).filter(col("line_no") < col("component_lines"))
    cells = [
        _get_cell(grid, position).alias(name)
        for name, (grid, position) in CELL_POSITIONS.items()
    ]
    return lines.select("chart_id", "line_no", "league_id", "edition", *cells)


def misaligned_lines(charts: DataFrame) -> DataFrame:
    """Return the positions where the team name is missing from a grid or differs between grids."""
    team_columns = {f"{grid}_team": _get_cell(grid, 0) for grid in GRIDS}
    non_null_teams = array_compact(array(*team_columns))
    mismatch_type = when(size(non_null_teams) < len(GRIDS), "missing").when(
        size(array_distinct(non_null_teams)) > 1, "different"
    )
    return (
        align_grid_rows(charts)
        .withColumns(team_columns)
        .select("chart_id", "line_no", *team_columns, mismatch_type.alias("problem"))
        .filter(col("problem").isNotNull())
    )


def get_team_values(charts: DataFrame) -> DataFrame:
    """Return the maximum parseable total per team name and edition, regardless of grid alignment."""
    lines = charts.select("edition", posexplode("totals").alias("line_no", "line"))
    return (
        lines.filter(col("line_no") > 0)
        .groupBy(get("line", 0).alias("team_name"), "edition")
        .agg(F.max(whole_number(get("line", 1))).alias("total_value"))
        .dropna()
    )


def compute_value_growth(charts: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each roster team's value, year-over-year growth, league rank and share per edition."""
    team_values = get_team_values(charts).join(
        teams.select("team_name", "league_id"), "team_name"
    )
    prior_year_window = (
        Window.partitionBy("team_name").orderBy("edition").rangeBetween(-1, -1)
    )
    return with_rank_and_share(
        team_values, ["league_id", "edition"], "total_value"
    ).select(
        "team_name",
        "edition",
        "league_id",
        "total_value",
        try_divide("total_value", F.max("total_value").over(prior_year_window)).alias(
            "growth_ratio"
        ),
        "place",
        col("share").alias("league_share"),
    )


def compute_value_breakdown(charts: DataFrame) -> DataFrame:
    """Compute component shares and the gap to the total for lines where all four components parse.

    Totals are rounded at the source, so small gaps are expected. Totals are joined on team name
    and edition, so a large gap indicates an incorrect value rather than misaligned grids.
    """
    component_values = [whole_number(col(name)).alias(name) for name in COMPONENTS]
    lines = (
        build_valuation_table(charts)
        .select(
            "chart_id",
            "line_no",
            col("team").alias("team_name"),
            "edition",
            *component_values,
        )
        .dropna()
        .withColumn("component_sum", sum(col(name) for name in COMPONENTS))
    )
    return skew_aware_join(
        lines, get_team_values(charts), ["team_name", "edition"], "left"
    ).select(
        "chart_id",
        "line_no",
        "team_name",
        "edition",
        *[
            try_divide(name, "component_sum").alias(f"{name}_share")
            for name in COMPONENTS
        ],
        "component_sum",
        "total_value",
        (col("total_value") - col("component_sum")).alias("gap"),
    )


def _get_cell(grid: str, position: int) -> Column:
    return get(col("lines")[grid], position)
