"""Entry points for the valuation chart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.plans.valuation import charts
from statline.sources.csv_files import WITH_HEADER
from statline.sources.store import Store, replace
from statline.sources.tables import read_table, read_tables


def team_valuation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each chart's three grids by position into one valuation table.

    Cell values remain strings. `rev_total` holds the team's total value.

    Writes `valuation`, `valuation_csv` and `misaligned_lines` (positions with mismatched teams).
    """
    raw_charts = read_table(spark, data_dir, "valuation_charts")
    valuation = charts.build_valuation_table(raw_charts)
    return Store(spark, out_dir).publish(
        "valuation",
        valuation,
        valuation_csv=replace(valuation, WITH_HEADER),
        misaligned_lines=replace(charts.misaligned_lines(raw_charts), WITH_HEADER),
    )


def valuation_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the positions where the team names in a chart's three grids do not match.

    At these positions `team_valuation` may assign values to the wrong team.
    """
    return charts.misaligned_lines(read_table(spark, data_dir, "valuation_charts"))


def valuation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's value per edition, with growth, league rank and league share.

    Values are joined on team name, so misaligned grids do not affect the result.
    """
    return charts.compute_value_growth(
        *read_tables(spark, data_dir, "valuation_charts", "teams")
    )


def valuation_makeup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each team's value into sport, market, stadium and brand, and reconcile the total."""
    return charts.compute_value_breakdown(
        read_table(spark, data_dir, "valuation_charts")
    )
