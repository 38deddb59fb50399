"""Ingest a delivery of raw files into the jobs' input tables.

A delivery has one subdirectory per table:

    teams/             the roster as CSV with a header
    games/             result sheets as CSV with a header
    calendars/         wide CSV sheets in league_id=<id>/sheet=<game or win>/
    posts/             headerless `<account> Tweets (ddmm).csv` files, in any subdirectories
    schedule_feeds/    one JSON file per pull in league_id=<id>/
    valuation_charts/  one JSON file per chart in league_id=<id>/edition=<year>/
    <page table>/      JSON Lines with one fetch per line, for the five landed page tables
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statline.operators.reuse import run_concurrently
from statline.plans.games.results import get_accepted_games, get_rejected_sheets
from statline.plans.posts.files import validate_records
from statline.sources import csv_files, landed
from statline.sources.folders import Folder
from statline.sources.schemas import PAGE_TABLES, get_column_names
from statline.sources.tables import table_path

# Used when a roster or result sheet has no league column.
DEFAULT_LEAGUE_ID = 1
# Quarantine tables for records that cannot be loaded into `posts` and for incomplete result sheets.
REJECTED_RECORDS = "rejected_post_records"
REJECTED_SHEETS = "rejected_result_sheets"


def import_delivery(spark: SparkSession, delivery_dir: str, data_dir: str) -> list[str]:
    """Write the delivered tables to `data_dir` and return their names. Never overwrites a table."""
    delivered_names = Folder(spark, delivery_dir).names()
    tables = {
        name: reader(spark, f"{delivery_dir}/{name}").select(*get_column_names(name))
        for name, reader in _READERS.items()
        if name in delivered_names
    }
    if not tables:
        raise FileNotFoundError(
            f"{delivery_dir} has none of the folders {', '.join(_READERS)}"
        )
    if "posts" in tables:
        records = _read_post_records(spark, f"{delivery_dir}/posts")
        tables[REJECTED_RECORDS] = records.filter(col("problem").isNotNull())
    if "games" in tables:
        sheet_rows = csv_files.read_result_sheets(spark, f"{delivery_dir}/games")
        tables[REJECTED_SHEETS] = get_rejected_sheets(sheet_rows)
    existing_tables = {
        name.removesuffix(".parquet") for name in Folder(spark, data_dir).names()
    }
    if conflicts := sorted(existing_tables.intersection(tables)):
        raise FileExistsError(f"{data_dir} already holds {', '.join(conflicts)}")

    def write_table(name: str) -> None:
        tables[name].write.parquet(table_path(data_dir, name))

    run_concurrently(spark, [partial(write_table, name) for name in tables])
    return sorted(tables)


def _read_teams(spark: SparkSession, path: str) -> DataFrame:
    return csv_files.read_roster(spark, path).fillna({"league_id": DEFAULT_LEAGUE_ID})


def _read_post_records(spark: SparkSession, path: str) -> DataFrame:
    records = csv_files.parse_post_files(csv_files.read_post_files(spark, path))
    return validate_records(records, need_id=True)


def _read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read valid post records, using the file modification time as `scraped_at`."""
    valid_records = _read_post_records(spark, path).filter(col("problem").isNull())
    return valid_records.withColumnRenamed("modified_at", "scraped_at")


def _read_games(spark: SparkSession, path: str) -> DataFrame:
    """Read accepted games. `start_at` is null because result sheets only provide the date."""
    games = get_accepted_games(csv_files.read_result_sheets(spark, path))
    games = games.fillna({"league_id": DEFAULT_LEAGUE_ID})
    return games.withColumn("start_at", lit(None).cast("timestamp"))


_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "teams": _read_teams,
    "games": _read_games,
    "calendars": csv_files.read_calendar_sheets,
    "posts": _read_posts,
    "schedule_feeds": landed.read_feed_files,
    "valuation_charts": landed.read_chart_files,
    **{name: partial(landed.read_fetch_log, table=name) for name in PAGE_TABLES},
}
