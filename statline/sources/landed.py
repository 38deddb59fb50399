"""Readers for raw files landed by a fetcher: pages, feeds and chart data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    xxhash64,
)

from statline.functions.documents import parse_json
from statline.functions.numbers import whole_number
from statline.functions.text import extract_first_group
from statline.functions.urls import percent_decode
from statline.sources.schemas import TABLE_SCHEMAS


def file_path() -> Column:
    """Return the path of each row's source file, with Spark's percent-encoding decoded."""
    return percent_decode(col("_metadata.file_path")).alias("file_path")


def file_modified_at() -> Column:
    """Return the modification time of each row's source file."""
    return col("_metadata.file_modification_time").alias("modified_at")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory recursively into one (file_path, modified_at, text) row per file."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(file_path(), file_modified_at(), col("value").alias("text"))


def read_fetch_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a JSON Lines log, one fetch per line, using the schema of the given page table."""
    reader = spark.read.schema(TABLE_SCHEMAS[table]).options(
        mode="FAILFAST", timeZone="UTC"
    )
    return reader.json(path, recursiveFileLookup=True)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files partitioned by `league_id=<id>` as the `schedule_feeds` table."""
    return read_documents(spark, path).select(
        _file_path_hash().alias("feed_id"),
        _require_partition_number("league_id").alias("league_id"),
        col("modified_at").alias("fetched_at"),
        col("text").alias("body"),
    )


def read_chart_files(spark: SparkSession, path: str) -> DataFrame:
    """Read chart files partitioned by `league_id=<id>/edition=<year>` as `valuation_charts`."""
    charts = read_documents(spark, path).select(
        _file_path_hash().alias("chart_id"),
        _require_partition_number("league_id").alias("league_id"),
        _require_partition_number("edition").cast("int").alias("edition"),
        "text",
    )
    return parse_chart_grids(charts)


def _file_path_hash() -> Column:
    return xxhash64("file_path")


def parse_partition_number(partition_col: str) -> Column:
    """Parse the value of `<partition_col>=<number>` in the file path, or null if absent."""
    return whole_number(
        extract_first_group(col("file_path"), f"/{partition_col}=([^/]*)/")
    )


def _require_partition_number(partition_col: str) -> Column:
    error_message = concat(
        "file_path", lit(f" is in no folder {partition_col}=<number>")
    )
    return coalesce(parse_partition_number(partition_col), raise_error(error_message))


def parse_chart_grids(charts: DataFrame) -> DataFrame:
    """Parse published chart data into the `valuation_charts` table.

    `charts` has chart_id, league_id, edition and text, a JSON array of the three grids.
    A missing or malformed grid becomes an empty array.
    """
    parsed = charts.withColumn(
        "grids", parse_json(col("text"), "array<array<array<string>>>")
    )
    grids = [
        coalesce(get("grids", index), array()).alias(name)
        for index, name in enumerate(["components", "per_fan", "totals"])
    ]
    return parsed.select("chart_id", "league_id", "edition", *grids)
