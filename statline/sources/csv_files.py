"""CSV dialect, layouts and readers for the project's input and output files.

Result sheet columns are resolved by header name. All other columns are resolved by position.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode,
    from_csv,
    get,
    inline,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from statline.functions.documents import (
    csv_fields,
    split_csv_records,
    has_csv_field_count,
)
from statline.functions.text import trim
from statline.operators.ordered import with_preceding_aggregates
from statline.operators.partitioning import has_idle_cores, repartition_across_cores
from statline.operators.reuse import with_columns_evaluated_once
from statline.sources.landed import parse_partition_number, read_documents
from statline.sources.schemas import TABLE_SCHEMAS
from statline.sources.store import Layout

# Quotes are escaped by doubling, backslashes are literal, and values keep spaces and line breaks.
DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An explicit line separator lets carriage returns inside values round-trip unchanged.
_OUTPUT_OPTIONS = {**DIALECT, "lineSep": "\n", "timeZone": "UTC"}
WITH_HEADER = Layout("csv", {**_OUTPUT_OPTIONS, "header": "true"})
HEADERLESS = Layout("csv", _OUTPUT_OPTIONS)

# Fields of the source files, in file order.
POST_FIELDS = (
    "comment_cnt",
    "post_id",
    "liked_cnt",
    "link",
    "retweet_cnt",
    "post_time",
    "tweeter",
    "txt",
)
ACCOUNT_FIELDS = ("followers_cnt", "link", "account_name", "tweets_cnt")
ACCOUNT_LIST_SCHEMA = "account string, team_name string"

# Required result sheet columns mapped to their headers. The first `PTS` is the visitor's.
RESULT_HEADERS = {
    "game_id": "Id",
    "game_date": "Date",
    "visitor": "Visitor/Neutral",
    "visitor_pts": "PTS",
    "home": "Home/Neutral",
    "home_pts": "PTS",
    "attendance": "Attend.",
}
LEAGUE_HEADER = "League"

_POST_RECORD_SCHEMA = ", ".join(f"{name} string" for name in POST_FIELDS)


def with_partition_columns(layout: Layout, *columns: str) -> Layout:
    """Return a copy of `layout` partitioned by `columns`."""
    return Layout(layout.format, layout.options, columns)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained roster as the `teams` table.

    `league_id` is null if the file has no ninth column.
    """
    return _read_csv(spark, path, TABLE_SCHEMAS["teams"], header=True)


def read_account_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV of account handles and their teams."""
    return _read_csv(spark, path, ACCOUNT_LIST_SCHEMA, header=False)


def read_result_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read result sheets recursively, resolving columns from each sheet's own header.

    Returns `file_path`, the sheet's first `missing_column` (if any) and `line_no`, followed by the
    `games` columns except the start time. Other columns are ignored. A sheet with no data rows
    yields one row with a null `line_no`. The league comes from the `League` column, falling back
    to the `league_id=<id>` partition folder.
    """
    records = split_csv_records(ltrim("text", lit("\N{BYTE ORDER MARK}")))
    sheets = with_columns_evaluated_once(read_documents(spark, path), records=records)
    headers = transform(csv_fields(coalesce(get("records", 0), lit(""))), trim)
    indices, missing, occurrences = {}, [], Counter()
    for name, header in {**RESULT_HEADERS, "league_id": LEAGUE_HEADER}.items():
        indices[name] = _find_header_index(col("headings"), header, occurrences[header])
        missing.append(when(indices[name].isNull(), header))
        occurrences[header] += 1
    indexed_sheets = with_columns_evaluated_once(
        with_columns_evaluated_once(sheets, headings=headers),
        missing_column=coalesce(*missing[:-1]),
        **indices,
    )
    lines = indexed_sheets.select(
        "file_path",
        "missing_column",
        *indices,
        posexplode_outer(_drop_first(col("records"))),
    )
    values = {
        field.name: get("cells", col(field.name)).try_cast(field.dataType)
        for field in StructType.fromDDL(TABLE_SCHEMAS["games"])
        if field.name in indices
    }
    values["league_id"] = coalesce(
        values["league_id"], parse_partition_number("league_id")
    )
    return with_columns_evaluated_once(lines, cells=csv_fields(col("col"))).select(
        "file_path",
        "missing_column",
        (col("pos") + 1).alias("line_no"),
        *[value.alias(name) for name, value in values.items()],
    )


def _find_header_index(headers: Column, header: str, occurrence: int) -> Column:
    indices = transform(headers, lambda name, index: when(name == header, index))
    return get(array_compact(indices), occurrence)


def with_index(df: DataFrame, order_col: str) -> DataFrame:
    """Prepend an unnamed, zero-based index column, ordered by the string column `order_col`."""
    prefix = substring(order_col, 1, 3)
    indexed = with_preceding_aggregates(
        df, [], [order_col], prefix, totals={"_index": lit(1)}
    )
    return indexed.orderBy("_index").select(col("_index").alias(""), *df.columns)


def read_post_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` recursively as the `post_files` table."""
    return read_documents(spark, path).withColumnRenamed("text", "csv_text")


def parse_post_files(post_files: DataFrame) -> DataFrame:
    """Parse a scan of `post_files` into records, with `record_no` starting at 1 in each file.

    Records with the wrong field count are not parsed; their raw text is kept in `malformed`. A
    single file can only cause significant skew when the table has few input splits, so in that
    case the records are repartitioned across all cores.
    """
    exploded = posexplode(split_csv_records(col("csv_text"))).alias(
        "position", "record"
    )
    records = post_files.select("file_path", "modified_at", exploded)
    if has_idle_cores(post_files):
        records = repartition_across_cores(records)
    record, is_valid = col("record"), col("fits")
    parsed = from_csv(
        when(is_valid, record), _POST_RECORD_SCHEMA, {**DIALECT, "multiLine": "false"}
    )
    return with_columns_evaluated_once(
        records, fits=has_csv_field_count(record, len(POST_FIELDS))
    ).select(
        "file_path",
        "modified_at",
        (col("position") + 1).cast("bigint").alias("record_no"),
        inline(F.array(parsed)),
        when(~is_valid, record).alias("malformed"),
    )


def read_calendar_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read wide-format sheets under `league_id=<id>/sheet=<game or win>` as the `calendars` table.

    Each sheet has its own header: a date column with any name, followed by team names.
    """
    reader = spark.read.schema("value string, league_id bigint, sheet string")
    sheets = reader.text(path, wholetext=True).select(
        "league_id",
        "sheet",
        transform(split_csv_records(col("value")), csv_fields).alias("lines"),
    )
    with_teams = sheets.withColumn("team_names", _drop_first(get("lines", 0)))
    return with_teams.withColumn("cells", explode(_drop_first(col("lines")))).select(
        "league_id",
        "sheet",
        get("cells", 0).alias("day_label"),
        "team_names",
        transform(_drop_first(col("cells")), _parse_flag).alias("flags"),
    )


def _parse_flag(cell: Column) -> Column:
    return cell.try_cast("double").try_cast("int")


def _drop_first(array: Column) -> Column:
    return F.slice(array, 2, size(array))


def _read_csv(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    reader = spark.read.schema(schema).options(**DIALECT)
    return reader.csv(path, header=header, recursiveFileLookup=True)
