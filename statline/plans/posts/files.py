"""Parse records from delivered post files and export posts in the same format.

One file per account and day would create millions of small files. Exports are instead partitioned
by run day and account hash bucket, and each record's account is derived from its link.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    struct,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
)

from statline.functions.documents import csv_fields, csv_record
from statline.functions.times import SECONDS_PER_DAY, run_stamp
from statline.functions.urls import format_url, extract_post_account
from statline.operators.partitioning import (
    repartition_for_write,
    bucket_filter,
    with_bucket,
)
from statline.plans.posts.records import COUNT_COLUMNS, POST_KEY, parse_post_values
from statline.sources.csv_files import HEADERLESS, POST_FIELDS, with_partition_columns
from statline.sources.store import Store, TableWrite, append, replace

# Delivered file names contain the account and the day and month of the run.
NAME_MARKER = " Tweets"
FILE_NAME = "{}" + NAME_MARKER + " ({}).csv"

_EXPORT_PARTITION_COLUMNS = ("run_day", "bucket", "linked")


def extract_account_from_path(file_path: Column) -> Column:
    """Extract the account from the file name, or return null if the name has an unexpected format."""
    file_name = substring_index(file_path, "/", -1)
    return when(
        file_name.contains(NAME_MARKER), substring_index(file_name, NAME_MARKER, 1)
    )


def validate_records(records: DataFrame, need_id: bool = False) -> DataFrame:
    """Add `account` and a `problem` column with the rejection reason (null for valid records)."""
    rejection_reason = (
        when(col("account").isNull(), "file_name")
        .when(col("malformed").isNotNull(), "field_count")
        .when(col("post_id").isNull() & lit(need_id), "post_id")
    )
    records_with_account = records.withColumn(
        "account", extract_account_from_path(col("file_path"))
    )
    return records_with_account.withColumn("problem", rejection_reason)


def loaded_posts(validated_records: DataFrame) -> DataFrame:
    """Parse valid records into typed posts, keeping duplicates."""
    parsed = validated_records.filter(col("problem").isNull()).withColumns(
        parse_post_values()
    )
    return parsed.select(
        "file_path",
        "modified_at",
        "account",
        "post_id",
        *COUNT_COLUMNS,
        "link",
        "posted_at",
        "tweeter",
        "txt",
    ).withColumnsRenamed(COUNT_COLUMNS)


def build_export_write(posts: DataFrame) -> TableWrite:
    """Build a headerless CSV append to `post_files`. `posts` must have `account` and `run_day`.

    In the rare case that the account cannot be derived from the link, the link is prefixed with the
    account and a comma, and the record is written to the `linked=false` partition.
    """
    bucketed = with_bucket(posts, "account", day="run_day").withColumn(
        "linked", extract_post_account(col("link")).eqNullSafe(col("account"))
    )
    link = when(col("linked"), col("link")).otherwise(
        csv_record(array("account", "link"))
    )
    records = bucketed.withColumn("link", link).select(
        *POST_FIELDS, *_EXPORT_PARTITION_COLUMNS
    )
    return append(
        repartition_for_write(records, *_EXPORT_PARTITION_COLUMNS),
        with_partition_columns(HEADERLESS, *_EXPORT_PARTITION_COLUMNS),
    )


def read_export(
    store: Store, account: str | None = None, run_day: date | None = None
) -> DataFrame:
    """Read exported records, filtering and pruning partitions by `account` or `run_day` if given."""
    link = col("link")
    account_and_link = when(
        col("linked"), array(extract_post_account(link), link)
    ).otherwise(csv_fields(link))
    # CSV does not distinguish empty strings from nulls. Accounts are never null, so restore "".
    records = store.read("post_files").withColumns(
        {"account": coalesce(account_and_link[0], lit("")), "link": account_and_link[1]}
    )
    if account is not None:
        records = records.filter(bucket_filter(account) & (col("account") == account))
    if run_day is not None:
        records = records.filter(col("run_day") == run_day)
    return records.drop("bucket", "linked")


def deduplicate_records(exported_records: DataFrame) -> DataFrame:
    """Keep the counts and post time of each post's top-ranked record, and add its `record_cnt`.

    Records are ranked by likes, comments, retweets, then post time. Output uses the `posts` format.
    """
    parsed = exported_records.withColumns(parse_post_values())
    top_record = F.max(
        struct(
            "likes",
            "comments",
            "retweets",
            "posted_at",
            *COUNT_COLUMNS.values(),
            "post_time",
        )
    )
    return parsed.groupBy(*POST_KEY).agg(
        *[
            top_record[name].alias(name)
            for name in (*COUNT_COLUMNS.values(), "post_time")
        ],
        timestamp_seconds(
            unix_date(F.max("run_day")).cast("bigint") * SECONDS_PER_DAY
        ).alias("scraped_at"),
        count("*").alias("record_cnt"),
    )


def build_delivery_write(exported_records: DataFrame) -> TableWrite:
    """Build an overwrite of exported records, partitioned by account and run day for delivery."""
    partition_cols = ("account", "run_day")
    records = repartition_for_write(
        exported_records.select(*POST_FIELDS, *partition_cols), *partition_cols
    )
    return replace(records, with_partition_columns(HEADERLESS, *partition_cols))


def build_manifest(exported_records: DataFrame) -> DataFrame:
    """Count exported records, distinct posts and text characters per account and run day."""
    return (
        exported_records.groupBy("account", "run_day")
        .agg(
            count("*").alias("record_cnt"),
            count_distinct(coalesce("post_id", lit(""))).alias("post_cnt"),
            F.sum(coalesce(length("txt"), lit(0))).alias("txt_chars"),
        )
        .select(
            "account",
            "run_day",
            format_url(FILE_NAME, col("account"), run_stamp(col("run_day"))).alias(
                "file_name"
            ),
            "record_cnt",
            "post_cnt",
            "txt_chars",
        )
    )
