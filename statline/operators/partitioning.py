"""Helpers for repartitioning and bucketing DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

# Target bucket size: roughly the rows scanned per key lookup, unless the key itself has more.
ROWS_PER_BUCKET = 1_000_000


def has_idle_cores(df: DataFrame) -> bool:
    """Return whether the DataFrame has fewer partitions than there are cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core, for data that is small but expensive to process."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def with_bucket(
    df: DataFrame,
    key: str,
    day: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add a hash `bucket` partition column for a key with too many values to partition by.

    The bucket count scales with the row count of the table, or of each `day`. It is encoded in the
    bucket name, as in `3-of-8`, so that `bucket_filter` only needs the partition values.
    """
    num_buckets = ceil(count("*") / rows_per_bucket).alias("_buckets")
    if day:
        # Safe to broadcast: there is only one row per day.
        sized_df = df.join(broadcast(df.groupBy(day).agg(num_buckets)), day, "left")
    else:
        sized_df = df.withColumn("_buckets", df.agg(num_buckets).scalar())
    return sized_df.select(
        *df.columns, bucket_for_key(col(key), col("_buckets")).alias("bucket")
    )


def bucket_filter(key: str) -> Column:
    """Return a predicate that prunes a scan to the partitions that can contain `key`."""
    num_buckets = substring_index("bucket", "-", -1).cast("bigint")
    return col("bucket") == bucket_for_key(lit(key), num_buckets)


def repartition_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance to one file per output partition, splitting skewed partitions as needed."""
    return df.hint("rebalance", *partition_cols)


def bucket_for_key(key: Column, num_buckets: Column) -> Column:
    """Return the name of the hash bucket for `key`, such as `3-of-8`."""
    return concat_ws("-of-", pmod(xxhash64(key), num_buckets), num_buckets)
