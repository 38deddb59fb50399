"""Count violations of a table's not-null and unique key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    xxhash64,
    zeroifnull,
)

from statline.sources.schemas import KEY_COLUMNS, REQUIRED_COLUMNS


def count_violations(df: DataFrame, table: str) -> DataFrame:
    """Return one row counting total rows, rows missing a required value, and conflicting keys.

    A key conflicts if it has multiple rows. For `posts`, exact duplicates are allowed.
    """
    is_incomplete = greatest(*[col(name).isNull() for name in REQUIRED_COLUMNS[table]])
    if table == "posts":
        # xxhash64 ignores nulls, so include a null flag for each column in the hash.
        null_flags = [col(name).isNull() for name in df.columns]
        df = df.withColumn("content", xxhash64(*df.columns, *null_flags))
        has_conflict = F.min("content") < F.max("content")
    else:
        has_conflict = count("*") > 1 if KEY_COLUMNS[table] else lit(False)
    key_stats = df.groupBy(*KEY_COLUMNS[table]).agg(
        count("*").alias("rows"),
        count_if(is_incomplete).alias("incomplete"),
        has_conflict.alias("in_conflict"),
    )
    return key_stats.agg(
        lit(table).alias("table_name"),
        zeroifnull(F.sum("rows")).alias("row_cnt"),
        zeroifnull(F.sum("incomplete")).alias("incomplete_cnt"),
        count_if("in_conflict").alias("conflict_cnt"),
    )
