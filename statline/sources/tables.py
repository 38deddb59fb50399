"""Readers for input tables, each a Parquet file or directory at `<data_dir>/<table>.parquet`."""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from statline.operators.partitioning import has_idle_cores, repartition_across_cores
from statline.operators.reuse import materialize
from statline.sources.folders import Folder
from statline.sources.schemas import DOCUMENT_TABLES, TABLE_SCHEMAS
from statline.sources.store import Store, TableWrite, append

# Stored types that can be read losslessly as another type. timestamp_ntz is treated as UTC.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaError(ValueError):
    """An input table is missing, or a declared column is missing or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without repartitioning."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning small document tables for parallel parsing."""
    df = scan_table(spark, data_dir, table)
    return _repartition_documents(df, df, table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_unprocessed_rows(
    store: Store, tracking_table: str, data_dir: str, table: str
) -> tuple[DataFrame, TableWrite]:
    """Return rows from files not yet in `tracking_table`, and a write that records those files.

    Files are identified by name and size, and are assumed to be immutable once landed.
    """
    spark = store.spark
    listing = spark.read.load(
        table_path(data_dir, table), "binaryFile", recursiveFileLookup=True
    )
    files = listing.select(
        "path", "length", substring_index("path", f"/{table}.parquet", -1).alias("file")
    )
    new_files = materialize(
        files.join(store.read(tracking_table, files), ["file", "length"], "left_anti")
    )
    # Collecting is safe: the driver holds a file list like this to plan any scan.
    paths = [
        re.sub(r"[\\*?[\]{}]", r"\\\g<0>", path)
        for (path,) in new_files.select("path").collect()
    ]
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths), append(new_files)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only as a glob pattern.
    stream_df = reader.parquet(table_path(data_dir, "{" + table + "}"))
    return _repartition_documents(stream_df, scan_table(spark, data_dir, table), table)


def _repartition_documents(df: DataFrame, scan_df: DataFrame, table: str) -> DataFrame:
    """Repartition a document table if it has fewer input splits than there are cores.

    Pages compress so well that one split can take minutes to parse. Larger tables are left as
    they are to avoid shuffling their documents.
    """
    if table in DOCUMENT_TABLES and has_idle_cores(scan_df):
        return repartition_across_cores(df)
    return df


def validate_tables(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Validate the tables' stored schemas and raise one `SchemaError` listing every mismatch."""
    errors = []
    for table in tables:
        try:
            actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
        except AnalysisException as error:
            errors.append(f"{table}: cannot be read ({error.getCondition()})")
            continue
        for field in StructType.fromDDL(TABLE_SCHEMAS[table]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if expected not in (actual, _COMPATIBLE_TYPES.get(actual)):
                errors.append(
                    f"{table}.{field.name}: should be {expected}, is {actual}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def fingerprint_tables(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a hash that changes when files in these tables are added or replaced."""
    states = [Folder(spark, data_dir).state(f"{table}.parquet") for table in tables]
    return hashlib.sha256(repr((data_dir, tables, states)).encode()).hexdigest()
