"""Entry point for the input data quality audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from statline.plans.quality.audit import count_violations
from statline.sources.schemas import TABLE_SCHEMAS
from statline.sources.tables import scan_table, validate_tables


def input_audit(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None
) -> DataFrame:
    """Count the missing required values and duplicate keys in each input table.

    Downstream jobs tolerate other bad data but rely on these two constraints, so run this on newly
    delivered `tables` (all by default). A schema mismatch raises `SchemaError`.
    """
    table_names = tables or list(TABLE_SCHEMAS)
    validate_tables(spark, data_dir, *table_names)
    counts = [
        count_violations(scan_table(spark, data_dir, name), name)
        for name in table_names
    ]
    return reduce(DataFrame.union, counts)
