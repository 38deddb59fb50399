"""Schemas, reader and holdout split for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from statline.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out(modulus: int) -> Column:
    """Return whether a document is in the holdout set: its id's CRC-32 is divisible by `modulus`.

    Documents with a null id are held out.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % modulus == 0, lit(True))
