"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statline.llm.tables import TABLE_SCHEMAS
from tests.made_up import make_df

_SYLLABLES = ["ba", "ren", "to", "mi", "sul", "ka", "de", "no", "ist", "ar", "le", "pu"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "key",
    "doc",
    "size",
    "copies",
    "spans",
    "score",
    "node",
    "group",
    "_their_key",
    "a.b",
]


def prose(seed: int, count: int = 80) -> str:
    """Generate `count` random synthetic words, grouped into sentences."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=count)
    sentences = [" ".join(words[start : start + 9]) for start in range(0, count, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def doc(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, TABLE_SCHEMAS["documents"], rows)


def make_numbered_documents(spark: SparkSession, texts: list) -> DataFrame:
    return documents(spark, [doc(*pair) for pair in enumerate(texts)])


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Über\u00a0maß \x1c\x85 赢🏀 \x00 <|endoftext|>\n\n",
    "x" * 50_000,
    "again " * 3_000,
    prose(1, 60_000),
]
EDGE_CASE_ROWS = [
    *[doc(-index, text) for index, text in enumerate(EDGE_CASE_TEXTS, start=1)],
    doc(None, prose(2)),
    doc(-20, prose(3), None, None),
    *[doc(-21, prose(4))] * 2,
    doc(-22, prose(5)),
    doc(-22, prose(6)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def run_duckdb_query(query: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL query in DuckDB with the given DataFrames registered as tables."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(query))
