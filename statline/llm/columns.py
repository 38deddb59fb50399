"""Column expressions and join helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from statline.operators.lookups import skew_aware_join


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitise operator input by replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which may use it repeatedly or in a loop."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers.

    The stride doubles on each pass, for O(n log n) total work. Appending one result at a time
    would copy the array n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = get(acc, index - call_function("shiftleft", lit(1), exponent))
            return combine(value, coalesce(previous, lit(0)))

        return transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return bind(values, scan)


def document_key(*content_cols: Column | str) -> Column:
    """Build a non-null join key, with a content hash to distinguish rows sharing a `doc_id`."""
    return struct("doc_id", xxhash64(*content_cols).alias("content"))


def join_decisions(
    docs_df: DataFrame, join_key: Column, decisions_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to decisions on `key`, nesting each in a `doc` struct to avoid name clashes.

    Decisions grow with the corpus, so they are never broadcast. Within a partition they are much
    smaller than the texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    keyed_df = docs_df.select(join_key.alias("key"), struct("*").alias("doc"))
    return skew_aware_join(keyed_df, decisions_df.hint("shuffle_hash"), ["key"], how)
