"""Skew-resistant window operations for groups of any size.

A standard window processes a whole group in one task. These operators split each group into
ordered blocks, such as one per hour for an account, and run the window per block. Only each
block's summary rows are shuffled together, to compute the contribution of preceding blocks.

`block` must be non-null and non-decreasing in `order`. Rows that tie in `order` must be duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    rank,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from statline.functions.numbers import log_bucket
from statline.functions.times import SECONDS_PER_HOUR, time_bucket

_BLOCK = "_block"
_IS_BLOCK_SUMMARY = "_is_envoy"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group, scanning `df` once.

    Each entry in `totals` adds a column with the sum of those rows (0 for the first row). Each
    entry in `latest` adds a column with their last non-null value.
    """
    totals, latest = totals or {}, latest or {}
    last_non_null = partial(last, ignorenulls=True)
    agg_funcs = dict.fromkeys(totals, F.sum) | dict.fromkeys(latest, last_non_null)
    direction = desc if descending else asc
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*map(direction, order))
    summary_window = (
        _block_summary_window(keys)
        .orderBy(direction(_BLOCK))
        .rowsBetween(*_PRECEDING_ROWS)
    )

    # Summarize each block in its last row, replace that summary with the aggregate of the
    # preceding blocks, then propagate it to every row in the block.
    summary_exprs = {_IS_BLOCK_SUMMARY: lead(_BLOCK).over(block_window).isNull()}
    carry_exprs = {}
    result_exprs = {}
    for name, agg_func in agg_funcs.items():
        carry_column = f"_carry_{name}"
        summary_exprs[carry_column] = agg_func(name).over(
            block_window.rowsBetween(*_CUMULATIVE_ROWS)
        )
        carry_exprs[carry_column] = when(
            col(_IS_BLOCK_SUMMARY), agg_func(carry_column).over(summary_window)
        )
        local_agg = agg_func(name).over(block_window.rowsBetween(*_PRECEDING_ROWS))
        prev_blocks_agg = last_non_null(carry_column).over(
            block_window.rowsBetween(*_ALL_ROWS)
        )
        result_exprs[name] = (
            zeroifnull(local_agg) + zeroifnull(prev_blocks_agg)
            if name in totals
            else coalesce(local_agg, prev_blocks_agg)
        )
    return (
        df.withColumns({_BLOCK: block, **totals, **latest})
        .withColumns(summary_exprs)
        .withColumns(carry_exprs)
        .withColumns(result_exprs)
        .select(*df.columns, *agg_funcs)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **values: Column,
) -> DataFrame:
    """Add the previous row's value for each of `values`, or null for a group's first row."""
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    summary_window = _block_summary_window(keys).orderBy(*order)
    is_first = lag(_BLOCK).over(block_window).isNull()
    is_last = lead(_BLOCK).over(block_window).isNull()
    local_lags = {name: lag(value).over(block_window) for name, value in values.items()}
    result_exprs = {
        name: when(col("_opens"), lag(value).over(summary_window)).otherwise(col(name))
        for name, value in values.items()
    }
    return (
        df.withColumn(_BLOCK, block)
        .withColumns(
            {"_opens": is_first, _IS_BLOCK_SUMMARY: is_first | is_last, **local_lags}
        )
        .withColumns(result_exprs)
        .select(*df.columns, *values)
    )


def _block_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window that partitions summary rows by group, and other rows by group and block."""
    return Window.partitionBy(*keys, when(~col(_IS_BLOCK_SUMMARY), col(_BLOCK)))


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
    block_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Left join each event to the latest state for its key at or before the event time.

    `states` must have one row per key and timestamp, and no timestamp may be null. Both sides are
    unioned into one timeline, so the cost scales with the sum of their sizes, not the product.
    """
    state_columns = [name for name in states.columns if name not in keys]
    # On equal timestamps the state sorts first, then events in an order stable across retries.
    tiebreaker = xxhash64(*events.columns)
    timeline = events.withColumns(
        {"_at": col(event_time), "_turn": tiebreaker}
    ).unionByName(
        states.select(
            *keys, col(state_time).alias("_at"), struct(*state_columns).alias("_state")
        ),
        allowMissingColumns=True,
    )
    matched = with_preceding_aggregates(
        timeline,
        keys,
        order=["_at", "_turn"],
        block=time_bucket(col("_at"), block_seconds),
        latest={"_match": col("_state")},
    )
    return matched.filter(col("_turn").isNotNull()).select(*events.columns, "_match.*")


def with_rank_and_share(
    df: DataFrame, keys: Sequence[str], score_column: str
) -> DataFrame:
    """Rank rows within each group by descending `score_column`. Keys and scores must be non-null.

    Adds `place`, the rank (equal for ties), and `share`, the row's fraction of the group's total
    score (null if the total is 0).
    """
    bucketed = df.withColumn(_BLOCK, log_bucket(col(score_column)))
    group_window = Window.partitionBy(*keys)
    higher_blocks_window = group_window.orderBy(desc(_BLOCK)).rowsBetween(
        *_PRECEDING_ROWS
    )
    block_stats = (
        bucketed.groupBy(*keys, _BLOCK)
        .agg(count("*").alias("_rows"), F.sum(score_column).alias("_score"))
        .select(
            *keys,
            _BLOCK,
            coalesce(F.sum("_rows").over(higher_blocks_window), lit(0)).alias("_ahead"),
            F.sum("_score").over(group_window).alias("_total"),
        )
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(desc(score_column))
    return (
        bucketed.withColumn("_rank", rank().over(block_window))
        .join(block_stats, [*keys, _BLOCK])
        .select(
            *df.columns,
            (col("_ahead") + col("_rank")).cast("int").alias("place"),
            try_divide(score_column, "_total").alias("share"),
        )
    )
