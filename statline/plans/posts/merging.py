"""Upserts that maintain one row per post from incoming scrapes and files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    max_by,
    struct,
    trunc,
    when,
)

from statline.functions.times import day_of, start_of_day
from statline.operators.picking import max_row_per_key
from statline.operators.reuse import materialize
from statline.plans.posts.records import (
    COUNT_COLUMNS,
    POST_KEY,
    get_current_posts,
    parse_posts,
)
from statline.sources.keyed import KeyedSlice
from statline.sources.store import Store, TableWrite

POST_STORE = "post_store"

_SNAPSHOT_COLUMNS = ["seen_at", *COUNT_COLUMNS.values()]


def merge_by_month(store: Store, posts: DataFrame) -> None:
    """Merge one batch per calendar month of scraped_at, oldest first, each in its own commit.

    Each commit records its month's row count, so months with an unchanged count are skipped. One
    pass over `posts` materializes the pending batches and estimates the distinct accounts in each.
    """
    scrapes = _to_store_schema(posts).withColumn(
        "month", trunc(day_of(col("last_scraped_at")), "month").cast("string")
    )
    row_counts = dict(scrapes.groupBy("month").count().collect())
    pending_months = sorted(
        month for month, count in row_counts.items() if store.marks.get(month) != count
    )
    if not pending_months:
        return
    # Unlike the derived month, a literal timestamp bound can be pushed down to skip old files.
    is_recent = col("last_scraped_at") >= start_of_day(
        date.fromisoformat(pending_months[0])
    )
    pending_scrapes = scrapes.filter(is_recent & col("month").isin(pending_months))
    observation = Observation()
    account_counts = [
        approx_count_distinct(when(col("month") == month, col("account"))).alias(month)
        for month in pending_months
    ]
    batches = materialize(
        pending_scrapes.observe(observation, *account_counts), folders=["month"]
    )
    for month in pending_months:
        batch = batches.filter(col("month") == month).drop("month")
        _merge_batch(store, batch, {month: row_counts[month]}, observation.get[month])


def merge_scrapes(store: Store, posts: DataFrame) -> None:
    """Upsert scrapes into `post_store`. Idempotent and independent of batch order."""
    _merge_batch(store, _to_store_schema(posts), {})


def _merge_batch(
    store: Store,
    batch: DataFrame,
    commit_metadata: dict[str, object],
    account_count: int = 0,
) -> None:
    target = KeyedSlice(
        store,
        POST_STORE,
        batch.select(*POST_KEY).distinct(),
        like=batch,
        spread=account_count,
    )
    merged = _deduplicate_posts(target.rows.unionByName(batch))
    store.commit(commit_metadata, **{POST_STORE: target.replaced_by(merged)})


def _to_store_schema(posts: DataFrame) -> DataFrame:
    return parse_posts(posts).select(
        *POST_KEY,
        col("scraped_at").alias("first_scraped_at"),
        col("scraped_at").alias("last_scraped_at"),
        *[col(name).alias(stored_name) for name, stored_name in COUNT_COLUMNS.items()],
        "posted_at",
        "txt",
    )


def _deduplicate_posts(posts: DataFrame) -> DataFrame:
    value_columns = [*COUNT_COLUMNS.values(), "posted_at", "txt"]
    return posts.groupBy(*POST_KEY).agg(
        F.min("first_scraped_at").alias("first_scraped_at"),
        F.max("last_scraped_at").alias("last_scraped_at"),
        *[max_by(name, "last_scraped_at").alias(name) for name in value_columns],
    )


def get_current_counts(posts: DataFrame) -> DataFrame:
    """Return the latest counts for each post, with the scrape timestamp as `seen_at`."""
    renamed = get_current_posts(posts).withColumnsRenamed(
        {**COUNT_COLUMNS, "scraped_at": "seen_at"}
    )
    return renamed.select(*POST_KEY, *_SNAPSHOT_COLUMNS)


def delivered_counts(loaded_posts: DataFrame) -> DataFrame:
    """Return each post's counts from its latest file, breaking ties by the highest counts."""
    records = loaded_posts.filter(col("post_id").isNotNull()).withColumnRenamed(
        "modified_at", "seen_at"
    )
    order_columns = ["seen_at", "liked_cnt", "comment_cnt", "retweet_cnt"]
    return max_row_per_key(
        records.select(*POST_KEY, *_SNAPSHOT_COLUMNS), POST_KEY, order_columns
    )


def classify_merge_outcomes(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each post's merge outcome and resulting counts. Updates must be strictly newer."""
    joined = target.select(*POST_KEY, struct(*_SNAPSHOT_COLUMNS).alias("stored")).join(
        incoming.select(*POST_KEY, struct(*_SNAPSHOT_COLUMNS).alias("offered")),
        POST_KEY,
        "full",
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("offered").isNull(), "untouched")
        .when(col("offered.seen_at") > col("stored.seen_at"), "updated")
        .otherwise("stale")
    )
    use_incoming = outcome.isin("inserted", "updated")
    latest = when(use_incoming, col("offered")).otherwise(col("stored"))
    return joined.select(
        *POST_KEY, outcome.alias("outcome"), latest.alias("winner")
    ).select(*POST_KEY, "outcome", "winner.*")


def build_counts_upsert(store: Store, incoming: DataFrame) -> TableWrite:
    """Build the `post_counts` upsert. `incoming` must be cached or stored, one row per post."""
    target = KeyedSlice(store, "post_counts", incoming.select(*POST_KEY), like=incoming)
    return target.replaced_by(
        classify_merge_outcomes(target.rows, incoming).drop("outcome")
    )
