"""Transformations and micro-batch handlers for streams of crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from statline.operators.reuse import cached
from statline.plans.crawl import season_search, timelines
from statline.plans.crawl.markup import POST_COLUMNS, build_quarantine_records
from statline.plans.crawl.season_search import CURSOR_KEY
from statline.sources.keyed import KeyedSlice
from statline.sources.store import Store, TableWrite, append
from statline.streaming.runner import CommitFn


def union_crawl_items(season_pages: DataFrame, timeline_pages: DataFrame) -> DataFrame:
    """Union the post items of both crawls into one stream, tagged with a `source` column."""
    season = season_search.page_items(season_pages).withColumn("source", lit("season"))
    timeline = timelines.page_items(timeline_pages).withColumn(
        "source", lit("timeline")
    )
    return season.unionByName(timeline, allowMissingColumns=True)


def extract_posts(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Extract posts from the output of `union_crawl_items`, with crawl-specific links."""
    season, timeline = _split_by_source(items)
    columns = ["fetch_id", "item_no", *POST_COLUMNS]
    return (
        season_search.posts(season)
        .select(lit("season").alias("source"), *columns)
        .union(
            timelines.with_link(timeline, profiles.select("profile_id", "url")).select(
                "source", *columns
            )
        )
    )


def apply_to_posts(profiles: DataFrame, items: DataFrame, commit: CommitFn) -> None:
    """Append a micro-batch's posts to `posts` and its rejected records to `quarantine`."""
    with cached(items):
        season, timeline = _split_by_source(items)
        rejected = build_quarantine_records(season, "season_pages").union(
            build_quarantine_records(timeline, "timeline_pages")
        )
        commit(
            posts=append(extract_posts(items, profiles)), quarantine=append(rejected)
        )


def apply_to_progress(store: Store, cursors: DataFrame, commit: CommitFn) -> None:
    """Upsert changed `cursors` and recompute `open_cursors` and `progress` for their accounts."""
    with cached(cursors):
        accounts = cursors.select("account").distinct()
        existing = KeyedSlice(store, "cursors", accounts, like=cursors)
        merged = existing.overlaid(cursors, CURSOR_KEY)

        def replace_account_rows(table: str, df: DataFrame) -> TableWrite:
            return KeyedSlice(store, table, accounts, like=df).replaced_by(df)

        commit(
            cursors=existing.replaced_by(merged),
            open_cursors=replace_account_rows(
                "open_cursors", season_search.build_frontier(merged)
            ),
            progress=replace_account_rows("progress", season_search.progress(merged)),
        )


def _split_by_source(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_season = col("source") == "season"
    return items.filter(is_season), items.filter(~is_season)
