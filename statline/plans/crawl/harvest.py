"""Incrementally ingest landed pages into a store, processing each page once.

Records are committed together with the list of their source pages, so a rerun or restart only
processes new pages.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64, zeroifnull

from statline.functions.times import format_time
from statline.operators.lookups import skew_aware_join, prefilter_by_bitmap
from statline.operators.reuse import cached, materialize, run_concurrently
from statline.plans.crawl import profiles, season_search, timelines
from statline.plans.crawl.markup import build_quarantine_records
from statline.plans.posts import files
from statline.sources.keyed import KeyedSlice, read_keyed, upsert
from statline.sources.store import Store, TableWrite, append

_CRAWL_SCHEMA = "profile_id bigint, cutoff date, fetches bigint"


class ParsedCrawls(NamedTuple):
    """Parsed profiles, timeline items, page summaries and quarantine records of a set of crawls."""

    starts: DataFrame
    items: DataFrame
    pages: DataFrame
    problems: DataFrame


# A callable with the same signature as `parse_crawls`.
Parser = Callable[[DataFrame, DataFrame, DataFrame], ParsedCrawls]


def harvest_season(store: Store, season_pages: DataFrame) -> None:
    """Append posts from new fetches to `posts` and `post_files`, and failures to `quarantine`."""
    new_pages = store.unlisted("harvested", season_pages, ["fetch_id"])
    # Caching alone keeps the lineage, so every write below would include the parser's large plan.
    with cached(materialize(season_search.page_items(new_pages))) as items:
        posts = season_search.posts(items)
        store.commit(
            posts=append(posts),
            post_files=_build_export_write(posts),
            quarantine=append(build_quarantine_records(items, "season_pages")),
            harvested=append(_fetch_ids(items)),
        )


def harvest_account_stats(store: Store, profile_pages: DataFrame) -> None:
    """Append new fetches to `account_stats` and `account_files`, or to `quarantine` if invalid."""
    new_pages = store.unlisted("harvested", profile_pages, ["profile_id"])
    with cached(profiles.parse_profiles(new_pages)) as parsed_profiles:
        stats = profiles.account_stats(parsed_profiles)
        store.commit(
            account_stats=append(stats),
            account_files=profiles.build_account_files_write(stats),
            quarantine=append(parsed_profiles.filter(col("account_name").isNull())),
            harvested=append(parsed_profiles.select("profile_id")),
        )


def parse_crawls(
    wanted: DataFrame, profile_pages: DataFrame, timeline_pages: DataFrame
) -> ParsedCrawls:
    """Parse and materialize the crawls in `wanted`, plus any false positives of the prefilter."""

    def parse_and_materialize(
        parse: Callable[[DataFrame], DataFrame], raw_pages: DataFrame
    ) -> DataFrame:
        """Parse pages in the scan task to avoid shuffling their bodies in a join."""
        return materialize(parse(prefilter_by_bitmap(raw_pages, wanted, "profile_id")))

    start_pages, items = run_concurrently(
        wanted.sparkSession,
        [
            partial(parse_and_materialize, profiles.with_first_post, profile_pages),
            partial(parse_and_materialize, timelines.page_items, timeline_pages),
        ],
    )
    quarantined = build_quarantine_records(
        start_pages, "profile_pages", "profile_id", ["profile_id"]
    ).unionByName(
        build_quarantine_records(items, "timeline_pages", kept=["profile_id"])
    )
    return ParsedCrawls(
        start_pages, items, materialize(timelines.summarize_pages(items)), quarantined
    )


def with_one_parse(first: Callable[..., object], second: Callable[..., object]) -> None:
    """Run two timeline harvests over the same data directory with a single shared parsing pass.

    When `first` calls its parser, `second` runs and parses the pages for both. Because `second`
    lists the landed files later, it sees every fetch that `first` will mark as processed.
    """
    shared_result = None

    def filter_shared_result(wanted: DataFrame) -> ParsedCrawls:
        return shared_result._replace(
            items=prefilter_by_bitmap(shared_result.items, wanted, "profile_id")
        )

    def parse_for_second(
        wanted_by_first: DataFrame, wanted: DataFrame, *page_dfs: DataFrame
    ):
        nonlocal shared_result
        parsed = parse_crawls(wanted.union(wanted_by_first), *page_dfs)
        shared_result = parsed._replace(problems=materialize(parsed.problems))
        return filter_shared_result(wanted)

    def parse_for_first(wanted: DataFrame, *_page_dfs: DataFrame):
        second(parser=partial(parse_for_second, wanted))
        return filter_shared_result(wanted)

    first(parser=parse_for_first)


def harvest_timelines(
    store: Store,
    accounts: DataFrame,
    profile_pages: DataFrame,
    timeline_pages: DataFrame,
    cutoff: date,
    parser: Parser = parse_crawls,
    **reports: TableWrite,
) -> None:
    """Ingest statistics and posts back to `cutoff` for `accounts`, identified by `url`.

    `crawls` records the cutoff and a checksum of the fetches each crawl was processed with. If
    either changes, the crawl is reprocessed and its rows in `posts` are replaced, so they always
    match a full refresh. `post_files` is append-only and receives records not already in `posts`.
    """
    processed_crawls = read_keyed(store, "crawls", like=_CRAWL_SCHEMA)
    account_pages = skew_aware_join(
        profile_pages, accounts.select("url").distinct(), ["url"], "left_semi"
    )
    fetch_checksums = timeline_pages.groupBy("profile_id").agg(
        bit_xor(xxhash64("fetch_id")).alias("fetches")
    )
    current_crawls = account_pages.join(fetch_checksums, "profile_id", "left").select(
        "profile_id",
        lit(cutoff).alias("cutoff"),
        zeroifnull("fetches").alias("fetches"),
    )
    stale_crawls = materialize(
        current_crawls.join(processed_crawls, current_crawls.columns, "left_anti")
    )
    stale_ids = stale_crawls.select("profile_id")

    start_pages, items, pages, quarantined = parser(
        stale_ids, profile_pages, timeline_pages
    )
    start_pages = start_pages.join(stale_ids, "profile_id")
    quarantined = skew_aware_join(quarantined, stale_ids, ["profile_id"])
    crawl_states = timelines.compute_crawl_states(start_pages, pages, cutoff)
    crawled_posts = timelines.get_crawled_posts(start_pages, items, pages, crawl_states)
    stats = profiles.account_stats(
        start_pages.join(processed_crawls, "profile_id", "left_anti")
    )
    existing_posts = KeyedSlice(store, "posts", stale_ids, like=crawled_posts)
    with cached(crawled_posts) as posts:
        store.commit(
            posts=existing_posts.replaced_by(posts),
            post_files=_build_export_write(
                _exclude_seen_posts(posts, existing_posts.rows)
            ),
            account_files=profiles.build_account_files_write(stats),
            quarantine=KeyedSlice(
                store, "quarantine", stale_ids, like=quarantined
            ).replaced_by(quarantined),
            crawls=upsert(store, "crawls", stale_crawls, ["profile_id"]),
            **reports,
        )


def _exclude_seen_posts(posts: DataFrame, existing_posts: DataFrame) -> DataFrame:
    item_key = [*timelines.PAGE_KEY, "item_no"]
    row_hash = xxhash64(*posts.columns).alias("content")
    seen = existing_posts.select(*item_key, row_hash)
    return (
        posts.select("*", row_hash)
        .join(seen, seen.columns, "left_anti")
        .drop("content")
    )


def _fetch_ids(items: DataFrame) -> DataFrame:
    return items.filter(coalesce("item_no", lit(1)) == 1).select("fetch_id")


def _build_export_write(posts: DataFrame) -> TableWrite:
    return files.build_export_write(
        posts.withColumn("post_time", format_time(col("posted_at")))
    )
