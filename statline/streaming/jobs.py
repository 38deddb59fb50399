"""Entry points for the streaming jobs.

Each job processes the files that have arrived since its last run with the same output directory
and returns the updated table. Pass a `Pace` with `every` set to keep it running.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statline.plans.crawl import season_search
from statline.plans.engagement.daily import account_days
from statline.plans.posts.records import get_undated_scrapes
from statline.plans.posts.rollup import DAY_KEY
from statline.plans.viewership import feeds, videos
from statline.sources.keyed import read_keyed
from statline.sources.store import Store
from statline.sources.tables import read_table, scan_table, stream_table
from statline.streaming import pages, posts
from statline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to,
    await_streams,
    make_upsert_handler,
    run_stream,
    start_stream,
)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Extract posts from incoming season and timeline pages and append them to `posts`.

    `source` identifies the crawl. Records that yield no post are written to `quarantine`.
    """
    store = Store(spark, out_dir)
    items = pages.union_crawl_items(
        stream_table(spark, data_dir, "season_pages", pace.files_per_batch),
        stream_table(spark, data_dir, "timeline_pages", pace.files_per_batch),
    )
    profiles = scan_table(spark, data_dir, "profile_pages")
    run_stream(items, store, partial(pages.apply_to_posts, profiles), pace)
    return store.read("posts", like=pages.extract_posts(items, profiles))


def stream_daily_engagement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily means and maxima per account in `account_days`, including all late data.

    A second stream appends rows without a valid timestamp to a separate store under `quarantine`.
    """
    store = Store(spark, out_dir)
    scrapes = stream_table(spark, data_dir, "posts", pace.files_per_batch)
    daily_stats = account_days(scrapes)
    quarantine = Store(spark, f"{store.path}/quarantine")
    await_streams(
        start_stream(
            daily_stats,
            store,
            make_upsert_handler(store, "account_days", DAY_KEY),
            pace,
        ),
        start_stream(
            get_undated_scrapes(scrapes), quarantine, append_to("undated_posts"), pace
        ),
    )
    return read_keyed(store, "account_days", like=daily_stats)


def stream_account_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `account_totals` using the counts from the latest scrape of each post."""
    store = Store(spark, out_dir)
    counts = posts.parse_scrape_counts(
        stream_table(spark, data_dir, "posts", pace.files_per_batch)
    )
    run_stream(counts, store, partial(posts.apply_to_totals, store), pace)
    return read_keyed(store, "account_totals", like=posts.TOTALS_SCHEMA)


def stream_scrape_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly metrics on unparseable values and scrape delays in `scrape_hours`.

    Rows are deduplicated across micro-batches. A scrape is late if its delay exceeds 15 days.
    """
    store = Store(spark, out_dir)
    scrapes = posts.deduplicate_scrapes(
        stream_table(spark, data_dir, "posts", pace.files_per_batch)
    )
    run_stream(scrapes, store, partial(posts.apply_to_hours, store), pace)
    return read_keyed(store, "scrape_hours", like=posts.scrape_hours(scrapes))


def stream_viral_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `alerts`, with one row per post whose likes reach 1% of its team's followers.

    Each alert records the earliest scrape that reached the threshold and is never retracted.
    """
    store = Store(spark, out_dir)
    teams = read_table(spark, data_dir, "teams")
    likes = posts.parse_scrape_likes(
        stream_table(spark, data_dir, "posts", pace.files_per_batch)
    )
    run_stream(likes, store, partial(posts.apply_to_alerts, store, teams), pace)
    return read_keyed(store, "alerts", like=posts.detect_viral_posts(likes, teams))


def stream_posting_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize posts at most 30 minutes apart into `bursts`; late posts may merge two bursts.

    A burst has at least three posts and indicates live coverage.
    """
    store = Store(spark, out_dir)
    events = posts.deduplicate_post_events(
        stream_table(spark, data_dir, "posts", pace.files_per_batch)
    )
    run_stream(events, store, partial(posts.apply_to_bursts, store), pace)
    return read_keyed(
        store, "bursts", like=posts.bursts(posts.aggregate_posting_slots(events))
    )


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each account's season crawl in `progress` and pending fetches in `open_cursors`.

    A crawl is open while the page for any discovered cursor has not arrived. After that it is
    finished if a last page has been seen, and stalled otherwise.
    """
    store = Store(spark, out_dir)
    season_pages = stream_table(spark, data_dir, "season_pages", pace.files_per_batch)
    cursors = season_search.compute_cursor_states(season_pages)
    run_stream(cursors, store, partial(pages.apply_to_progress, store), pace)
    return read_keyed(store, "progress", like=season_search.progress(cursors))


def stream_game_viewership(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each game's replay stats into `viewership` as its pages arrive.

    Only regular-season games are returned. Others are stored too, as a later feed may list them.
    """
    replays = videos.compute_page_replay_stats(
        stream_table(spark, data_dir, "game_pages", pace.files_per_batch)
    )
    latest = videos.deduplicate_replay_stats(replays)
    store = Store(spark, out_dir)
    run_stream(latest, store, make_upsert_handler(store, "viewership", ["mid"]), pace)
    regular_season_games = feeds.get_regular_season_entries(
        feeds.parse_feeds(read_table(spark, data_dir, "schedule_feeds"))
    )
    viewership = read_keyed(store, "viewership", like=latest)
    return viewership.join(
        regular_season_games.select("mid").distinct(), "mid", "left_semi"
    )
