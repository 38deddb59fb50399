"""Transformations and micro-batch handlers for streams of scraped posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    struct,
    zeroifnull,
)

from statline.functions.times import (
    SECONDS_PER_DAY,
    hour_start,
    add_seconds,
    seconds_between,
    time_bucket,
)
from statline.operators.picking import max_row_per_key, min_row_per_key
from statline.operators.reuse import cached
from statline.plans.posts.records import (
    COUNT_COLUMNS,
    POST_KEY,
    SCRAPE_KEY,
    get_dated_scrapes,
    parse_posts,
)
from statline.plans.roster import with_team
from statline.sources.keyed import KeyedSlice, merge
from statline.sources.store import Store
from statline.streaming.runner import CommitFn, deduplicate_stream

# A scrape is late if its delay after the post time exceeds this threshold.
MAX_LATENESS_SECONDS = 15 * SECONDS_PER_DAY
# A post is viral once it has at least one like per this many followers.
FOLLOWERS_PER_VIRAL_LIKE = 100
# Minimum number of posts in a burst, and maximum gap between consecutive posts.
MIN_BURST_POSTS = 3
BURST_GAP_SECONDS = 1_800

TOTALS_SCHEMA = """
    account string, post_cnt bigint, like_sum bigint, comment_sum bigint, retweet_sum bigint,
    last_scraped_at timestamp
"""

_SUM_COLUMNS = {
    "likes": "like_sum",
    "comments": "comment_sum",
    "retweets": "retweet_sum",
}
_SLOT_KEY = ["account", "slot"]


def deduplicate_scrapes(posts: DataFrame) -> DataFrame:
    """Deduplicate a stream of scrapes, adding posted_at and a flag for unparseable values."""
    is_bad = greatest(*[col(name).isNull() for name in [*COUNT_COLUMNS, "posted_at"]])
    scrapes = parse_posts(posts).select(
        *SCRAPE_KEY, "posted_at", is_bad.alias("is_bad")
    )
    return deduplicate_stream(scrapes)


def scrape_hours(scrapes: DataFrame) -> DataFrame:
    """Compute hourly total, bad and late counts and max delay from `deduplicate_scrapes` output."""
    posted_at = col("posted_at")
    scraped_at = col("scraped_at")
    return scrapes.groupBy(hour_start(scraped_at).alias("hour_start")).agg(
        count("*").alias("scrape_cnt"),
        count_if("is_bad").alias("bad_cnt"),
        count_if(add_seconds(posted_at, MAX_LATENESS_SECONDS) < scraped_at).alias(
            "late_cnt"
        ),
        F.max(seconds_between(posted_at, scraped_at)).alias("max_delay_seconds"),
    )


def apply_to_hours(store: Store, scrapes: DataFrame, commit: CommitFn) -> None:
    """Merge a micro-batch from `deduplicate_scrapes` into the `scrape_hours` table."""

    def combine_hourly_stats(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ["scrape_cnt", "bad_cnt", "late_cnt"]
        ]
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        return df.groupBy("hour_start").agg(*sums, max_delay)

    with cached(scrape_hours(scrapes)) as hourly_stats:
        commit(
            scrape_hours=merge(
                store,
                "scrape_hours",
                hourly_stats,
                ["hour_start"],
                combine_hourly_stats,
            )
        )


def parse_scrape_likes(posts: DataFrame) -> DataFrame:
    """Parse the like count of each scrape, using null for unparseable values."""
    return parse_posts(posts).select(*SCRAPE_KEY, "likes")


def detect_viral_posts(likes: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each post's earliest scrape from `parse_scrape_likes` to meet the viral threshold."""
    followers = col("follower_cnt")
    is_viral = (followers > 0) & (col("likes") * FOLLOWERS_PER_VIRAL_LIKE >= followers)
    viral = with_team(likes, teams).filter(is_viral)
    return _get_earliest_alerts(
        viral.select(*POST_KEY, "team_name", "follower_cnt", "scraped_at", "likes")
    )


def apply_to_alerts(
    store: Store, teams: DataFrame, likes: DataFrame, commit: CommitFn
) -> None:
    """Merge a micro-batch's alerts into `alerts`.

    The roster is joined per batch and state is kept in the table, because Spark splits a hot
    account's skewed join partition only in stateless queries.
    """
    with cached(detect_viral_posts(likes, teams)) as alerts:
        commit(alerts=merge(store, "alerts", alerts, POST_KEY, _get_earliest_alerts))


def _get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    return min_row_per_key(alerts, POST_KEY, ["scraped_at"])


def parse_scrape_counts(posts: DataFrame) -> DataFrame:
    """Parse the engagement counts of each scrape, using 0 for unparseable values."""
    return (
        parse_posts(posts)
        .select(*SCRAPE_KEY, *COUNT_COLUMNS)
        .fillna(0, list(COUNT_COLUMNS))
    )


def compute_total_deltas(updates: DataFrame) -> DataFrame:
    """Compute deltas to each account's totals from the output of `filter_newer_scrapes`."""
    return updates.groupBy("account").agg(
        count_if(col("known").isNull()).alias("post_cnt"),
        *[
            F.sum(col(count_col) - zeroifnull(f"known.{count_col}")).alias(sum_col)
            for count_col, sum_col in _SUM_COLUMNS.items()
        ],
        F.max("scraped_at").alias("last_scraped_at"),
    )


def filter_newer_scrapes(counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Keep scrapes of new posts and scrapes newer than the stored one.

    Expects one scrape per post. The stored scrape, if any, is attached as the `known` struct.
    """
    existing = stored_counts.select(
        *POST_KEY, struct("scraped_at", *COUNT_COLUMNS).alias("known")
    )
    is_newer = col("known").isNull() | (col("scraped_at") > col("known.scraped_at"))
    return counts.join(existing, POST_KEY, "left").filter(is_newer)


def apply_to_totals(store: Store, counts: DataFrame, commit: CommitFn) -> None:
    """Upsert newer scrapes into `post_counts` and apply their deltas to `account_totals`."""

    def combine_totals(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ["post_cnt", *_SUM_COLUMNS.values()]
        ]
        return df.groupBy("account").agg(
            *sums, F.max("last_scraped_at").alias("last_scraped_at")
        )

    with cached(max_row_per_key(counts, POST_KEY, ["scraped_at"])) as latest:
        existing = KeyedSlice(
            store, "post_counts", latest.select(*POST_KEY), like=latest
        )
        with cached(filter_newer_scrapes(latest, existing.rows)) as updates:
            totals = merge(
                store,
                "account_totals",
                compute_total_deltas(updates),
                ["account"],
                combine_totals,
            )
            merged = existing.overlaid(updates.drop("known"), POST_KEY)
            commit(post_counts=existing.replaced_by(merged), account_totals=totals)


def deduplicate_post_events(posts: DataFrame) -> DataFrame:
    """Deduplicate a stream by post key and posted_at, dropping rows without a valid timestamp."""
    return deduplicate_stream(get_dated_scrapes(posts).select(*POST_KEY, "posted_at"))


def aggregate_posting_slots(events: DataFrame) -> DataFrame:
    """Compute the first and last post time and the post count per account and time slot.

    `events` comes from `deduplicate_post_events`. The slot width equals the burst gap, so a slot
    never spans two bursts, and the number of slots per account is bounded regardless of volume.
    """
    posted_at = col("posted_at")
    return _merge_spans_by_slot(
        events.select(
            "account",
            time_bucket(posted_at, BURST_GAP_SECONDS).alias("slot"),
            posted_at.alias("started_at"),
            posted_at.alias("ended_at"),
            lit(1).alias("post_cnt"),
        )
    )


def _merge_spans_by_slot(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_SLOT_KEY).agg(*_span_aggregates())


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("post_cnt").alias("post_cnt"),
    ]


def bursts(slots: DataFrame) -> DataFrame:
    """Sessionize the output of `aggregate_posting_slots` into bursts."""
    account_window = Window.partitionBy("account").orderBy("slot")
    session_cutoff = add_seconds(
        lag("ended_at").over(account_window), BURST_GAP_SECONDS
    )
    return (
        slots.withColumn("after_gap", col("started_at") > session_cutoff)
        .withColumn("burst", count_if("after_gap").over(account_window))
        .groupBy("account", "burst")
        .agg(*_span_aggregates())
        .filter(col("post_cnt") >= MIN_BURST_POSTS)
        .drop("burst")
    )


def apply_to_bursts(store: Store, events: DataFrame, commit: CommitFn) -> None:
    """Add deduplicated events to `slots` and rebuild their accounts' `bursts`, which may merge."""
    with cached(aggregate_posting_slots(events)) as batch_slots:
        accounts = batch_slots.select("account").distinct()
        existing = KeyedSlice(store, "slots", accounts, like=batch_slots)
        with cached(
            _merge_spans_by_slot(existing.rows.unionByName(batch_slots))
        ) as slots:
            updated_bursts = bursts(slots)
            commit(
                slots=existing.replaced_by(slots),
                bursts=KeyedSlice(
                    store, "bursts", accounts, like=updated_bursts
                ).replaced_by(updated_bursts),
            )
