"""A stored daily rollup, refreshed incrementally for the days affected by new scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, when

from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize
from statline.plans.posts.records import POST_KEY, get_current_posts
from statline.sources.keyed import KeyedSlice, read_keyed, upsert
from statline.sources.store import Store, TableWrite, replace

DAY_KEY = ["account", "day"]

_MEASURES = ["post_cnt", "like_sum", "liked_max"]


def aggregate_daily_likes(posts: DataFrame) -> DataFrame:
    """Count current posts and their likes per account and day."""
    return (
        posts.filter(col("day").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("post_cnt"),
            F.sum("likes").alias("like_sum"),
            F.max("likes").alias("liked_max"),
        )
    )


def initialize_rollup(store: Store, posts: DataFrame) -> None:
    """Write the initial `daily_rollup` and record each post's contribution in `rolled_posts`."""
    contributions_write = upsert(
        store, "rolled_posts", _get_post_contributions(posts), POST_KEY
    )
    daily_totals = aggregate_daily_likes(
        store.stage("rolled_posts", contributions_write)
    )
    store.commit(daily_rollup=upsert(store, "daily_rollup", daily_totals, DAY_KEY))


def refresh_rollup(store: Store, posts: DataFrame, **extra_writes: TableWrite) -> None:
    """Recompute the days in which newer scrapes add, update or remove a post.

    Rows that are not newer than the stored version are ignored. The same commit records each
    affected day's change type in `changed_days`.
    """
    incoming = materialize(_get_post_contributions(posts))
    stored_posts = KeyedSlice(
        store, "rolled_posts", incoming.select("account").distinct(), like=incoming
    )
    previous = stored_posts.rows.select(
        *POST_KEY, col("scraped_at").alias("known_at"), col("day").alias("known_day")
    )
    is_newer = col("known_at").isNull() | (col("scraped_at") > col("known_at"))
    changed = materialize(incoming.join(previous, POST_KEY, "left").filter(is_newer))
    current = materialize(
        stored_posts.overlaid(changed.select(*incoming.columns), POST_KEY)
    )

    new_or_old_day = explode(array("day", "known_day")).alias("day")
    affected_days = changed.select("account", new_or_old_day).distinct()
    daily_totals = materialize(
        aggregate_daily_likes(
            skew_aware_join(current, affected_days, DAY_KEY, "left_semi")
        )
    )
    stored_days = KeyedSlice(store, "daily_rollup", affected_days, like=daily_totals)
    store.commit(
        rolled_posts=stored_posts.replaced_by(current),
        daily_rollup=stored_days.replaced_by(daily_totals),
        changed_days=replace(
            diff_rollups(stored_days.rows, daily_totals).select(*DAY_KEY, "change")
        ),
        **extra_writes,
    )


def with_last_changes(store: Store) -> DataFrame:
    """Return the stored rollup with the last refresh's `change`, including the days it removed."""
    daily_totals = read_keyed(store, "daily_rollup").join(
        store.read("changed_days"), DAY_KEY, "full"
    )
    return daily_totals.fillna({"change": "same"})


def diff_rollups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new rollup with each day marked added, removed, same or changed."""
    joined = old.select(*DAY_KEY, struct(*_MEASURES).alias("old")).join(
        new.select(*DAY_KEY, struct(*_MEASURES).alias("new")), DAY_KEY, "full"
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") == col("new"), "same")
        .otherwise("changed")
    )
    return joined.select(*DAY_KEY, "new.*", change_type.alias("change"))


def _get_post_contributions(posts: DataFrame) -> DataFrame:
    return get_current_posts(posts).select(*POST_KEY, "scraped_at", "day", "likes")
