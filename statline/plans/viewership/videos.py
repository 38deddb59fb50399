"""Extract video items and replay view counts from game pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    lit,
    posexplode,
    replace,
    size,
    struct,
    transform,
)

from statline.functions import html, urls
from statline.functions.html import ElementSelector
from statline.functions.numbers import abbreviated_count
from statline.functions.times import SECONDS_PER_DAY, seconds_between
from statline.operators.picking import max_row_per_key
from statline.operators.reuse import with_columns_evaluated_once

# HTML selectors for video items, and the site's labels for "replay" and "plays:".
VIDEO_ITEM = ElementSelector("div", contains="video-item")
TAG = ElementSelector("div", equals="tag")
VIEWS = ElementSelector("span", equals="views")
REPLAY_TAG = "回放"
VIEWS_PREFIX = "播放："

VIEWER_METRICS = ["viewer_max", "viewer_min", "viewer_avg"]


def view_count(label: Column) -> Column:
    """Parse a label such as `播放：29.01万` into a view count."""
    return abbreviated_count(replace(label, lit(VIEWS_PREFIX)))


def extract_video_items(game_pages: DataFrame) -> DataFrame:
    """Return one row per video item in each fetched page."""
    item = col("item")
    return (
        game_pages.withColumn("mid", _extract_mid())
        .select(
            "fetch_id", "mid", posexplode(_extract_items()).alias("position", "item")
        )
        .select(
            "fetch_id",
            (col("position") + 1).alias("item_no"),
            "mid",
            html.first_text(item, TAG).alias("tag"),
            html.first_text(item, VIEWS).alias("views_label"),
        )
        .withColumn("views", view_count(col("views_label")))
    )


def compute_page_replay_stats(game_pages: DataFrame) -> DataFrame:
    """Compute replay stats for each fetch that has a mid and a replay, without a shuffle."""
    replays = F.filter(
        _extract_items(), lambda item: html.first_text(item, TAG) == REPLAY_TAG
    )
    labels = transform(replays, lambda item: html.first_text(item, VIEWS))
    view_counts = array_compact(transform(labels, view_count))
    pages = with_columns_evaluated_once(
        game_pages, mid=_extract_mid(), views=view_counts
    )
    total = aggregate("views", lit(0.0), lambda acc, views: acc + views)
    return pages.filter(col("mid").isNotNull() & (size("views") > 0)).select(
        "mid",
        "fetch_id",
        "fetched_at",
        size("views").alias("replay_cnt"),
        array_max("views").alias("viewer_max"),
        array_min("views").alias("viewer_min"),
        (total / size("views")).alias("viewer_avg"),
    )


def deduplicate_replay_stats(replay_stats: DataFrame) -> DataFrame:
    """Keep the latest `compute_page_replay_stats` row for each mid."""
    return max_row_per_key(replay_stats, ["mid"], ["fetched_at", "fetch_id"])


def get_latest_replay_stats(game_pages: DataFrame) -> DataFrame:
    """Return stats from each mid's latest fetch with a replay, ignoring later error pages."""
    return deduplicate_replay_stats(compute_page_replay_stats(game_pages))


def compute_view_growth(game_pages: DataFrame) -> DataFrame:
    """Compute each mid's growth in top replay views from its first to last fetch with a replay."""
    fetch = struct("fetched_at", "fetch_id", "viewer_max")
    fetch_ranges = (
        compute_page_replay_stats(game_pages)
        .groupBy("mid")
        .agg(
            count("*").alias("fetch_cnt"),
            F.min(fetch).alias("old"),
            F.max(fetch).alias("new"),
        )
    )
    days = (
        seconds_between(col("old.fetched_at"), col("new.fetched_at")) / SECONDS_PER_DAY
    )
    return fetch_ranges.filter(days > 0).select(
        "mid",
        "fetch_cnt",
        col("old.fetched_at").alias("first_fetched_at"),
        col("new.fetched_at").alias("last_fetched_at"),
        col("old.viewer_max").alias("first_views"),
        col("new.viewer_max").alias("last_views"),
        ((col("new.viewer_max") - col("old.viewer_max")) / days).alias("views_per_day"),
    )


def _extract_mid() -> Column:
    return urls.extract_query_param(col("url"), "mid")


def _extract_items() -> Column:
    return html.items(html.clean_html(col("html")), VIDEO_ITEM)
