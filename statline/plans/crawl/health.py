"""Crawl quality checks: failed fetches, missed posts and roster accuracy."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
    zeroifnull,
)

from statline.functions import html, urls
from statline.functions.text import trim
from statline.functions.times import day_of, start_of_day
from statline.operators.lookups import skew_aware_join
from statline.operators.picking import max_row_per_key
from statline.plans.crawl import season_search, timelines
from statline.plans.crawl.markup import POST_ITEM, is_post, parse_json_page
from statline.plans.crawl.profiles import extract_profile_name, parse_profiles
from statline.plans.crawl.searches import candidate_links
from statline.plans.viewership.videos import VIDEO_ITEM
from statline.season import LISTED_CUTOFF, SEASON_END
from statline.sources.schemas import PAGE_TABLES

# A roster follower count is stale if it is off by more than this fraction of the actual count.
FOLLOWER_TOLERANCE = 0.05


def is_successful_fetch(source: str) -> Column:
    """Return whether a row of the landed table `source` contains the expected content."""
    page = html.clean_html(col("html"))
    body = col("body")
    match source:
        case "account_searches":
            is_valid = size(candidate_links(col("html"))) > 0
        case "profile_pages":
            is_valid = extract_profile_name(page).isNotNull()
        case "timeline_pages":
            is_valid = parse_json_page(body).isNotNull()
        case "season_pages":
            has_cursor = urls.cursor(col("url")).isNotNull()
            has_post = html.contains(html.clean_html(body), POST_ITEM)
            is_valid = when(has_cursor, parse_json_page(body).isNotNull()).otherwise(
                has_post
            )
        case "game_pages":
            is_valid = html.contains(page, VIDEO_ITEM)
        case _:
            raise ValueError(f"{source} is none of {', '.join(PAGE_TABLES)}")
    return coalesce(is_valid, lit(False))


def compute_daily_health(pages_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count fetches, successful fetches, URLs and URLs that never succeeded, per source and day."""
    fetch_dfs = [
        pages.select(
            lit(source).alias("source"),
            "url",
            day_of(col("fetched_at")).alias("day"),
            is_successful_fetch(source).cast("int").alias("good"),
        )
        for source, pages in pages_by_source.items()
    ]
    daily_url_stats = (
        reduce(DataFrame.union, fetch_dfs)
        .groupBy("source", "url", "day")
        .agg(count("*").alias("fetches"), F.sum("good").alias("good"))
        .withColumn(
            "ever_good", F.sum("good").over(Window.partitionBy("source", "url"))
        )
    )
    return daily_url_stats.groupBy("source", "day").agg(
        F.sum("fetches").alias("fetch_cnt"),
        F.sum("good").alias("good_cnt"),
        count("*").alias("url_cnt"),
        count_if(col("ever_good") == 0).alias("unresolved_url_cnt"),
    )


def compute_source_overlap(
    season_pages: DataFrame,
    timeline_pages: DataFrame,
    profile_pages: DataFrame,
    start: date = LISTED_CUTOFF,
    end: date = SEASON_END,
) -> DataFrame:
    """Count each account's posts in [`start`, `end`) found by both crawls or by only one."""
    profile_accounts = profile_pages.select(
        "profile_id", urls.handle(col("url")).alias("account")
    )
    in_date_range = (col("posted_at") >= start_of_day(start)) & (
        col("posted_at") < start_of_day(end)
    )

    def tag_posts(items: DataFrame, from_season: bool) -> DataFrame:
        posts = items.filter(is_post() & in_date_range)
        return posts.select("account", "post_id", lit(from_season).alias("by_season"))

    in_season = col("in_season")
    in_timeline = col("in_timeline")
    return (
        tag_posts(season_search.page_items(season_pages), True)
        .union(
            tag_posts(
                timelines.page_items(timeline_pages).join(
                    profile_accounts, "profile_id"
                ),
                False,
            )
        )
        .groupBy("account", "post_id")
        .agg(
            bool_or("by_season").alias("in_season"),
            bool_or(~col("by_season")).alias("in_timeline"),
        )
        .groupBy("account")
        .agg(
            count_if(in_season & in_timeline).alias("both_cnt"),
            count_if(~in_timeline).alias("season_only_cnt"),
            count_if(~in_season).alias("timeline_only_cnt"),
        )
    )


def audit_roster(teams: DataFrame, profile_pages: DataFrame) -> DataFrame:
    """Compare each roster team with the latest profile page at its link that has an account name.

    `status` is the first match among no_link, no_page, renamed, stale and current.
    """
    valid_profiles = parse_profiles(profile_pages).filter(
        col("account_name").isNotNull()
    )
    latest_profiles = max_row_per_key(
        valid_profiles, ["url"], ["fetched_at", "profile_id"]
    ).select(
        col("url").alias("link"),
        "fetched_at",
        trim(col("account_name")).alias("shown_name"),
        col("followers_cnt").alias("shown_followers"),
    )
    followers = col("shown_followers")
    is_stale = (
        F.abs(zeroifnull("follower_cnt") - followers) > FOLLOWER_TOLERANCE * followers
    )
    status = (
        when(col("link").isNull(), "no_link")
        .when(col("fetched_at").isNull(), "no_page")
        .when(~col("shown_name").eqNullSafe(trim(col("account_name"))), "renamed")
        .when(is_stale, "stale")
        .otherwise("current")
    )
    return skew_aware_join(teams, latest_profiles, ["link"], "left").select(
        "team_name",
        "link",
        "fetched_at",
        "account_name",
        "shown_name",
        "follower_cnt",
        "shown_followers",
        status.alias("status"),
    )
