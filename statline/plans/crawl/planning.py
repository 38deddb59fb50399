"""Crawl planning: start URLs, pages to refresh and coverage gaps."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    floor,
    lit,
    max_by,
    min_by,
    size,
    when,
)

from statline.functions import urls
from statline.functions.times import SECONDS_PER_HOUR, time_bucket
from statline.operators.lookups import with_membership
from statline.operators.ordered import with_preceding_aggregates
from statline.operators.series import longest_gap
from statline.plans.posts.records import get_current_posts, get_dated_posts
from statline.season import PAGE_SIZE, SEASON_END, SEASON_START


def account_list_to_roster(account_list: DataFrame) -> DataFrame:
    """Map handles and team names to the roster columns that `build_start_requests` requires."""
    link = urls.format_url(urls.ACCOUNT_URL, concat(lit("/"), "account"))
    return account_list.select(
        "team_name", col("account").alias("team_id"), link.alias("link")
    )


def build_start_requests(
    teams: DataFrame,
    account_searches: DataFrame,
    profile_pages: DataFrame,
    season_pages: DataFrame,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Build the crawl start URLs for the roster, flagging those already fetched as `landed`."""
    sources_by_kind = {
        "account_search": (urls.account_search_url(col("team_name")), account_searches),
        "profile": (col("link"), profile_pages),
        "season_search": (
            urls.season_search_url(col("team_id"), start, end),
            season_pages,
        ),
    }
    requests = (
        teams.select(*[url.alias(kind) for kind, (url, _) in sources_by_kind.items()])
        .unpivot([], list(sources_by_kind), "kind", "url")
        .filter(col("url").isNotNull())
        .groupBy("kind", "url")
        .agg(count("*").alias("team_cnt"))
    )
    searches, profiles, seasons = [
        pages.select(lit(kind).alias("kind"), "url")
        for kind, (_, pages) in sources_by_kind.items()
    ]
    fetched_urls = searches.union(profiles).union(seasons)
    return with_membership(requests, fetched_urls, ["kind", "url"], "landed")


def plan_refresh_pages(posts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each account's known posts, newest first, and compute each page's cursor."""
    numbered = with_preceding_aggregates(
        get_dated_posts(posts).select("account", "post_id", "posted_at"),
        ["account"],
        order=["posted_at", "post_id"],
        block=time_bucket(col("posted_at"), SECONDS_PER_HOUR),
        totals={"newer_posts": lit(1)},
        latest={"newer_post_id": col("post_id")},
        descending=True,
    )
    page_no = (floor(col("newer_posts") / page_size) + 1).cast("int")
    return numbered.groupBy("account", page_no.alias("page_no")).agg(
        count("*").cast("int").alias("post_cnt"),
        F.max("posted_at").alias("newest_at"),
        F.min("posted_at").alias("oldest_at"),
        max_by("post_id", "newer_posts").alias("last_post_id"),
        min_by("newer_post_id", "newer_posts").alias("max_position"),
    )


def compute_window_coverage(
    posts: DataFrame, start: date = SEASON_START, end: date = SEASON_END
) -> DataFrame:
    """Count each account's posts in and outside a date window and find its longest gap in days."""
    day = col("day")
    window_days = (end - start).days
    in_window = (day >= lit(start)) & (day < lit(end))

    def count_posts_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    coverage = (
        get_current_posts(posts)
        .groupBy("account", "day")
        .count()
        .groupBy("account")
        .agg(
            count_posts_where(in_window).alias("inside_cnt"),
            count_posts_where(~in_window).alias("outside_cnt"),
            count_posts_where(day.isNull()).alias("undated_cnt"),
            collect_list(when(in_window, datediff(day, lit(start)))).alias("active"),
        )
        .withColumn("gap", longest_gap(col("active"), window_days))
    )
    gap_start = when(col("gap.length") > 0, date_add(lit(start), col("gap.start")))
    return coverage.select(
        "account",
        "inside_cnt",
        "outside_cnt",
        "undated_cnt",
        size("active").alias("active_days"),
        col("gap.length").alias("gap_days"),
        gap_start.alias("gap_start"),
    )
