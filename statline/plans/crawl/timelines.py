"""Timeline crawls: JSON pages that paginate backwards in time from a profile's first post."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from statline.functions import urls
from statline.functions.times import day_of, start_of_day
from statline.operators.lookups import skew_aware_join
from statline.operators.picking import max_row_per_key
from statline.operators.reuse import with_columns_evaluated_once
from statline.plans.crawl.markup import (
    POST_COLUMNS,
    UNREADABLE_PAGE,
    is_post,
    parse_json_page,
    new_items,
    extract_post_items,
)

PAGE_KEY = ["profile_id", "page_no"]
OPEN = "open"


def page_items(timeline_pages: DataFrame) -> DataFrame:
    """Extract post items from all pages, setting `problem` where a page or item yields no post."""
    page = col("page")
    pages = with_columns_evaluated_once(
        timeline_pages, page=parse_json_page(col("body"))
    )
    return extract_post_items(
        pages.withColumn("has_more_items", page["has_more_items"]),
        new_items(page),
        when(page.isNull(), UNREADABLE_PAGE),
        kept=["fetch_id", *PAGE_KEY, "fetched_at", "has_more_items"],
    )


def with_link(items: DataFrame, parents: DataFrame) -> DataFrame:
    """Left join valid post items to their parent profile and build each link from its URL."""
    valid_items = skew_aware_join(
        items.filter(is_post()), parents, ["profile_id"], "left"
    )
    return valid_items.withColumn("link", _build_post_link())


def posts(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return valid post items with an account name and link from their parent profile, if known."""
    linked = with_link(items, profiles.select("profile_id", "url", "account_name"))
    return linked.select(
        "fetch_id", "item_no", *PAGE_KEY, "account_name", *POST_COLUMNS
    )


def orphan_pages(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the page fetches that have no matching profile."""
    orphans = skew_aware_join(
        items, profiles.select("profile_id"), ["profile_id"], "left_anti"
    )
    return orphans.select("fetch_id", *PAGE_KEY).distinct()


def summarize_pages(items: DataFrame) -> DataFrame:
    """Return each page's latest readable fetch, with `has_more_items` and `last_post`, if any."""
    readable = items.filter(
        ~col("problem").eqNullSafe(UNREADABLE_PAGE) & (col("page_no") >= 1)
    )
    last_post = when(is_post(), struct("item_no", "post_id", "posted_at"))
    candidates = readable.select(
        *PAGE_KEY,
        "fetched_at",
        "fetch_id",
        "has_more_items",
        last_post.alias("last_post"),
    )
    return max_row_per_key(
        candidates, PAGE_KEY, ["fetched_at", "fetch_id", "last_post"]
    )


def compute_crawl_states(
    starts: DataFrame, pages: DataFrame, cutoff: date
) -> DataFrame:
    """Determine where and why each crawl's pagination stops, starting from page 1.

    `starts` holds profiles with their first post, and `pages` is the output of `summarize_pages`.
    A crawl is open (a page is missing), exhausted, empty, or has reached the cutoff. The page that
    crosses the cutoff is included.

    Stop conditions are evaluated independently for each page and for any gap directly after it.
    A min aggregation then finds the first stop, which avoids sorting each crawl's pages.
    """
    current = col("own")
    previous = col("previous")
    summary = struct("has_more_items", "last_post")
    page_positions = (
        pages.withColumn("offset", explode(lit([0, 1]).cast("array<bigint>")))
        .groupBy("profile_id", (col("page_no") + col("offset")).alias("place"))
        .agg(
            F.max(when(col("offset") == 0, summary)).alias("own"),
            F.max(when(col("offset") == 1, summary)).alias("previous"),
        )
    )
    state = (
        when(current.isNull(), OPEN)
        .when(~current["has_more_items"], "exhausted")
        .when(current["last_post"].isNull(), "empty")
        .when(current["last_post"]["posted_at"] <= start_of_day(cutoff), "cutoff")
    )
    stop = struct(
        "place",
        state.alias("state"),
        (col("place") - current.isNull().cast("int")).cast("int").alias("page_cnt"),
        coalesce(current["last_post"], previous["last_post"]).alias("last_post"),
    )
    first_stops = (
        page_positions.groupBy("profile_id")
        .agg(
            F.min("place").alias("first"),
            F.min(when(state.isNotNull(), stop)).alias("stop"),
        )
        .filter(col("first") == 1)
    )
    crawls = (
        starts.filter(is_post())
        .join(first_stops, "profile_id", "left")
        .select(
            "profile_id",
            "url",
            coalesce("stop.state", lit(OPEN)).alias("state"),
            coalesce("stop.page_cnt", lit(0)).alias("page_cnt"),
            coalesce("stop.last_post.post_id", "post_id").alias("last_post_id"),
            coalesce("stop.last_post.posted_at", "posted_at").alias("last_posted_at"),
        )
    )
    next_url = urls.timeline_page_url(col("url"), col("last_post_id"))
    return crawls.withColumn("next_url", when(col("state") == OPEN, next_url)).drop(
        "url"
    )


def get_crawled_posts(
    starts: DataFrame, items: DataFrame, pages: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Return each crawl's posts: the profile's first post as page 0, plus pages 1 to `page_cnt`."""
    parents = starts.select("profile_id", "url", "account_name")
    page_limits = crawls.select("profile_id", "page_cnt").join(parents, "profile_id")
    crawled_pages = (
        skew_aware_join(pages, page_limits, ["profile_id"])
        .filter(col("page_no") <= col("page_cnt"))
        .select("fetch_id", "url", "account_name")
    )
    crawled_items = items.join(crawled_pages, "fetch_id")
    all_items = crawled_items.unionByName(
        starts.withColumn("page_no", lit(0)), allowMissingColumns=True
    )
    return (
        all_items.filter(is_post())
        .withColumn("link", _build_post_link())
        .select(
            *PAGE_KEY,
            "item_no",
            "account_name",
            *POST_COLUMNS,
            urls.handle(col("url")).alias("account"),
            day_of(col("fetched_at")).alias("run_day"),
        )
    )


def _build_post_link() -> Column:
    return urls.format_url(urls.PROFILE_POST_URL, col("url"), col("post_id"))
