"""Process searches for an account's season posts: one HTML page, then cursor-paginated JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from statline.functions import html, urls
from statline.functions.html import ElementSelector
from statline.functions.times import day_of, format_time
from statline.operators.graphs import compute_hop_counts
from statline.operators.reuse import materialize, with_columns_evaluated_once
from statline.plans.crawl.markup import (
    POST_COLUMNS,
    POST_ITEM,
    UNREADABLE_PAGE,
    is_post,
    parse_json_page,
    new_items,
    extract_post_items,
)
from statline.sources.schemas import get_column_names

# The element on the first page that holds the initial cursor.
STREAM = ElementSelector("div", equals="stream-container")

CURSOR_KEY = ["account", "page_cursor"]


def parse_season_pages(season_pages: DataFrame) -> DataFrame:
    """Add `account`, `page_cursor` and the body as `first_page` (HTML) or `page` (valid JSON)."""
    url, body = col("url"), col("body")
    is_first_page = col("page_cursor").isNull()
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            season_pages, account=urls.season_account(url), page_cursor=urls.cursor(url)
        ),
        first_page=when(is_first_page, html.clean_html(body)),
        page=when(~is_first_page, parse_json_page(body)),
    )


def extract_item_markup() -> Column:
    """Extract the HTML of the post items in a `parse_season_pages` row."""
    return coalesce(new_items(col("page")), html.items(col("first_page"), POST_ITEM))


def page_items(season_pages: DataFrame) -> DataFrame:
    """Extract post items from all pages, with an error reason for each invalid page or item."""
    first_page = col("first_page")
    page = col("page")
    is_parseable = (
        page.isNotNull()
        | html.contains(first_page, STREAM)
        | html.contains(first_page, POST_ITEM)
    )
    page_error = when(col("account").isNull(), "no_account").when(
        ~coalesce(is_parseable, lit(False)), UNREADABLE_PAGE
    )
    passthrough_columns = ["fetch_id", "account", "fetched_at"]
    return extract_post_items(
        parse_season_pages(season_pages),
        extract_item_markup(),
        page_error,
        passthrough_columns,
    )


def posts(items: DataFrame) -> DataFrame:
    """Convert the complete items from `page_items` to post records."""
    run_day = day_of(col("fetched_at")).alias("run_day")
    return _get_posts_with_links(items).select(
        "fetch_id", "item_no", "account", run_day, *POST_COLUMNS
    )


def extract_season_posts(season_pages: DataFrame) -> DataFrame:
    """Extract all posts in the `posts` table schema, using the fetch time as `scraped_at`."""
    scraped_posts = _get_posts_with_links(page_items(season_pages)).withColumns(
        {"post_time": format_time(col("posted_at")), "scraped_at": col("fetched_at")}
    )
    return scraped_posts.select(*get_column_names("posts"))


def _get_posts_with_links(items: DataFrame) -> DataFrame:
    link = urls.format_url(urls.SEASON_POST_URL, col("account"), col("post_id"))
    return items.filter(is_post()).withColumn("link", link)


def fetches(season_pages: DataFrame) -> DataFrame:
    """Return pagination metadata for each fetch that has an account.

    `landed` marks a valid JSON page, `is_last` marks a page that reports no more items, and
    `announced` is the cursor of the next page.
    """
    page = col("page")
    next_cursor = coalesce(
        when(page["has_more_items"], nullif(page["min_position"], lit(""))),
        html.attribute(col("first_page"), STREAM, "data-max-position"),
    )
    return (
        parse_season_pages(season_pages)
        .filter(col("account").isNotNull())
        .select(
            *CURSOR_KEY,
            page.isNotNull().alias("landed"),
            page["has_more_items"].eqNullSafe(False).alias("is_last"),
            next_cursor.alias("announced"),
        )
    )


def compute_cursor_states(season_pages: DataFrame) -> DataFrame:
    """Compute the state of each account's cursors from a batch or streaming DataFrame of pages.

    First pages use the null cursor. A discovered cursor `is_open` until successfully fetched.
    """
    is_fetch = col("role") == 0
    cursor_refs = fetches(season_pages).select(
        "account",
        "landed",
        "is_last",
        posexplode(array("page_cursor", "announced")).alias("role", "page_cursor"),
    )
    has_successful_fetch = bool_or(is_fetch & col("landed"))
    return (
        cursor_refs.filter(is_fetch | col("page_cursor").isNotNull())
        .groupBy(*CURSOR_KEY)
        .agg(
            count_if(is_fetch).alias("fetch_cnt"),
            has_successful_fetch.alias("landed"),
            bool_or(is_fetch & col("is_last")).alias("is_last"),
            (bool_or(~is_fetch) & ~has_successful_fetch).alias("is_open"),
        )
    )


def build_frontier(cursors: DataFrame) -> DataFrame:
    """Return the open cursors from `compute_cursor_states`, each with the URL to fetch."""
    return cursors.filter("is_open").select(
        *CURSOR_KEY,
        col("fetch_cnt").alias("failed_fetches"),
        urls.season_page_url(col("account"), col("page_cursor")).alias("next_url"),
    )


def progress(cursors: DataFrame) -> DataFrame:
    """Aggregate cursor states per account and classify its crawl as open, finished or stalled."""
    state = (
        when(bool_or("is_open"), "open")
        .when(bool_or("is_last"), "finished")
        .otherwise("stalled")
    )
    return cursors.groupBy("account").agg(
        F.sum("fetch_cnt").alias("fetch_cnt"),
        count_if("landed").alias("landed_cursors"),
        count_if("is_open").alias("open_cursors"),
        state.alias("state"),
    )


def assign_page_numbers(season_pages: DataFrame) -> DataFrame:
    """Number successfully fetched cursors by shortest path from a first page, if reachable."""
    is_first_page = col("page_cursor").isNull()
    links = materialize(
        fetches(season_pages)
        .filter(col("landed") | is_first_page)
        .groupBy(*CURSOR_KEY, "announced")
        .agg(count("*").alias("fetch_cnt"))
    )
    current_node = struct(*CURSOR_KEY)
    next_node = struct("account", col("announced").alias("page_cursor"))
    next_links = links.filter(col("announced").isNotNull())
    hop_counts = compute_hop_counts(
        edges=next_links.filter(~is_first_page).select(
            current_node.alias("src"), next_node.alias("dst")
        ),
        starts=next_links.filter(is_first_page).select(next_node.alias("node")),
    )
    fetched_cursors = (
        links.filter(~is_first_page)
        .groupBy(*CURSOR_KEY)
        .agg(F.sum("fetch_cnt").alias("fetch_cnt"))
    )
    return fetched_cursors.join(
        hop_counts.select("node.*", "hops"), CURSOR_KEY, "left"
    ).select(*CURSOR_KEY, (col("hops") + 1).alias("page_no"), "fetch_cnt")
