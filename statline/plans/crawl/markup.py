"""Parse the post markup shared by first pages, JSON pages and profile pages."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    timestamp_seconds,
    when,
)

from statline.functions import html
from statline.functions.documents import parse_json
from statline.functions.html import ElementSelector
from statline.functions.numbers import whole_number
from statline.functions.text import one_line
from statline.operators.reuse import with_columns_evaluated_once

# HTML selectors for the parts of a post.
POST_ITEM = ElementSelector("li", "data-item-type", equals="tweet")
TIMESTAMP = ElementSelector("span", contains="_timestamp")
AUTHOR = ElementSelector("strong", contains="fullname show-popup-with-id")
TEXT_CONTAINER = ElementSelector("div", equals="js-tweet-text-container")
COUNT_LABEL = ElementSelector("span", equals="ProfileTweet-actionCountForPresentation")
COUNT_BUTTONS = {
    "comment_cnt": ElementSelector("button", "data-modal", equals="ProfileTweet-reply"),
    "retweet_cnt": ElementSelector(
        "button", "data-modal", equals="ProfileTweet-retweet"
    ),
    "liked_cnt": ElementSelector(
        "button", equals="ProfileTweet-actionButton js-actionButton js-actionFavorite"
    ),
}
JSON_PAGE_SCHEMA = (
    "struct<items_html string, new_latent_count bigint, has_more_items boolean, "
    "min_position string>"
)

POST_COLUMNS = ["post_id", "link", "posted_at", "tweeter", "txt", *COUNT_BUTTONS]

UNREADABLE_PAGE = "unreadable_page"
INCOMPLETE_ITEM = "incomplete_item"


def parse_json_page(body: Column) -> Column:
    """Parse a JSON page into a struct, or null if it is malformed or lacks a required field."""

    def has_required_fields(page: Column) -> Column:
        return (
            page["items_html"].isNotNull()
            & page["new_latent_count"].isNotNull()
            & page["has_more_items"].isNotNull()
        )

    return get(
        F.filter(array(parse_json(body, JSON_PAGE_SCHEMA)), has_required_fields), 0
    )


def new_items(page: Column) -> Column:
    """Return the HTML of a JSON page's post items, limited to the first `new_latent_count`."""
    items = html.items(html.clean_html(page["items_html"]), POST_ITEM)
    return F.filter(items, lambda _, position: position < page["new_latent_count"])


@cache
def written_fields() -> Mapping[str, Column]:
    """Return the raw post fields of `item`. Missing text is empty; other missing fields are null."""
    item = col("item")
    count_labels = {
        name: html.first_text(html.first(item, button), COUNT_LABEL)
        for name, button in COUNT_BUTTONS.items()
    }
    return {
        "post_id": html.attribute(item, POST_ITEM, "data-item-id"),
        "seconds": html.attribute(item, TIMESTAMP, "data-time"),
        "tweeter": html.first_text(item, AUTHOR),
        "txt": html.extract_all_text(
            html.first(item, TEXT_CONTAINER), ElementSelector("p")
        ),
        **count_labels,
    }


def extract_post_items(
    pages: DataFrame, items: Column, page_error: Column, kept: list[str]
) -> DataFrame:
    """Explode `items` into one row of post fields each, keeping one row for pages without items.

    The page columns in `kept` are passed through. `problem` holds the page-level error, or else
    flags an item with no ID or timestamp. Fields that the caller does not use are not extracted.
    """
    item = col("item")
    exploded_df = pages.withColumn("problem", page_error).select(
        *kept,
        "problem",
        posexplode_outer(when(col("problem").isNull(), items)).alias(
            "position", "item"
        ),
    )
    fields = written_fields()
    parsed_df = with_columns_evaluated_once(
        exploded_df, post_id=fields["post_id"], seconds=fields["seconds"]
    )
    parsed_df = parsed_df.withColumn(
        "posted_at", timestamp_seconds(whole_number(col("seconds")))
    )
    is_incomplete = item.isNotNull() & ~is_post()
    count_labels = [
        coalesce(fields[name], lit("0")).alias(name) for name in COUNT_BUTTONS
    ]
    return parsed_df.select(
        *kept,
        (col("position") + 1).alias("item_no"),
        coalesce("problem", when(is_incomplete, INCOMPLETE_ITEM)).alias("problem"),
        "post_id",
        "posted_at",
        fields["tweeter"].alias("tweeter"),
        one_line(fields["txt"]).alias("txt"),
        *count_labels,
    )


def is_post() -> Column:
    """Return whether a row from `extract_post_items` has both a post ID and a timestamp."""
    return col("post_id").isNotNull() & col("posted_at").isNotNull()


def build_quarantine_records(
    items: DataFrame,
    source: str,
    page_id_col: str = "fetch_id",
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return the pages and items of the landed table `source` that failed parsing, with reasons."""
    return items.filter(col("problem").isNotNull()).select(
        *kept,
        lit(source).alias("source"),
        col(page_id_col).alias("page_id"),
        "item_no",
        "problem",
    )
