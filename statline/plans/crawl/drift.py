"""Detect markup drift by tracking the parse failure rate of each post field."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from statline.functions import html
from statline.functions.numbers import abbreviated_count, whole_number
from statline.functions.times import day_of
from statline.operators.reuse import with_columns_evaluated_once
from statline.plans.crawl import season_search
from statline.plans.crawl.markup import (
    POST_ITEM,
    parse_json_page,
    new_items,
    written_fields,
)

# Maps each reported field to its raw source column and, for numeric fields, its parser.
FIELDS = {
    "id": ("post_id", None),
    "time": ("seconds", whole_number),
    "author": ("tweeter", None),
    "text": ("txt", None),
    "comments": ("comment_cnt", abbreviated_count),
    "retweets": ("retweet_cnt", abbreviated_count),
    "likes": ("liked_cnt", abbreviated_count),
}


def count_daily_parse_failures(
    profile_pages: DataFrame, timeline_pages: DataFrame, season_pages: DataFrame
) -> DataFrame:
    """Count missing and unparseable values per source, day and field, with daily and prior rates."""
    item_dfs = [
        _explode_items(
            profile_pages,
            "profile_pages",
            html.items(html.clean_html(col("html")), POST_ITEM),
        ),
        _explode_items(
            with_columns_evaluated_once(
                timeline_pages, page=parse_json_page(col("body"))
            ),
            "timeline_pages",
            new_items(col("page")),
        ),
        _explode_items(
            season_search.parse_season_pages(season_pages),
            "season_pages",
            season_search.extract_item_markup(),
        ),
    ]
    raw_fields = with_columns_evaluated_once(
        reduce(DataFrame.union, item_dfs), **written_fields()
    )
    daily_counts = raw_fields.groupBy("source", "day").agg(
        count("*").alias("item_cnt"),
        array(*map(_count_field_failures, FIELDS)).alias("fields"),
    )
    field_counts = daily_counts.select("source", "day", "item_cnt", inline("fields"))
    failure_count = col("missing_cnt") + col("unreadable_cnt")
    window = Window.partitionBy("source", "field").orderBy("day")
    prior_days = window.rowsBetween(Window.unboundedPreceding, -1)
    return field_counts.select(
        "source",
        "day",
        "field",
        "item_cnt",
        "missing_cnt",
        "unreadable_cnt",
        (failure_count / col("item_cnt")).alias("fail_rate"),
        (
            F.sum(failure_count).over(prior_days) / F.sum("item_cnt").over(prior_days)
        ).alias("earlier_rate"),
    )


def _explode_items(pages: DataFrame, source: str, items: Column) -> DataFrame:
    day = day_of(col("fetched_at"))
    return pages.select(lit(source), day, explode(items)).toDF("source", "day", "item")


def _count_field_failures(field: str) -> Column:
    col_name, parser = FIELDS[field]
    is_missing = coalesce(col(col_name), lit("")) == ""
    is_unparseable = (
        ~is_missing & parser(col(col_name)).isNull() if parser else lit(False)
    )
    return struct(
        lit(field).alias("field"),
        count_if(is_missing).alias("missing_cnt"),
        count_if(is_unparseable).alias("unreadable_cnt"),
    )
