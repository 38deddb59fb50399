"""Parse scraped post rows and deduplicate them to the latest scrape per post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from statline.functions.numbers import abbreviated_count
from statline.functions.times import day_of, hour_of, parse_time
from statline.operators.picking import max_row_per_key
from statline.operators.reuse import with_columns_evaluated_once

POST_KEY = ["account", "post_id"]
SCRAPE_KEY = [*POST_KEY, "scraped_at"]

# Maps each parsed count column to its name in files and stored tables.
COUNT_COLUMNS = {
    "comments": "comment_cnt",
    "likes": "liked_cnt",
    "retweets": "retweet_cnt",
}


def parse_post_values() -> dict[str, Column]:
    """Return expressions that parse comments, likes, retweets and posted_at (null on failure)."""
    counts = {
        name: abbreviated_count(col(source)) for name, source in COUNT_COLUMNS.items()
    }
    return {**counts, "posted_at": parse_time(col("post_time"))}


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse raw rows into typed columns, keeping duplicates and re-scrapes."""
    return posts.withColumns(parse_post_values()).select(
        *SCRAPE_KEY, *COUNT_COLUMNS, "posted_at", "txt"
    )


def get_dated_scrapes(posts: DataFrame) -> DataFrame:
    """Return the parsed rows that have a valid post timestamp, with a `day` column."""
    parsed_columns = parse_post_values()
    timestamped = with_columns_evaluated_once(
        posts, posted_at=parsed_columns.pop("posted_at")
    )
    return (
        timestamped.filter(col("posted_at").isNotNull())
        .withColumns(parsed_columns)
        .select(
            *SCRAPE_KEY,
            *COUNT_COLUMNS,
            "posted_at",
            day_of(col("posted_at")).alias("day"),
        )
    )


def get_undated_scrapes(posts: DataFrame) -> DataFrame:
    """Return the raw rows that `get_dated_scrapes` filters out, with all their columns."""
    return posts.filter(parse_time(col("post_time")).isNull())


def get_current_posts(posts: DataFrame, **text_features: Column) -> DataFrame:
    """Return the latest scrape of each post, with a `day` column.

    Pass columns derived from `txt` as `text_features` to avoid shuffling the full text.
    """
    latest = max_row_per_key(
        parse_posts(posts).withColumns(text_features), POST_KEY, ["scraped_at"]
    )
    return latest.withColumn("day", day_of(col("posted_at")))


def get_dated_posts(posts: DataFrame, **text_features: Column) -> DataFrame:
    """Return the current posts that have a valid post timestamp."""
    return get_current_posts(posts, **text_features).filter(
        col("posted_at").isNotNull()
    )


def with_parse_errors(posts: DataFrame) -> DataFrame:
    """Add the parsed columns and `problems`, which lists the raw columns that failed to parse."""
    source_columns = {**COUNT_COLUMNS, "posted_at": "post_time"}
    parse_errors = [
        when(col(name).isNull(), source) for name, source in source_columns.items()
    ]
    return with_columns_evaluated_once(posts, **parse_post_values()).withColumn(
        "problems", concat_ws(",", *parse_errors)
    )


def clean_checked_posts(validated: DataFrame) -> DataFrame:
    """Drop raw values from `with_parse_errors` output, deduplicate, and add the day and hour."""
    return (
        validated.select(*SCRAPE_KEY, *COUNT_COLUMNS, "posted_at", "problems")
        .distinct()
        .select(
            *SCRAPE_KEY,
            *COUNT_COLUMNS,
            "posted_at",
            day_of(col("posted_at")).alias("day"),
            hour_of(col("posted_at")).alias("hour_of_day"),
            "problems",
        )
        .withColumnsRenamed(COUNT_COLUMNS)
    )
