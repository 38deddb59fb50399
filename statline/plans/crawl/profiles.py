"""Parse the display name, totals and first post from account profile pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from statline.functions import html, urls
from statline.functions.html import ElementSelector
from statline.functions.numbers import whole_number
from statline.functions.times import day_of, run_stamp
from statline.operators.partitioning import repartition_for_write
from statline.operators.reuse import with_columns_evaluated_once
from statline.plans.crawl.markup import POST_ITEM, UNREADABLE_PAGE, extract_post_items
from statline.sources.csv_files import (
    ACCOUNT_FIELDS,
    HEADERLESS,
    with_partition_columns,
)
from statline.sources.store import TableWrite, append

# HTML selectors for an account's name and totals.
NAME_HEADING = ElementSelector("h1", equals="ProfileHeaderCard-name")
TOTAL = ElementSelector("span", equals="ProfileNav-value")
TOTAL_LINKS = {
    "tweets_cnt": ElementSelector("a", "data-nav", equals="tweets"),
    "followers_cnt": ElementSelector("a", "data-nav", equals="followers"),
}

_FETCH = ["profile_id", "url", "fetched_at"]
_PROFILE = [*_FETCH, "account_name", *TOTAL_LINKS]


def extract_profile_name(page: Column) -> Column:
    """Extract the untrimmed display name from a page's cleaned HTML."""
    return html.first_text(html.first(page, NAME_HEADING), ElementSelector("a"))


def _extract_total_text(page: Column, name: str) -> Column:
    return html.attribute(html.first(page, TOTAL_LINKS[name]), TOTAL, "data-count")


def parse_profile_names(profile_pages: DataFrame) -> DataFrame:
    """Return each fetch with its `account_name`, which is null if missing from the page."""
    parsed = with_columns_evaluated_once(
        profile_pages, account_name=extract_profile_name(html.clean_html(col("html")))
    )
    return parsed.select(*_FETCH, "account_name")


def extract_follower_snapshots(profile_pages: DataFrame) -> DataFrame:
    """Return one snapshot for each fetch that has a follower count."""
    extracted = with_columns_evaluated_once(
        profile_pages,
        total=_extract_total_text(html.clean_html(col("html")), "followers_cnt"),
    )
    return extracted.select(
        urls.handle(col("url")).alias("account"),
        "fetched_at",
        "profile_id",
        whole_number(col("total")).alias("followers"),
    ).filter(col("followers").isNotNull())


def parse_profiles(profile_pages: DataFrame) -> DataFrame:
    """Parse the account name and exact totals from each fetch. Missing values are null."""
    return _with_profile(profile_pages).select(*_PROFILE)


def with_first_post(profile_pages: DataFrame) -> DataFrame:
    """Like `parse_profiles`, but add the `extract_post_items` columns for the first post item."""
    pages = with_columns_evaluated_once(
        _with_profile(profile_pages), top=html.first_item(col("page"), POST_ITEM)
    )
    has_item = coalesce(col("top") != "", lit(False))
    page_error = when(~has_item & col("account_name").isNull(), UNREADABLE_PAGE)
    return extract_post_items(
        pages, when(has_item, array("top")), page_error, kept=_PROFILE
    )


def _with_profile(profile_pages: DataFrame) -> DataFrame:
    page = col("page")
    extracted = with_columns_evaluated_once(
        profile_pages.withColumn("page", html.clean_html(col("html"))),
        account_name=extract_profile_name(page),
        **{f"{name}_text": _extract_total_text(page, name) for name in TOTAL_LINKS},
    )
    return extracted.withColumns(
        {name: whole_number(col(f"{name}_text")) for name in TOTAL_LINKS}
    )


def account_stats(profiles: DataFrame) -> DataFrame:
    """Build a statistics record for each parsed profile that has an account name."""
    return profiles.filter(col("account_name").isNotNull()).select(
        "profile_id",
        "account_name",
        col("url").alias("link"),
        *TOTAL_LINKS,
        "fetched_at",
        run_stamp(day_of(col("fetched_at"))).alias("run_stamp"),
    )


def build_account_files_write(stats: DataFrame) -> TableWrite:
    """Build a write that appends statistics as headerless CSV, partitioned by `run_day`."""
    records = stats.select(*ACCOUNT_FIELDS, day_of(col("fetched_at")).alias("run_day"))
    return append(
        repartition_for_write(records, "run_day"),
        with_partition_columns(HEADERLESS, "run_day"),
    )
