"""Match each team to its official account using the search results for its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    flatten,
    levenshtein,
    lit,
    lower,
    posexplode_outer,
    struct,
    transform,
    when,
)

from statline.functions import html, urls
from statline.functions.html import ElementSelector
from statline.functions.text import trim
from statline.operators.lookups import with_membership
from statline.operators.picking import min_row_per_key
from statline.operators.reuse import with_columns_evaluated_once

# A verified account is an ACCOUNT_LINK element that is a direct child of a VERIFIED_BOX.
VERIFIED_BOX = ElementSelector(
    "div",
    equals="u-textTruncate u-inlineBlock "
    "ProfileNameTruncated-withBadges ProfileNameTruncated-withBadges--1",
)
ACCOUNT_LINK = ElementSelector(
    "a", equals="fullname ProfileNameTruncated-link u-textInheritColor js-nav"
)


def candidate_links(page: Column) -> Column:
    """Extract the HTML of each verified account link on a page, in document order."""
    containers = html.items(html.clean_html(page), VERIFIED_BOX)
    return flatten(transform(containers, lambda div: html.children(div, ACCOUNT_LINK)))


def candidates(searches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per verified account on a search page, or a single row if it has none.

    `in_roster` indicates whether the account name matches any team name.
    """
    links = searches.withColumn("searched_name", urls.searched_name(col("url"))).select(
        "search_id",
        "url",
        "searched_name",
        posexplode_outer(candidate_links(col("html"))).alias("position", "link"),
    )
    link = col("link")
    parsed = with_columns_evaluated_once(
        links, name=trim(html.first_text(link, ACCOUNT_LINK))
    ).select(
        "search_id",
        "url",
        "searched_name",
        (col("position") + 1).alias("candidate_no"),
        "name",
        urls.format_url(
            urls.ACCOUNT_URL, html.attribute(link, ACCOUNT_LINK, "href")
        ).alias("link"),
    )
    return with_membership(
        parsed, teams.select(col("team_name").alias("name")), ["name"], "in_roster"
    )


def matches(search_candidates: DataFrame, same_team_only: bool = False) -> DataFrame:
    """Return each search's first in-roster candidate, optionally limited to the searched team."""
    is_searched_team = col("name").eqNullSafe(col("searched_name"))
    eligible = search_candidates.filter(
        col("in_roster") & (is_searched_team | lit(not same_team_only))
    )
    return min_row_per_key(eligible, ["search_id"], ["candidate_no"]).select(
        "search_id",
        "searched_name",
        "candidate_no",
        col("name").alias("team_name"),
        col("link").alias("account_link"),
        is_searched_team.alias("is_searched_team"),
    )


def find_unmatched_searches(search_candidates: DataFrame) -> DataFrame:
    """Return unmatched searches, each with its closest candidate name by Levenshtein distance."""
    distance = levenshtein(lower("searched_name"), lower("name"))
    suggestion = struct("distance", "candidate_no", "name", "link")
    return (
        search_candidates.withColumn("distance", distance)
        .groupBy("search_id", "url", "searched_name")
        .agg(
            bool_or("in_roster").alias("matched"),
            count("candidate_no").cast("int").alias("candidate_cnt"),
            F.min(when(col("distance").isNotNull(), suggestion)).alias("closest"),
        )
        .filter(~col("matched"))
        .select(
            "search_id",
            "url",
            "searched_name",
            "candidate_cnt",
            col("closest.name").alias("suggested_name"),
            col("closest.link").alias("suggested_link"),
            "closest.distance",
        )
    )
