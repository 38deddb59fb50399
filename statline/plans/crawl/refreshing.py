"""Refresh the manually maintained roster from search results and account statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    max_by,
    struct,
    when,
)

from statline.functions import urls
from statline.functions.text import trim
from statline.operators.lookups import skew_aware_join
from statline.plans.roster import get_team_accounts

REFRESHED_COLUMNS = ("account_name", "team_id", "link", "follower_cnt")


def refreshed_roster(
    teams: DataFrame, matches: DataFrame, searches: DataFrame, stats: DataFrame
) -> DataFrame:
    """Update the roster's `REFRESHED_COLUMNS` and list the modified columns in `changed`.

    A team's link comes from the latest search that matched it by its own name. The other values
    come from the latest statistics for that link. Existing values are kept where no update exists.
    """
    verified = matches.filter(col("is_searched_team") & col("account_link").isNotNull())
    latest_links = (
        verified.join(searches.select("search_id", "fetched_at"), "search_id")
        .groupBy("team_name")
        .agg(_latest_non_null(col("account_link"), "search_id").alias("found_link"))
    )
    teams_with_links = teams.join(latest_links, "team_name", "left").withColumns(
        {
            "before": struct(*REFRESHED_COLUMNS),
            "link": coalesce("found_link", "link"),
            "team_id": coalesce(urls.handle(col("found_link")), "team_id"),
        }
    )
    latest_stats = stats.groupBy("link").agg(
        _latest_non_null(trim(col("account_name")), "profile_id").alias("found_name"),
        _latest_non_null(col("followers_cnt"), "profile_id").alias("found_followers"),
        _latest_non_null(col("tweets_cnt"), "profile_id").alias("tweets_cnt"),
        F.max("fetched_at").alias("stats_at"),
    )
    refreshed = skew_aware_join(
        teams_with_links, latest_stats, ["link"], "left"
    ).withColumns(
        {
            "account_name": coalesce("found_name", "account_name"),
            "follower_cnt": coalesce("found_followers", "follower_cnt"),
        }
    )
    changed_columns = [
        when(~equal_null(name, f"before.{name}"), name) for name in REFRESHED_COLUMNS
    ]
    return refreshed.select(
        *teams.columns,
        "tweets_cnt",
        "stats_at",
        concat_ws(",", *changed_columns).alias("changed"),
    )


def unusable_handles(teams: DataFrame) -> DataFrame:
    """Return teams whose handle is missing or shared, so no posts can be attributed to them."""
    reason = when(col("team_id").isNull(), "missing").otherwise("shared")
    unmatched_teams = teams.join(get_team_accounts(teams), "team_name", "left_anti")
    return unmatched_teams.select("team_name", "team_id", reason.alias("problem"))


def _latest_non_null(value: Column, fetch_id_column: str) -> Column:
    return max_by(value, when(value.isNotNull(), struct("fetched_at", fetch_id_column)))
