"""Classification of team posts as original posts or reposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from statline.functions.numbers import abbreviated_count
from statline.functions.text import empty_to_null, trim
from statline.operators.lookups import skew_aware_join, with_membership
from statline.operators.picking import max_row_per_key
from statline.plans.crawl.names import name_sightings, deduplicate_name_sightings
from statline.plans.posts.records import POST_KEY, SCRAPE_KEY
from statline.plans.roster import get_team_accounts


def aggregate_likes_by_origin(
    posts: DataFrame, teams: DataFrame, profile_pages: DataFrame
) -> DataFrame:
    """Aggregate each team's current posts and likes by `origin` and, for reposts, by `author`."""
    scrapes = posts.select(
        *SCRAPE_KEY,
        empty_to_null(trim(col("tweeter"))).alias("name"),
        abbreviated_count(col("liked_cnt")).alias("likes"),
    )
    author_totals = (
        max_row_per_key(scrapes, POST_KEY, ["scraped_at"])
        .groupBy("account", "name")
        .agg(
            count("*").alias("posts"),
            zeroifnull(F.sum("likes")).alias("likes"),
            count("likes").alias("liked_posts"),
        )
    )
    team_accounts = get_team_accounts(teams).join(
        teams.select("team_name", "account_name", "link"), "team_name"
    )
    team_accounts = team_accounts.join(
        author_totals.groupBy("account").agg(F.sum("likes").alias("all_likes")),
        "account",
    )
    profile_names = deduplicate_name_sightings(name_sightings(profile_pages)).select(
        "url", "account_name"
    )
    flagged_totals = with_membership(
        skew_aware_join(author_totals, team_accounts, ["account"]),
        profile_names.toDF("link", "name"),
        ["link", "name"],
        "shown",
    )
    origin = (
        when(col("name").isNull(), "unknown")
        .when(col("shown") | (col("name") == trim(col("account_name"))), "own")
        .otherwise("repost")
    )
    author = when(origin == "repost", col("name"))
    return flagged_totals.groupBy(
        "team_name", origin.alias("origin"), author.alias("author")
    ).agg(
        F.sum("posts").alias("post_cnt"),
        F.sum("likes").alias("like_sum"),
        try_divide(F.sum("likes"), F.sum("liked_posts")).alias("like_avg"),
        try_divide(F.sum("likes"), F.max("all_likes")).alias("like_share"),
    )
