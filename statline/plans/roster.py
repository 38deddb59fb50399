"""Map account handles to roster teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from statline.functions.text import ascii_lower
from statline.operators.lookups import skew_aware_join, with_membership
from statline.operators.picking import filter_unique_keys
from statline.sources.csv_files import read_roster
from statline.sources.tables import read_table

_MAX_ERROR_EXAMPLES = 5


class UnmatchedAccountsError(ValueError):
    """Raised when an account with posts does not match exactly one team."""


def read_teams(
    spark: SparkSession, data_dir: str, roster_csv: str | None = None
) -> DataFrame:
    """Read the roster from a CSV file or directory (with header), defaulting to the `teams` table."""
    return (
        read_roster(spark, roster_csv)
        if roster_csv
        else read_table(spark, data_dir, "teams")
    )


def get_team_accounts(teams: DataFrame) -> DataFrame:
    """Return the account-to-team lookup for handles that appear in exactly one roster row."""
    accounts = teams.select(
        col("team_id").alias("account"), "team_name", "league_id", "follower_cnt"
    )
    return filter_unique_keys(accounts, "account")


def with_team(df: DataFrame, teams: DataFrame, how: str = "inner") -> DataFrame:
    """Join on `account` to add team_name, league_id and follower_cnt."""
    return skew_aware_join(df, get_team_accounts(teams), ["account"], how)


def check_accounts(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Classify each account with posts as ok, ambiguous, wrong_case or unknown."""
    accounts = posts.groupBy("account").agg(count("*").alias("row_cnt"))
    team_counts = teams.groupBy(col("team_id").alias("account")).agg(
        count("*").alias("team_cnt"), F.min("team_name").alias("team_name")
    )
    account_matches = with_membership(
        accounts.join(team_counts, "account", "left")
        .fillna({"team_cnt": 0})
        .withColumn("folded", ascii_lower(col("account"))),
        teams.select(ascii_lower(col("team_id")).alias("folded")),
        ["folded"],
        "known_in_any_case",
    )
    has_unique_team = col("team_cnt") == 1
    status = (
        when(has_unique_team, "ok")
        .when(col("team_cnt") > 1, "ambiguous")
        .when(col("known_in_any_case"), "wrong_case")
        .otherwise("unknown")
    )
    return account_matches.select(
        "account",
        "row_cnt",
        "team_cnt",
        status.alias("status"),
        when(has_unique_team, col("team_name")).alias("team_name"),
    )


def unmatched_accounts(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the accounts without exactly one team. Team-level jobs cannot use their posts."""
    return check_accounts(posts, teams).filter(col("status") != "ok")


def require_matched_accounts(posts: DataFrame, teams: DataFrame) -> None:
    """Raise `UnmatchedAccountsError` unless every account with posts matches exactly one team."""
    examples = (
        unmatched_accounts(posts, teams).orderBy("account").take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = ", ".join(f"{row.account} ({row.status})" for row in examples)
        raise UnmatchedAccountsError(
            f"accounts without exactly one team, among them {details}"
        )
