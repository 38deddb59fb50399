"""Strict validation of delivered post files: each file is accepted or rejected as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from statline.operators.lookups import with_membership
from statline.plans.games.calendars import find_teams_in_both_sheets
from statline.plans.posts.files import extract_account_from_path
from statline.plans.posts.records import COUNT_COLUMNS, parse_post_values
from statline.plans.roster import with_team

ACCEPTED = "accepted"

_MAX_ERROR_VALUE_CHARS = 200


class RejectedDeliveryError(ValueError):
    """Raised when at least one delivered file fails validation."""


def validate_files(
    post_files: DataFrame, records: DataFrame, teams: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Return each file's `verdict`, total and invalid record counts, and first validation error."""
    error = col("fault")
    file_stats = (
        records.withColumn("fault", _first_validation_error())
        .groupBy("file_path")
        .agg(
            count("*").alias("record_cnt"),
            count(error).alias("bad_cnt"),
            F.min(when(error.isNotNull(), struct("record_no", error))).alias("first"),
        )
    )
    file_accounts = post_files.select(
        "file_path", extract_account_from_path(col("file_path")).alias("account")
    )
    enriched_files = with_membership(
        with_team(file_accounts, teams, "left"),
        find_teams_in_both_sheets(calendars),
        ["team_name"],
        "is_listed",
    )
    status = (
        when(col("account").isNull(), "misnamed")
        .when(col("team_name").isNull(), "no_team")
        .when(~col("is_listed"), "no_calendar")
        .when(col("record_cnt").isNull(), "empty")
        .when(col("bad_cnt") > 0, "bad_record")
        .otherwise(ACCEPTED)
    )
    return enriched_files.join(file_stats, "file_path", "left").select(
        "file_path",
        "account",
        zeroifnull("record_cnt").alias("record_cnt"),
        zeroifnull("bad_cnt").alias("bad_cnt"),
        col("first.record_no").alias("first_bad_no"),
        col("first.fault.name").alias("first_fault"),
        status.alias("verdict"),
        col("first.fault.value").alias("first_bad_value"),
    )


def require_accepted_files(validation_results: DataFrame) -> None:
    """Raise if any file was rejected, reporting the first by path and its first invalid record."""
    rejected = validation_results.filter(col("verdict") != ACCEPTED)
    if file := rejected.orderBy("file_path").first():
        message = (
            f"{rejected.count()} rejected, first {file.file_path} ({file.verdict})"
        )
        if file.first_fault:
            value = (file.first_bad_value or "")[:_MAX_ERROR_VALUE_CHARS]
            message += (
                f": record {file.first_bad_no} has bad {file.first_fault} {value!r}"
            )
        raise RejectedDeliveryError(message)


def _first_validation_error() -> Column:
    """Return the `name` and raw `value` of a record's first failed check, or null if all pass."""
    parsed_cols = parse_post_values()
    malformed = col("malformed")
    checks = {"fields": (malformed.isNotNull(), malformed)} | {
        field: (parsed_cols[name].isNull(), col(field))
        for name, field in {**COUNT_COLUMNS, "posted_at": "post_time"}.items()
    }
    return coalesce(
        *[
            when(is_invalid, struct(lit(name).alias("name"), value.alias("value")))
            for name, (is_invalid, value) in checks.items()
        ]
    )
