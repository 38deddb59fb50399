"""Compact an export's many small appended files into a deduplicated monthly archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    size,
    trunc,
    when,
)

from statline.operators.reuse import materialize_with_metrics
from statline.plans.posts.files import read_export
from statline.sources.csv_files import POST_FIELDS
from statline.sources.folders import Folder
from statline.sources.store import Store, replace_parts

ARCHIVE = "archive"

_RUN_FOLDER = "run_day="


class ArchiveMismatchError(RuntimeError):
    """Raised when the staged archive's record counts do not match the export's."""


def compact_export(export: Store, store: Store) -> DataFrame:
    """Rebuild the archive partitions for months with new export records since the last compaction.

    Identical records within an account and run day are deduplicated, with their count stored in
    `copies`. Each month's files are sized by data volume and sorted by account, so filters on
    month or account can skip unrelated data.

    Returns the `summarize_archive_by_month` summary of the whole archive. Rebuilt months are read
    back before the commit, and their record counts must reconcile with the export.
    """
    batches = export.folders("post_files")
    new_run_days = {
        name.removeprefix(_RUN_FOLDER)
        for batch in batches[store.marks.get("archived_batches", 0) :]
        for name in Folder(store.spark, batch).names()
        if name.startswith(_RUN_FOLDER)
    }
    months = sorted({f"{day[:-2]}01" for day in new_run_days})
    is_affected_month = col("month_start").cast("string").isin(months)
    records = read_export(export).withColumn("month_start", trunc("run_day", "month"))
    records = records.filter(is_affected_month)
    sort_keys = ["month_start", "account", "post_id"]
    observation = Observation()
    count_exprs = [
        expr.alias(name) for name, expr in _monthly_total_exprs(lit(1), months).items()
    ]
    observed = records.observe(observation, *count_exprs)
    deduplicated = observed.groupBy(*records.columns).agg(count("*").alias("copies"))
    ordered = deduplicated.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    columns = ["account", "run_day", *POST_FIELDS, "copies", "month_start"]
    staged = store.stage(
        ARCHIVE, replace_parts(ordered.select(*columns), "month_start", months)
    )

    summary, archive_counts = materialize_with_metrics(
        summarize_archive_by_month(staged.filter(is_affected_month)),
        **_monthly_total_exprs(col("record_cnt") + col("dropped_cnt"), months),
    )
    # Observed metrics can be missing for an empty scan or double-count retries. Recount if in doubt.
    if not archive_counts["all"] or archive_counts != observation.get:
        export_counts = records.agg(*count_exprs).first().asDict()
        if archive_counts != export_counts:
            raise ArchiveMismatchError(
                f"records by month: {archive_counts} archived, {export_counts} exported"
            )
    store.commit({"archived_batches": len(batches)})
    return summary.unionByName(
        summarize_archive_by_month(staged.filter(~is_affected_month))
    )


def _monthly_total_exprs(records: Column, months: list[str]) -> dict[str, Column]:
    """Build expressions that sum `records` per month, plus a grand total keyed by `all`."""
    by_month = {
        month: F.sum(when(col("month_start") == lit(month).try_cast("date"), records))
        for month in months
    }
    return {**by_month, "all": F.sum(records)}


def summarize_archive_by_month(archive: DataFrame) -> DataFrame:
    """Count records, runs, posts, text characters and dropped duplicates per account and month."""
    return archive.groupBy("account", "month_start").agg(
        count("*").alias("record_cnt"),
        size(collect_set("run_day")).cast("bigint").alias("run_cnt"),
        count_distinct(coalesce("post_id", lit(""))).alias("post_cnt"),
        F.sum(coalesce(length("txt"), lit(0))).alias("txt_chars"),
        F.sum(col("copies") - 1).alias("dropped_cnt"),
    )
