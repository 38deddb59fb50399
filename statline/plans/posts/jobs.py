"""Entry points that clean, load, merge and export posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statline.functions.times import day_of, start_of_day
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import cached
from statline.plans import roster
from statline.plans.posts import archive, files, gate, merging, records, rollup
from statline.season import REFRESH_START
from statline.sources.csv_files import parse_post_files, read_post_files
from statline.sources.keyed import read_keyed
from statline.sources.store import Store, replace
from statline.sources.tables import read_table, read_tables, read_unprocessed_rows


def clean_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate scraped posts, flagging the columns that fail to parse.

    Exact duplicates are dropped and re-scrapes are kept. Returns both valid and invalid rows.

    Writes valid rows to `clean_posts` and raw invalid rows to `quarantined_posts`.
    """
    posts = read_table(spark, data_dir, "posts")
    validated = records.with_parse_errors(posts)
    is_valid = col("problems") == ""
    store = Store(spark, out_dir)
    valid_posts = store.publish(
        "clean_posts",
        records.clean_checked_posts(validated.filter(is_valid)),
        quarantined_posts=replace(
            validated.filter(~is_valid).select(*posts.columns, "problems").distinct()
        ),
    )
    return valid_posts.unionByName(
        records.clean_checked_posts(
            records.with_parse_errors(store.read("quarantined_posts"))
        )
    )


def post_team_lookup_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each account with posts matches exactly one roster team.

    With `strict`, an unmatched or ambiguous account raises `UnmatchedAccountsError`.
    """
    posts, teams = read_tables(spark, data_dir, "posts", "teams")
    if strict:
        roster.require_matched_accounts(posts, teams)
    return roster.check_accounts(posts, teams)


def post_files_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load per-account CSV exports as typed posts, taking the account from the file name.

    Reads files recursively from `folder` if given, otherwise from the `post_files` table.
    Writes `loaded_posts` and `quarantined_records`.
    """
    with cached(_read_validated_records(spark, data_dir, folder)) as validated:
        return Store(spark, out_dir).publish(
            "loaded_posts",
            files.loaded_posts(validated).drop("modified_at"),
            quarantined_records=replace(validated.filter(col("problem").isNotNull())),
        )


def post_delivery_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Accept or reject each delivered file as a whole, and report its first invalid record.

    The verdict is the first match among misnamed, no_team, no_calendar, empty, bad_record and
    accepted. A valid record has eight fields, with parseable counts and timestamp.

    Each run revalidates the full delivery and overwrites `verdicts`, `accepted_posts` and
    `rejected_files` (which includes the raw text). With `strict`, any rejection raises
    `RejectedDeliveryError` and leaves these tables unchanged.
    """
    store = Store(spark, out_dir)
    delivered = _read_delivered_files(spark, data_dir, folder)
    teams, calendars = read_tables(spark, data_dir, "teams", "calendars")
    with cached(files.validate_records(parse_post_files(delivered))) as validated:
        verdicts = store.stage(
            "verdicts", gate.validate_files(delivered, validated, teams, calendars)
        )
        if strict:
            gate.require_accepted_files(verdicts)
        is_accepted = col("verdict") == gate.ACCEPTED
        accepted = skew_aware_join(
            validated, verdicts.filter(is_accepted).select("file_path"), ["file_path"]
        )
        store.commit(
            accepted_posts=replace(files.loaded_posts(accepted)),
            rejected_files=replace(
                verdicts.filter(~is_accepted).join(delivered, "file_path")
            ),
        )
    return verdicts.drop("first_bad_value")


def post_files_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Merge delivered files into the current counts and return each post's merge outcome.

    Only strictly newer counts overwrite existing ones, so the merge is idempotent.
    Upserts into `post_counts` and overwrites `quarantined_records`.
    """
    store = Store(spark, out_dir)
    posts, processed_files = read_unprocessed_rows(
        store, "merged_files", data_dir, "posts"
    )
    with cached(merging.get_current_counts(posts)) as scraped_counts:
        store.commit(
            post_counts=merging.build_counts_upsert(store, scraped_counts),
            merged_files=processed_files,
        )

    target = read_keyed(store, "post_counts")
    with cached(
        _read_validated_records(spark, data_dir, folder, need_id=True)
    ) as validated:
        delivered = merging.delivered_counts(files.loaded_posts(validated))
        incoming = store.stage("delivered_counts", delivered)
        store.commit(
            post_counts=merging.build_counts_upsert(store, incoming),
            quarantined_records=replace(validated.filter(col("problem").isNotNull())),
        )
    return merging.classify_merge_outcomes(target, incoming)


def post_files_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliver: list[str] | None = None,
) -> DataFrame:
    """Append scraped posts to CSV by run day and account, then read them back to build a manifest.

    Incremental: each run appends only rows from unprocessed input files to `post_files`. The
    accounts in `deliver` are also written to `delivery`, one file per account and run day.
    """
    store = Store(spark, out_dir)
    new_posts, processed_files = read_unprocessed_rows(
        store, "exported_files", data_dir, "posts"
    )
    dated_posts = new_posts.withColumn("run_day", day_of(col("scraped_at")))
    store.commit(
        post_files=files.build_export_write(dated_posts), exported_files=processed_files
    )
    exported = files.read_export(store)
    if deliver:
        store.commit(
            delivery=files.build_delivery_write(
                exported.filter(col("account").isin(deliver))
            )
        )
    return files.build_manifest(exported)


def export_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Compact and deduplicate the appended CSV export into a monthly `archive`.

    `export_dir` is the output directory of an earlier export or harvest job. If omitted, the posts
    are first exported to the `export` subdirectory. Only months with new records are rewritten.
    """
    store = Store(spark, out_dir)
    if export_dir is None:
        export_dir = f"{store.path}/export"
        post_files_export(spark, data_dir, export_dir)
    return archive.compact_export(Store(spark, export_dir), store)


def post_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert scrapes into `post_store` in monthly batches, keeping one current row per post.

    Counts, timestamp and text all come from the latest scrape, even if they are lower or null.

    A restart skips merged months whose row count is unchanged.
    """
    posts = read_table(spark, data_dir, "posts")
    store = Store(spark, out_dir)
    merging.merge_by_month(store, posts)
    if merging.POST_STORE not in store:
        merging.merge_scrapes(store, posts)
    return read_keyed(store, merging.POST_STORE)


def daily_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = REFRESH_START,
) -> DataFrame:
    """Incrementally refresh `daily_rollup` from new scrapes and report which days changed.

    Only the affected days are recomputed. `change` is added, removed, changed or same; a day is
    removed when all its posts move to other days. A run without new input is a no-op and returns
    the previous report.

    An empty output directory is first backfilled from the scrapes before `since`.
    """
    store = Store(spark, out_dir)
    posts, processed_files = read_unprocessed_rows(
        store, "applied_files", data_dir, "posts"
    )
    if "daily_rollup" not in store:
        is_incremental = col("scraped_at") >= start_of_day(since)
        rollup.initialize_rollup(store, posts.filter(~is_incremental))
        posts = posts.filter(is_incremental)
    if "changed_days" not in store or posts.inputFiles():
        rollup.refresh_rollup(store, posts, applied_files=processed_files)
    return rollup.with_last_changes(store)


def _read_validated_records(
    spark: SparkSession, data_dir: str, folder: str | None, need_id: bool = False
) -> DataFrame:
    return files.validate_records(
        parse_post_files(_read_delivered_files(spark, data_dir, folder)), need_id
    )


def _read_delivered_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return (
        read_post_files(spark, folder)
        if folder
        else read_table(spark, data_dir, "post_files")
    )
