"""Test that incremental jobs match a full run regardless of input order or batching."""

import random

import pyarrow.parquet as pq
import pytest

from statline.catalog import get_all_jobs
from statline.plans.crawl.jobs import listed_account_harvest
from statline.plans.posts import jobs as posts
from statline.plans.posts.files import read_export
from statline.sources.store import Store
from tests.made_up import (
    day,
    json_body,
    post,
    post_item,
    profile_page,
    team,
    timeline_page,
)
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    rows,
    stopped_after_commit,
)

INCREMENTAL_JOB_INPUTS = {
    "listed_account_harvest": ["teams", "profile_pages", "timeline_pages"],
    "season_post_harvest": ["season_pages"],
    "account_name_history": ["profile_pages"],
    "schedule_upsert": ["schedule_feeds"],
    "post_store_upsert": ["posts"],
    "daily_rollup_refresh": ["posts"],
    "post_files_export": ["posts"],
    "export_compaction": ["posts"],
}


@pytest.mark.parametrize("name", INCREMENTAL_JOB_INPUTS)
def test_incremental_runs_on_shuffled_batches_match_full_run(
    spark, tables, out_dir, name
):
    job = get_all_jobs()[name]
    for batch_index in range(3):
        for table in INCREMENTAL_JOB_INPUTS[name]:
            records = pq.read_table(
                f"{get_test_data_dir('sf0.001')}/{table}.parquet"
            ).to_pylist()
            tables.add(
                table, *random.Random(8).sample(records, len(records))[batch_index::3]
            )
        incremental_df = job(spark, tables.path, out_dir)
    results = [incremental_df, job(spark, tables.path)]
    if name == "daily_rollup_refresh":
        results = [df.filter("change != 'removed'").drop("change") for df in results]
    assert_same_rows(*results)


def test_changed_cutoff_or_refetched_page_reopens_completed_crawl(
    spark, tables, out_dir
):
    def harvest_post_ids(cutoff):
        posts_df = listed_account_harvest(
            spark, tables.path, out_dir, cutoff=day(cutoff)
        )
        return [post_id for _, post_id in rows(posts_df, "page_no", "post_id")]

    tables.add("teams", team("Owls", "owls"))
    tables.add("profile_pages", profile_page(1, "owls", "Owls", post_item("a")))
    bodies = [
        json_body(post_item("b", "2019-01-15")),
        json_body(post_item("c")),
        json_body(),
    ]
    tables.add(
        "timeline_pages",
        *[timeline_page(n, 1, n + 1, body) for n, body in enumerate(bodies)],
    )
    assert harvest_post_ids("2019-02-01") == list("ab")
    assert harvest_post_ids("2019-01-01") == list("abc")
    tables.add("timeline_pages", timeline_page(7, 1, 3, json_body(post_item("d"))))
    assert harvest_post_ids("2019-01-01") == list("abcd")
    assert harvest_post_ids("2019-02-01") == list("ab")
    assert rows(read_export(Store(spark, out_dir)), "post_id") == [
        (post_id,) for post_id in "abcd"
    ]


def test_late_scrape_is_applied_and_change_report_survives_crash(
    spark, tables, out_dir
):
    tables.add("posts", post("owls", 1, "2019-01-01 10:00:00"))
    posts.daily_rollup_refresh(spark, tables.path, out_dir)
    tables.add("posts", post("owls", 2, "2019-01-02 10:00:00", scraped="2019-03-30"))
    with stopped_after_commit(3):
        posts.daily_rollup_refresh(spark, tables.path, out_dir)
    assert rows(
        posts.daily_rollup_refresh(spark, tables.path, out_dir), "day", "change"
    ) == [
        (day("2019-01-01"), "same"),
        (day("2019-01-02"), "added"),
    ]


def test_late_arriving_duplicate_is_exported(spark, tables, out_dir):
    for expected_count in (1, 2):
        tables.add("posts", post("owls", 1, None))
        assert rows(
            posts.post_files_export(spark, tables.path, out_dir), "record_cnt"
        ) == [(expected_count,)]
    assert rows(posts.post_files_export(spark, tables.path, out_dir), "record_cnt") == [
        (2,)
    ]
