"""Test that each streaming job matches its batch SQL regardless of input order or batching."""

import random

import pyarrow.parquet as pq
import pytest

from statline.plans.crawl.sql import SEASON_FRONTIER
from statline.sources.keyed import read_keyed
from statline.sources.store import Store
from statline.streaming import jobs, sql
from statline.streaming.runner import Pace
from tests.made_up import (
    at,
    entry,
    feed,
    game_page,
    json_body,
    post,
    post_item,
    season_page,
    team,
    timeline_page,
    video,
)
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    rows,
    run_sql,
    stopped_after_commit,
    stopped_before_commit,
)

STREAMING_JOB_INPUTS = {
    "stream_page_ingest": ["season_pages", "timeline_pages"],
    "stream_daily_engagement": ["posts"],
    "stream_account_totals": ["posts"],
    "stream_scrape_monitor": ["posts"],
    "stream_viral_alerts": ["posts"],
    "stream_posting_bursts": ["posts"],
    "stream_crawl_progress": ["season_pages"],
    "stream_game_viewership": ["game_pages"],
}
STATIC_TABLES = ["teams", "profile_pages", "schedule_feeds"]
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def load_shuffled_rows(table_name: str) -> list[dict]:
    records = pq.read_table(
        f"{get_test_data_dir('sf0.01')}/{table_name}.parquet"
    ).to_pylist()
    return random.Random(8).sample(records, len(records))


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_stream_matches_batch_sql_despite_shuffled_input_and_crashes(
    spark, tables, out_dir, name
):
    def run_stream():
        return getattr(jobs, name)(spark, tables.path, out_dir, ONE_FILE_PER_BATCH)

    def add_batch(batch_index):
        for table in STREAMING_JOB_INPUTS[name]:
            tables.add(table, *load_shuffled_rows(table)[batch_index::3])

    for table in STATIC_TABLES:
        tables.add(table, *load_shuffled_rows(table))
    add_batch(0)
    with stopped_after_commit(1):
        run_stream()
    add_batch(1)
    with stopped_before_commit(2):
        run_stream()
    add_batch(2)
    assert_same_rows(run_stream(), run_sql(tables.path, getattr(sql, name.upper())))
    if name == "stream_crawl_progress":
        open_cursors_df = read_keyed(Store(spark, out_dir), "open_cursors")
        assert_same_rows(open_cursors_df, run_sql(tables.path, SEASON_FRONTIER))


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_stream_starts_with_empty_source(spark, tables, name):
    assert getattr(jobs, name)(spark, tables.path).isEmpty()


def test_late_post_merges_two_bursts(spark, tables, out_dir):
    def ingest_posts(*times):
        tables.add(
            "posts", *[post("owls", time, f"2019-01-05 {time}") for time in times]
        )
        return [
            row[1:]
            for row in rows(jobs.stream_posting_bursts(spark, tables.path, out_dir))
        ]

    bursts = ingest_posts(
        "10:00:00",
        "10:00:01",
        "10:30:01",
        "11:30:01",
        "11:40:00",
        "11:50:00",
        "12:20:01",
    )
    assert len(bursts) == 2
    assert ingest_posts("11:00:01", "10:00:00") == [
        (at("2019-01-05 10:00"), at("2019-01-05 11:50"), 7)
    ]


def test_alert_uses_earliest_qualifying_scrape_and_is_never_retracted(
    spark, tables, out_dir
):
    tables.add("teams", team("Owls", "owls", follower_cnt=1_000))
    for likes, scraped_at in [
        (50, "2019-02-01"),
        (10, "2019-01-15"),
        (9, "2019-01-01"),
        (0, "2019-03-01"),
    ]:
        tables.add("posts", post("owls", 1, None, likes, scraped_at))
    alerts_df = jobs.stream_viral_alerts(
        spark, tables.path, out_dir, ONE_FILE_PER_BATCH
    )
    assert rows(alerts_df, "scraped_at", "likes") == [(at("2019-01-15"), 10)]


def test_scrapes_are_deduplicated_within_and_across_batches(spark, tables, out_dir):
    duplicate = post("owls", 1, "2019-03-04 23:59:59")
    unique = post("owls", 2, "soon")
    for batch in ([duplicate, duplicate], [duplicate, unique], [duplicate]):
        tables.add("posts", *batch)
    hourly_df = jobs.stream_scrape_monitor(
        spark, tables.path, out_dir, ONE_FILE_PER_BATCH
    )
    assert rows(hourly_df) == [(at("2019-03-20"), 2, 1, 1, 15 * 86_400 + 1)]


def test_viewership_stream_handles_pages_with_empty_schedule(spark, tables, out_dir):
    tables.add("game_pages", game_page(1, "friendly", video("5")))
    assert jobs.stream_game_viewership(spark, tables.path, out_dir).isEmpty()
    tables.add("schedule_feeds", feed(1, "2019-01-01", {"2019-01-05": [entry("m")]}))
    tables.add("game_pages", game_page(2, "m", video("7")))
    viewership_df = jobs.stream_game_viewership(spark, tables.path, out_dir)
    assert rows(viewership_df, "mid", "viewer_max") == [("m", 7)]


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, tables, out_dir):
    Store(spark, out_dir).commit({"batch_id": 3})
    tables.add("posts", post("owls", 1, None))
    with pytest.raises(Exception, match="older than its tables"):
        jobs.stream_account_totals(spark, tables.path, out_dir)


def test_streams_quarantine_invalid_records(spark, tables, tmp_path):
    tables.add("posts", post("owls", 1, "soon"))
    jobs.stream_daily_engagement(spark, tables.path, f"{tmp_path}/days")
    undated_df = Store(spark, f"{tmp_path}/days/quarantine").read("undated_posts")
    assert rows(undated_df, "post_time") == [("soon",)]

    tables.add("season_pages", season_page(1, "owls", "A", None))
    tables.add("timeline_pages", timeline_page(1, 1, 1, json_body(post_item(None))))
    jobs.stream_page_ingest(spark, tables.path, f"{tmp_path}/pages")
    assert rows(
        Store(spark, f"{tmp_path}/pages").read("quarantine"), "source", "problem"
    ) == [
        ("season_pages", "unreadable_page"),
        ("timeline_pages", "incomplete_item"),
    ]


def test_failed_streaming_query_stops_sibling_query(
    spark, tables, out_dir, monkeypatch
):
    def fail_batch(batch, commit):
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(jobs, "append_to", lambda table: fail_batch)
    tables.add("posts", post("owls", 1, "soon"))
    with pytest.raises(Exception, match="stopped by the test"):
        jobs.stream_daily_engagement(
            spark, tables.path, out_dir, Pace(every="1 second")
        )
    assert not spark.streams.active
