"""Check that the jobs' physical plans scale to large tables."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from statline.catalog import get_all_jobs
from statline.plans.crawl.markup import AUTHOR, COUNT_LABEL
from statline.plans.engagement import daily, jobs
from statline.sources.store import Store, append
from statline.sources.tables import scan_table
from tests.made_up import calendar_line, json_body, post, post_item, season_page, team
from tests.support import get_test_data_dir, get_physical_plan, rows

# These jobs write nothing, so the returned DataFrame's plan covers all of their work.
REPORT_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "out_dir" not in inspect.signature(job).parameters
}
JOBS_READING_POST_TEXT = {
    "top_posts",
    "hashtag_engagement",
    "approx_top_hashtags",
    "post_format_lift",
    "input_audit",
    "markup_drift",
}
# Jobs whose work happens in their writes, mapped to whether they should shuffle post text.
WRITER_JOBS = {
    "daily_engagement": False,
    "game_viewership": False,
    "team_mart": False,
    "post_likes_model": False,
    "daily_rollup_refresh": False,
    "season_post_harvest": True,
    "official_account_harvest": True,
}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_job_avoids_bottlenecks_and_prunes_unused_text(large, name):
    plan = get_physical_plan(REPORT_JOBS[name](large, get_test_data_dir("sf0.001")))
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)
    # Only the partial results of a global aggregation may be shuffled to a single partition.
    single_partition_inputs = re.findall(r"SinglePartition.*\n\W*(.*)", plan)
    assert all(
        node.startswith("HashAggregate(keys=[]") for node in single_partition_inputs
    )
    assert ("txt#" in plan) == (name in JOBS_READING_POST_TEXT)


@pytest.mark.parametrize("name", ["game_outcome_lift", "engagement_chart_series"])
def test_team_days_are_not_broadcast_even_with_small_calendar_files(
    spark, tables, name
):
    tables.add("teams", team("Owls", "owls"))
    tables.add("posts", post("owls", 1, "2019-01-01 12:00:00"))
    tables.add("calendars", calendar_line("win", "1-Jan-19", 1))
    report_df = REPORT_JOBS[name](spark, tables.path)
    assert len(report_df.collect()) == 1
    joins = re.findall(
        r"(\w+Join) \[team_name#\d+, day#\d+\]", get_physical_plan(report_df)
    )
    assert set(joins) == {"SortMergeJoin"}


@pytest.fixture
def written(monkeypatch):
    """Capture the formatted physical plan of each DataFrame written during a test."""
    plans = []

    def make_spy(original_write):
        def spy_write(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df, "formatted"))
            return original_write(writer, *args, **kwargs)

        return spy_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return plans


def get_hash_shuffle_inputs(plans: list[str]) -> str:
    return " ".join(
        re.findall(r"Exchange\nInput(.*)\nArguments: hashpartitioning", "".join(plans))
    )


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_writer_job_avoids_cross_joins_and_shuffling_raw_pages(large, written, name):
    written.append(
        get_physical_plan(
            get_all_jobs()[name](large, get_test_data_dir("sf0.001")), "formatted"
        )
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython", "".join(written))
    assert get_hash_shuffle_inputs(written)
    assert not re.search(r"\b(body|html)#", get_hash_shuffle_inputs(written))
    assert ("txt#" in get_hash_shuffle_inputs(written)) == WRITER_JOBS[name]


def test_posts_are_not_shuffled_by_low_cardinality_topic_key(large, tables, written):
    texts = ["overtime buzzer thriller", "tickets store jackets"]
    tables.add("teams", team("Owls", "owls"))
    tables.add(
        "posts", *[post("owls", n, None, txt=text) for n, text in enumerate(texts)]
    )
    get_all_jobs()["post_topics"](large, tables.path, count=2)
    shuffle_key_pattern = (
        r"Exchange\nInput.*post_id#.*\nArguments: hashpartitioning\((\w+)#"
    )
    assert set(re.findall(shuffle_key_pattern, "".join(written))) == {"account"}


def test_export_scans_post_text_once(large, written):
    get_all_jobs()["post_files_export"](large, get_test_data_dir("sf0.001"))
    assert len(re.findall("ReadSchema:.*txt:", "".join(written))) == 1


def test_season_harvest_parses_html_in_only_one_write(spark, tables, written):
    body = json_body(post_item(1), post_item(None))
    pages = [season_page(1, "owls", "A", body), season_page(2, "owls", "B", None)]
    tables.add("season_pages", *pages, *pages)
    assert (
        rows(get_all_jobs()["season_post_harvest"](spark, tables.path), "post_id")
        == [("1",)] * 2
    )
    assert sum(re.escape(COUNT_LABEL.equals) in plan for plan in written) == 1


def test_unused_fields_are_not_extracted(spark):
    plan = get_physical_plan(
        jobs.season_search_engagement(spark, get_test_data_dir("sf0.001"))
    )
    assert re.escape(COUNT_LABEL.equals) in plan
    assert re.escape(AUTHOR.contains) not in plan


def test_team_filter_is_pushed_down_to_scan(spark, out_dir):
    daily_df = jobs.daily_engagement(spark, get_test_data_dir("sf0.001"), out_dir)
    assert "EqualTo(team_id,owls)" in get_physical_plan(
        daily_df.filter("team_id = 'owls'")
    )
    store = Store(spark, out_dir)
    store.commit(stats=daily.build_stats_files_write(daily.summary_stats(daily_df)))
    plan = get_physical_plan(daily.read_team_stats(store.read("stats"), "owls"))
    assert re.search(r"PartitionFilters: \[[^]]*bucket", plan)


def test_restart_finds_new_and_missed_fetches(spark, tables, out_dir):
    tables.add("season_pages", *[season_page(n, "owls", None, "") for n in range(6)])
    pages_df = scan_table(spark, tables.path, "season_pages")
    store = Store(spark, out_dir)
    store.commit(
        done=append(pages_df.filter("fetch_id IN (0, 1, 3)").select("fetch_id"))
    )
    assert rows(store.unlisted("done", pages_df, ["fetch_id"]), "fetch_id") == [
        (2,),
        (4,),
        (5,),
    ]
    store.commit(done=append(pages_df.select("fetch_id")))
    assert store.unlisted("done", pages_df, ["fetch_id"]).isEmpty()
