"""Test jobs from ingestion to analysis on synthetic pages and files, including malformed ones."""

import csv
from functools import partial
from pathlib import Path
from unittest.mock import PropertyMock, patch

import pytest
from pyspark.sql import Observation

from statline.plans.crawl import harvest, profiles, timelines
from statline.plans.crawl.jobs import (
    listed_account_harvest,
    markup_drift,
    official_account_harvest,
    roster_refresh,
)
from statline.plans.engagement.jobs import (
    daily_engagement,
    harvest_files_engagement,
    repost_sources,
)
from statline.plans.games.jobs import result_sheets_intake
from statline.plans.posts import archive
from statline.plans.posts.gate import RejectedDeliveryError
from statline.plans.posts.jobs import (
    export_compaction,
    post_delivery_gate,
    post_files_export,
)
from statline.sources.store import Store, replace_parts
from tests.made_up import (
    SITE,
    account_box,
    at,
    calendar_line,
    day,
    json_body,
    post,
    post_item,
    profile_page,
    search_page,
    season_page,
    team,
    timeline_page,
    write_files,
)
from tests.support import assert_same_rows, rows, count_rows_read, stopped_before_commit


def test_engagement_deduplicates_posts_exported_by_overlapping_harvests(
    spark, tables, out_dir
):
    tables.add("teams", team("Owls", "owls"))
    tables.add("calendars", calendar_line("game", "2-Mar-19", 1))
    tables.add("account_searches", search_page(1, "Owls", account_box("Owls", "/owls")))
    tables.add(
        "profile_pages", profile_page(1, "owls", "The Owls", post_item(1, likes="1千"))
    )
    tables.add(
        "timeline_pages", timeline_page(1, 1, 1, json_body(post_item(2, likes="?")))
    )
    tables.add(
        "season_pages",
        season_page(
            1,
            "owls",
            "A",
            json_body(post_item(1, likes="999"), post_item(2, likes="4")),
        ),
        season_page(2, "strays", "A", json_body(post_item(3))),
    )
    columns = ["day", "like_avg", "tweets_cnt", "has_game", "record_cnt"]
    expected = [
        (day("2019-03-01"), 502, 2, 0, 6),
        (day("2019-03-02"), None, None, 502, 0),
    ]
    assert (
        rows(harvest_files_engagement(spark, tables.path, out_dir), *columns)
        == expected
    )
    assert rows(Store(spark, out_dir).read("unmatched_accounts"), "account") == [
        ("strays",)
    ]
    tables.add("season_pages", season_page(3, "owls", "B", json_body(post_item(4))))
    analysis_only_df = harvest_files_engagement(
        spark, tables.path, out_dir, analysis_only=True
    )
    assert rows(analysis_only_df, *columns) == expected


def test_timeline_harvests_parse_pages_once_and_match_standalone_runs(
    spark, tables, out_dir
):
    # Owls appear in both the search results and the account list, Foxes only in the search
    # results, and Elks only in the account list.
    tables.add("teams", team("Owls", "owls"), team("Foxes"), team("Elks", "elks"))
    tables.add(
        "account_searches",
        search_page(1, "Owls", account_box("Owls", "/owls")),
        search_page(2, "Foxes", account_box("Foxes", "/foxes")),
    )
    handles = ["owls", "foxes", "elks", "strays"]
    profile_rows = [
        profile_page(n, handle, handle, post_item(n))
        for n, handle in enumerate(handles)
    ]
    tables.add(
        "profile_pages",
        *profile_rows,
        profile_rows[0],
        profile_rows[1] | {"profile_id": 4, "html": None},
    )
    bodies = [json_body(post_item(handle), post_item(None)) for handle in handles]
    pages = [timeline_page(n, n, 1, body) for n, body in enumerate(bodies)]
    edge_case_pages = [
        pages[0],
        pages[2] | {"fetch_id": 1},
        pages[3] | {"profile_id": None},
    ]
    tables.add("timeline_pages", *pages, *edge_case_pages, timeline_page(5, 2, 2, None))

    with (
        patch.object(
            profiles, "with_first_post", wraps=profiles.with_first_post
        ) as first_post_spy,
        patch.object(
            timelines, "page_items", wraps=timelines.page_items
        ) as page_items_spy,
    ):
        harvest_files_engagement(spark, tables.path, out_dir)
    assert (first_post_spy.call_count, page_items_spy.call_count) == (1, 1)
    for name, job in (
        ("official", official_account_harvest),
        ("listed", listed_account_harvest),
    ):
        job(spark, tables.path, f"{out_dir}-{name}")
        combined = Store(spark, f"{out_dir}/{name}")
        standalone = Store(spark, f"{out_dir}-{name}")
        assert combined.tables == standalone.tables
        for table in standalone.tables:
            assert_same_rows(combined.read(table), standalone.read(table))


def test_page_arriving_between_two_harvests_is_exported_once_by_each(
    spark, tables, out_dir
):
    tables.add("teams", team("Owls", "owls"))
    tables.add("profile_pages", profile_page(1, "owls", "Owls", post_item("a")))
    output_dirs = [f"{out_dir}/first", f"{out_dir}/second"]
    run_first, run_second = [
        partial(listed_account_harvest, spark, tables.path, path)
        for path in output_dirs
    ]

    def add_page_and_run_second(**options):
        tables.add("timeline_pages", timeline_page(1, 1, 1, json_body(post_item("b"))))
        run_second(**options)

    harvest.with_one_parse(run_first, add_page_and_run_second)
    harvest.with_one_parse(run_first, run_second)
    for output_dir in output_dirs:
        assert rows(Store(spark, output_dir).read("post_files"), "post_id") == [
            ("a",),
            ("b",),
        ]


def test_roster_refresh_uses_latest_values_and_feeds_downstream_jobs(
    spark, tables, out_dir
):
    unchanged_team = team("Foxes", "new", account_name="FOXES", follower_cnt=3) | {
        "link": None
    }
    tables.add(
        "teams",
        team("Owls", "old", follower_cnt=9),
        unchanged_team,
        team("Elks"),
        team("Voles", "v"),
    )
    tables.add(
        "account_searches",
        search_page(1, "Owls", account_box("Owls", "/stale")),
        search_page(2, "Owls", account_box("Owls", "/new")),
        search_page(3, "Elks", account_box("Owls", "/wrong")),
        search_page(4, "Voles", account_box("Voles", "/voles")),
    )
    tables.add(
        "profile_pages",
        profile_page(1, "new", "First", followers=5, fetched="2019-01-01"),
        profile_page(2, "new", " Owls\u3000"),
        profile_page(3, "new", None, followers=7, fetched="2019-05-01"),
    )
    refreshed_df = roster_refresh(spark, tables.path, out_dir)
    assert rows(
        refreshed_df, "team_name", "account_name", "link", "follower_cnt", "changed"
    ) == [
        ("Elks", None, None, None, ""),
        ("Foxes", "FOXES", None, 3, ""),
        ("Owls", "Owls", f"{SITE}/new", 5, "account_name,team_id,link,follower_cnt"),
        ("Voles", None, f"{SITE}/voles", None, "team_id,link"),
    ]
    assert rows(refreshed_df, "stats_at")[-1] == (at("2019-04-30"),)
    assert rows(Store(spark, out_dir).read("unusable_handles")) == [
        ("Elks", None, "missing"),
        ("Foxes", "new", "shared"),
        ("Owls", "new", "shared"),
    ]
    tables.add("posts", post("voles", 1, "2019-01-01 10:00:00"))
    engagement_df = daily_engagement(
        spark, tables.path, roster_csv=f"{out_dir}/roster_csv"
    )
    assert rows(engagement_df, "team_name") == [("Voles",)]


def test_intake_uses_per_file_headers_and_quarantines_invalid_sheets(
    spark, tables, out_dir
):
    sheets = {
        "odd.csv": "\ufeffId,Date,Start,Visitor/Neutral,PTS,Home/Neutral,PTS,Attend.,Notes\r\n"
        '2,2019-01-02,8pm,Owls,3,Foxes,2,"1,000","two\nlines"\r\n'
        "1,2019-01-01,,Foxes,,Owls,2,1000\r\n",
        "even.csv": "Attend.,Home/Neutral,Visitor/Neutral,Id,PTS,PTS,Date\n"
        "n/a,Owls,Foxes,3,9,1,2019-02-01",
        "bare.csv": "Attend.,Home/Neutral,Visitor/Neutral,Id,PTS,PTS,Date\n",
        "short.csv": "Attend.,Home/Neutral,Visitor/Neutral,Id,PTS,Date\n"
        "5,Owls,Foxes,4,1,2019-02-02\n",
    }
    write_files(Path(tables.path, "result_sheets/league_id=4"), sheets)
    tables.add("teams", team("Owls"), team("Foxes"))
    summaries = rows(result_sheets_intake(spark, tables.path, out_dir, index=True))
    assert [(Path(row[0]).stem, *row[1:]) for row in summaries] == [
        ("bare", None, 0, 0, None, None, None),
        ("even", None, 1, 0, None, None, None),
        ("odd", None, 2, 1, 1_000, "Owls", "Foxes"),
        ("short", "PTS", 1, None, None, None, None),
    ]
    store = Store(spark, out_dir)
    games = rows(store.read("games"), "game_id", "league_id", "visitor_pts")
    assert games == [(1, 4, None), (2, 4, 3), (3, 4, 9)]
    assert rows(store.read("quarantined_sheets"), "missing_column") == [("PTS",)]
    [stats_file] = Path(out_dir, "season_stats_csv").glob("*.csv")
    csv_rows = [
        record[:2] for record in csv.reader(stats_file.read_text().splitlines())
    ]
    assert csv_rows == [["", "team_name"], ["0", "Foxes"], ["1", "Owls"]]


def test_delivery_validation_accepts_or_rejects_entire_files(
    spark, tables, tmp_path, out_dir
):
    valid_line = "1,7,2万,,3,2019-01-05 12:00:00,,\n"
    files = {
        "1/notes.csv": "cut,off\n",
        "2/strays Tweets.csv": valid_line,
        "3/foxes Tweets.csv": valid_line,
        "4/owls Tweets.csv": "\n",
        "0/owls Tweets.csv": f"{valid_line}\n1,8,lots,,,soon,,\n{valid_line[:-2]}\n",
        "5/owls Tweets.csv": valid_line * 2,
    }
    write_files(tmp_path / "in", files)
    tables.add("teams", team("Owls", "owls"), team("Foxes", "foxes"))
    calendar_rows = [
        calendar_line(sheet, "1-Jan-19", None) for sheet in ("game", "win")
    ]
    tables.add(
        "calendars", *calendar_rows, calendar_line("game", "1-Jan-19", 1, "Foxes")
    )

    def validate_delivery(**options):
        return post_delivery_gate(
            spark, tables.path, out_dir, f"{tmp_path}/in", **options
        )

    assert [row[1:] for row in rows(validate_delivery())] == [
        ("owls", 3, 2, 2, "liked_cnt", "bad_record"),
        (None, 1, 1, 1, "fields", "misnamed"),
        ("strays", 1, 0, None, None, "no_team"),
        ("foxes", 1, 0, None, None, "no_calendar"),
        ("owls", 0, 0, None, None, "empty"),
        ("owls", 2, 0, None, None, "accepted"),
    ]
    assert rows(Store(spark, out_dir).read("rejected_files"), "csv_text")[-1] == (
        "cut,off\n",
    )
    with pytest.raises(
        RejectedDeliveryError, match="0/owls Tweets.csv.*record 2 .* 'lots'"
    ):
        validate_delivery(strict=True)
    write_files(tmp_path / "in", {"0/owls Tweets.csv": valid_line})
    validate_delivery()
    assert (
        rows(Store(spark, out_dir).read("accepted_posts"), "liked_cnt")
        == [(20_000,)] * 3
    )


def test_compaction_deduplicates_and_rewrites_only_affected_partitions(
    spark, tables, out_dir
):
    march, april = (
        post("owls", 1, None, scraped=f"2019-0{n}-01", txt="赢,\n") for n in (3, 4)
    )
    tables.add(
        "posts", march, march | {"tweeter": ""}, march | {"liked_cnt": "?"}, april
    )
    export_compaction(spark, tables.path, out_dir)
    old_partitions = Store(spark, out_dir).parts("archive")

    tables.add("posts", april, april | {"scraped_at": at("2019-04-02")})
    with stopped_before_commit(2):
        export_compaction(spark, tables.path, out_dir)
    assert Store(spark, out_dir).read("archive").count() == 3
    expected = [
        ("owls", day("2019-03-01"), 2, 1, 1, 6, 1),
        ("owls", day("2019-04-01"), 2, 2, 1, 6, 1),
    ]
    for _ in range(2):
        assert rows(export_compaction(spark, tables.path, out_dir)) == expected
    new_partitions = Store(spark, out_dir).parts("archive")
    assert [
        new_partitions[month] == old_partitions[month]
        for month in sorted(new_partitions)
    ] == [True, False]


def test_compaction_scans_export_and_archive_once_each(spark, tables, out_dir):
    tables.add("posts", *[post("owls", n, None) for n in range(100)])
    post_files_export(spark, tables.path, out_dir)
    rows_read_before = count_rows_read(spark)
    assert rows(
        export_compaction(spark, tables.path, export_dir=out_dir), "record_cnt"
    ) == [(100,)]
    assert count_rows_read(spark) - rows_read_before == 100 + 100 + 1


def test_archive_with_missing_records_is_not_published(spark, tables, out_dir):
    tables.add(
        "posts", post("owls", 1, None), post("owls", 2, None, scraped="2019-04-01")
    )
    for predicate in ("post_id = '1'", "false"):

        def lossy_replace_parts(df, *args, predicate=predicate):
            return replace_parts(df.filter(predicate), *args)

        with (
            patch.object(archive, "replace_parts", lossy_replace_parts),
            pytest.raises(archive.ArchiveMismatchError),
        ):
            export_compaction(spark, tables.path, out_dir)
        assert "archive" not in Store(spark, out_dir)


def test_archive_validation_tolerates_double_counting_from_task_retries(
    spark, tables, out_dir
):
    class DoubleCountingObservation(Observation):
        get = PropertyMock(return_value={"2019-03-01": 2, "all": 2})

    tables.add("posts", post("owls", 1, None))
    with patch.object(archive, "Observation", DoubleCountingObservation):
        assert rows(export_compaction(spark, tables.path, out_dir), "record_cnt") == [
            (1,)
        ]


def test_compaction_handles_empty_export_and_null_keys(spark, tables, out_dir):
    assert rows(export_compaction(spark, tables.path, out_dir)) == []
    null_key_post = post(None, 1, None) | {"post_id": None}
    tables.add(
        "posts",
        null_key_post,
        null_key_post,
        post("owls", 1, None) | {"scraped_at": None},
    )
    assert rows(export_compaction(spark, tables.path, out_dir)) == [
        ("", day("2019-03-01"), 1, 1, 1, 0, 1)
    ]


def test_posts_under_current_or_former_display_names_are_not_reposts(spark, tables):
    tables.add("teams", team("Owls", "owls", account_name=" Owls "))
    tables.add(
        "profile_pages",
        profile_page(1, "owls", "Old Owls"),
        profile_page(2, "x", "League"),
    )
    authors = [("Owls", 1), ("Old Owls\xa0", 3), ("League", 4), ("owls", "?"), (" ", 2)]
    tables.add(
        "posts",
        *[post("owls", name, None, likes, tweeter=name) for name, likes in authors],
    )
    tables.add("posts", post("owls", " ", None, 9, "2019-01-01", tweeter="Owls"))
    assert rows(repost_sources(spark, tables.path)) == [
        ("Owls", "own", None, 2, 4, 2, 0.4),
        ("Owls", "repost", "League", 1, 4, 4, 0.4),
        ("Owls", "repost", "owls", 1, 0, None, 0),
        ("Owls", "unknown", None, 1, 2, 2, 0.2),
    ]


def test_markup_drift_does_not_zero_fill_and_uses_all_prior_days_as_baseline(
    spark, tables
):
    items_by_date = {
        "2019-04-01": [post_item(1, likes="5", text=" "), post_item(2, likes="1,204")],
        "2019-04-02": [post_item(None, None)] * 2,
        "2019-04-09": [post_item(3, likes="2万", text="a")],
    }
    pages = [
        timeline_page(n, 1, 1, json_body(*items), date)
        for n, (date, items) in enumerate(items_by_date.items())
    ]
    tables.add("timeline_pages", *pages, timeline_page(9, 1, 1, None, "2019-04-03"))
    drift_rows = rows(markup_drift(spark, tables.path))
    assert len(drift_rows) == 3 * 7
    assert [row[3:] for row in drift_rows if row[2] == "likes"] == [
        (2, 0, 1, 0.5, None),
        (2, 2, 0, 1, 0.5),
        (1, 0, 0, 0, 0.75),
    ]
    assert [row[4] for row in drift_rows if row[2] == "text"] == [1, 2, 0]
