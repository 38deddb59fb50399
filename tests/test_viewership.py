"""Tests for the viewership jobs using synthetic feeds and pages, including malformed inputs."""

from pathlib import Path

from statline.plans.viewership import jobs
from statline.sources.store import Store
from tests.made_up import day, entry, feed, game, game_page, video
from tests.support import rows


def test_feed_requires_complete_json_on_first_line_with_unique_dates(
    spark, tables, out_dir
):
    entries_json = '[{"matchType": "1"}, {"mid": "m", "matchType": "2", "home_score": "9x", "extra": {}}]'
    bodies = [
        f'{{"2019-01-05": {entries_json}, "2019-01-06": []}}\r\n// saved by hand',
        "{}",
        f'{{"2019-01-05": {entries_json}, "2019-01-05": []}}',
        f'{{"2019-01-05": {entries_json}, "2019-02-30": []}}',
        f'{{"2019-01-05": {entries_json}, "2019-01-06": null}}',
        f'{{"2019-01-05": {entries_json}, "2019-01-06": "none"}}',
        f'{{"2019-01-05": {entries_json},\n"2019-01-06": []}}',
        None,
    ]
    tables.add(
        "schedule_feeds",
        *[feed(n, "2019-04-01", body) for n, body in enumerate(bodies)],
    )
    jobs.schedule_flatten(spark, tables.path, out_dir)
    store = Store(spark, out_dir)
    assert rows(store.read("schedule_csv")) == [
        (0, day("2019-01-05"), 2, 1, "m", None, None, None, None)
    ]
    assert rows(store.read("quarantined_feeds"), "feed_id") == [
        (n,) for n in range(2, len(bodies))
    ]


def test_schedule_upsert_is_idempotent_and_handles_out_of_order_feeds(
    spark, tables, out_dir
):
    newer_feed = feed(
        2,
        "2019-02-01",
        {"2019-01-09": [entry("moved", home="Old"), entry("moved", "3")]},
    )
    older_feed = feed(
        1,
        "2019-01-01",
        {"2019-01-05": [entry("moved", home="Owls"), entry("gone"), entry(None)]},
    )
    for batch in ([newer_feed], [older_feed, feed(3, "2019-03-01", '{"2019-')], []):
        tables.add("schedule_feeds", *batch)
        schedule_df = jobs.schedule_upsert(spark, tables.path, out_dir)
    assert rows(
        schedule_df, "mid", "feed_id", "match_type", "home", "moved", "dropped"
    ) == [
        ("gone", 1, "2", None, False, True),
        ("moved", 2, "3", None, True, False),
    ]
    assert rows(Store(spark, out_dir).read("quarantined_feeds"), "feed_id") == [(3,)]


def test_later_page_without_replays_does_not_override_earlier_views(
    spark, tables, out_dir
):
    entries = [entry("seen"), entry("seen"), entry("unseen"), entry("friendly", "1")]
    tables.add("schedule_feeds", feed(1, "2019-01-01", {"2019-01-05": entries}))
    tables.add(
        "game_pages",
        game_page(1, "seen", video("5")),
        game_page(
            2,
            "seen",
            video("1万"),
            video("1万"),
            video("400"),
            video("?"),
            video("9万", "花絮"),
        ),
        game_page(3, "seen", video("9万", "回放 "), fetched="2019-05-01"),
        game_page(4, "friendly", video("5")),
    )
    jobs.game_viewership(spark, tables.path, out_dir)
    jobs.game_viewership(spark, tables.path, out_dir)
    store = Store(spark, out_dir)
    [csv_dir] = store.folders("viewership_csv")
    csv_text = "".join(file.read_text() for file in Path(csv_dir).glob("*.csv"))
    assert csv_text == "seen,10000,400,6800.0\n"
    assert rows(store.read("games_without_replay"), "mid") == [("unseen",)]


def test_resume_plan_orders_by_date_and_applies_offset(spark, tables, out_dir):
    entries_by_date = {
        "2019-01-06": [entry("c"), entry("friendly", "1"), entry("d")],
        "2019-01-05": [entry("a"), entry(None)],
    }
    tables.add("schedule_feeds", feed(1, "2019-01-01", {"2019-01-01": [entry("old")]}))
    tables.add(
        "schedule_feeds",
        feed(2, "2019-02-01", entries_by_date),
        feed(3, "2019-03-01", None),
    )
    tables.add("game_pages", game_page(1, "c", video("5")), game_page(2, "d"))
    plan_df = jobs.viewership_resume_plan(spark, tables.path, out_dir, offset=1)
    assert rows(plan_df, "seq_no", "mid", "state") == [
        (1, "a", "skipped"),
        (2, None, "no_mid"),
        (3, "c", "done"),
        (4, "d", "to_fetch"),
    ]
    assert rows(Store(spark, out_dir).read("work_list"), "mid") == [("d",)]


def test_feeds_and_result_sheets_are_reconciled_by_game(spark, tables):
    def make_home_entry(mid, home, home_score):
        return entry(
            mid, home=home, visit="Foxes", home_score=home_score, visit_score="0"
        )

    entries = [
        make_home_entry("9", "A", "2"),
        make_home_entry("10", "A", "1"),
        make_home_entry("b", "B", "2"),
        make_home_entry("c", "C", ""),
    ]
    tables.add(
        "schedule_feeds",
        feed(
            1, "2019-02-01", {"2019-01-05": [*entries, make_home_entry("d", "D", "1")]}
        ),
    )
    tables.add(
        "games",
        *[game(n, "2019-01-05", home, "Foxes") for n, home in enumerate("ABCE")],
    )
    assert rows(
        jobs.feed_results_reconcile(spark, tables.path), "home", "mid", "status"
    ) == [
        ("A", "10", "agree"),
        ("B", "b", "score_differs"),
        ("C", "c", "no_score"),
        ("D", "d", "feed_only"),
        ("E", None, "sheet_only"),
    ]
