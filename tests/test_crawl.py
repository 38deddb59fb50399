"""Tests for the crawl jobs using synthetic pages, including deliberately malformed ones."""

import pytest

from statline.plans.crawl import jobs
from statline.plans.posts.files import read_export
from statline.sources.csv_files import ACCOUNT_FIELDS, POST_FIELDS
from statline.sources.keyed import read_keyed
from statline.sources.store import Store
from tests.made_up import (
    SITE,
    account_box,
    at,
    day,
    first_page_body,
    json_body,
    post,
    post_item,
    profile_page,
    search_page,
    season_page,
    team,
    timeline_page,
)
from tests.support import rows, stopped_before_commit

ERROR_PAGE = "<h1>Something went wrong</h1>"


def test_work_list_contains_unfetched_seed_urls(spark, tables, out_dir):
    tables.add("teams", team("É & Co*", "twin"), team("Owls", "twin"), team("Foxes"))
    tables.add("profile_pages", profile_page(1, "twin", None))
    requests = jobs.crawl_request_list(spark, tables.path, out_dir)
    assert rows(requests, "kind", "team_cnt", "landed") == [
        *[("account_search", 1, False)] * 3,
        ("profile", 2, True),
        ("season_search", 2, False),
    ]
    work_list = rows(Store(spark, out_dir).read("work_list"), "url")
    assert len(work_list) == 4
    assert (
        f"{SITE}/search?f=users&vertical=default&q=%C3%89%20%26%20Co%2A&src=typd",
    ) in work_list


def test_each_search_is_matched_or_flagged_for_review(spark, tables, out_dir):
    tables.add("teams", team("Owls"), team("Fox & Co"))
    unverified = account_box("Owls", "/fan", verified=False)
    tables.add(
        "account_searches",
        search_page(
            1,
            "Owls",
            unverified,
            account_box("\n Fox &amp; Co&nbsp;", "/fox"),
            account_box("Owls", "/o"),
        ),
        search_page(
            2,
            "%C3%96wls",
            account_box("Elks", "/e"),
            account_box("OWLS", "/a"),
            account_box("owls", "/b"),
        ),
        search_page(3, "Owls", ERROR_PAGE),
    )
    assert rows(jobs.account_match(spark, tables.path)) == [
        (1, "Owls", 1, "Fox & Co", f"{SITE}/fox", False)
    ]
    same_team_matches = jobs.account_match(spark, tables.path, same_team_only=True)
    assert rows(same_team_matches, "candidate_no", "is_searched_team") == [(2, True)]
    jobs.unmatched_searches(spark, tables.path, out_dir)
    review_list = Store(spark, out_dir).read("review_list")
    assert rows(
        review_list, "search_id", "candidate_cnt", "suggested_name", "distance"
    ) == [
        (2, 3, "OWLS", 1),
        (3, 0, None, None),
    ]


def test_season_harvest_appends_each_fetch_exactly_once(spark, tables, out_dir):
    first_body = first_page_body(
        post_item(None), post_item(1, text=" a,\n<b>b</b>\xa0", likes="1.2千")
    )
    tables.add(
        "season_pages",
        season_page(1, "owls", None, first_body),
        season_page(2, "owls", "A", json_body(post_item(2))[:-9]),
        season_page(3, "owls", None, ERROR_PAGE),
        {**season_page(4, "owls", None, first_body), "url": f"{SITE}/login"},
    )
    with stopped_before_commit(1):
        jobs.season_post_harvest(spark, tables.path, out_dir)
    jobs.season_post_harvest(spark, tables.path, out_dir)
    next_body = json_body(post_item(2), post_item(3), declared=1)
    tables.add(
        "season_pages", season_page(5, "owls", "A", next_body, fetched="2019-04-29")
    )
    posts = jobs.season_post_harvest(spark, tables.path, out_dir)

    assert rows(posts, "fetch_id", "item_no", "post_id") == [(1, 2, "1"), (5, 1, "2")]
    store = Store(spark, out_dir)
    first_day_export = read_export(store, "owls", day("2019-04-28"))
    link = "http://social.example/owls/status/1"
    assert rows(first_day_export, *POST_FIELDS) == [
        ("0", "1", "1.2千", link, "0", "2019-03-01 00:00:00", "Owls", "a, b")
    ]
    assert rows(store.read("quarantine"), "page_id", "item_no", "problem") == [
        (1, 1, "incomplete_item"),
        (2, None, "unreadable_page"),
        (3, None, "unreadable_page"),
        (4, None, "no_account"),
    ]


def test_cursor_walk_handles_cycles_and_frontier_lists_pending_cursors(
    spark, tables, out_dir
):
    edges = [("A", "B"), ("A", "B"), ("B", "A"), ("B", "lost"), ("island", "never")]
    pages = [
        season_page(n, "owls", src, json_body(cursor=dst))
        for n, (src, dst) in enumerate(edges)
    ]
    tables.add(
        "season_pages",
        *pages,
        season_page(7, "owls", None, first_page_body(cursor="A")),
        season_page(8, "owls", "lost", ERROR_PAGE),
        season_page(9, "foxes", "A", json_body(more=False, cursor="ignored")),
    )
    assert rows(jobs.cursor_chain_walk(spark, tables.path)) == [
        ("foxes", "A", None, 1),
        ("owls", "A", 1, 2),
        ("owls", "B", 2, 2),
        ("owls", "island", None, 1),
    ]
    frontier = jobs.season_frontier(spark, tables.path, out_dir)
    assert rows(frontier, "page_cursor", "failed_fetches") == [
        ("lost", 1),
        ("never", 0),
    ]
    assert rows(Store(spark, out_dir).read("work_list"), "next_url") == rows(
        frontier, "next_url"
    )


def test_timeline_crawl_ends_at_first_stop_condition(spark, tables, out_dir):
    recent_body = json_body(post_item(1))
    cutoff_body = json_body(post_item(2, "2019-01-01"))
    crawls = {
        1: [(2, recent_body)],
        2: [(1, recent_body), (1, ERROR_PAGE), (2, None), (3, recent_body)],
        3: [(1, json_body(post_item(2, "2018-01-01"), more=False)), (2, recent_body)],
        4: [(1, recent_body), (2, json_body(post_item(3, None))), (3, recent_body)],
        5: [(0, recent_body), (1, recent_body), (1, cutoff_body), (2, recent_body)],
        6: [(1, recent_body)],
    }
    fetches = [
        (profile_id, *page) for profile_id, pages in crawls.items() for page in pages
    ]
    tables.add(
        "timeline_pages", *[timeline_page(n, *fetch) for n, fetch in enumerate(fetches)]
    )
    tables.add(
        "profile_pages",
        *[profile_page(n, "owls", "Owls", post_item(9)) for n in range(1, 6)],
    )
    tables.add(
        "profile_pages", profile_page(6, "owls", "Owls", post_item(None), post_item(9))
    )
    frontier = jobs.timeline_frontier(spark, tables.path, out_dir)
    assert rows(frontier, "profile_id", "state", "page_cnt", "last_post_id") == [
        (1, "open", 0, "9"),
        (2, "open", 1, "1"),
        (3, "exhausted", 1, "2"),
        (4, "empty", 2, "1"),
        (5, "cutoff", 1, "2"),
    ]
    assert rows(Store(spark, out_dir).read("work_list"), "profile_id") == [(1,), (2,)]


def test_open_crawl_resumes_from_previous_run(spark, tables, out_dir):
    def run_harvest():
        return jobs.listed_account_harvest(
            spark,
            tables.path,
            out_dir,
            accounts=[f"{SITE}/owls"],
            cutoff=day("2019-02-15"),
        )

    tables.add(
        "profile_pages",
        profile_page(1, "owls", " Owls", post_item(9), followers=12),
        profile_page(2, "foxes", "Foxes", post_item(8)),
    )
    tables.add(
        "timeline_pages",
        timeline_page(1, 1, 1, json_body(post_item(7))),
        timeline_page(2, 1, 2, ERROR_PAGE),
    )
    assert rows(run_harvest(), "page_no", "post_id") == [(0, "9"), (1, "7")]
    tables.add(
        "timeline_pages",
        timeline_page(3, 1, 2, json_body(post_item(6), post_item(5, "2019-02-01"))),
        timeline_page(4, 1, 3, json_body(post_item(4))),
    )
    run_harvest()
    assert rows(run_harvest(), "page_no", "post_id") == [
        (0, "9"),
        (1, "7"),
        (2, "5"),
        (2, "6"),
    ]
    store = Store(spark, out_dir)
    assert (
        rows(read_export(store), "account", "run_day")
        == [("owls", day("2019-04-30"))] * 4
    )
    assert rows(store.read("account_files"), *ACCOUNT_FIELDS) == [
        (12, f"{SITE}/owls", " Owls", None)
    ]
    quarantined = read_keyed(store, "quarantine")
    assert rows(quarantined) == [(1, "timeline_pages", 2, None, "unreadable_page")]


def test_official_harvest_reports_unmatched_searches(spark, tables, out_dir):
    tables.add("teams", team("Owls"), team("Foxes", "foxes"))
    tables.add(
        "account_searches",
        search_page(1, "Owls", account_box("Owls", "/owls")),
        search_page(2, "Foxes"),
    )
    tables.add(
        "profile_pages",
        *[
            profile_page(n, handle, handle, post_item(n))
            for n, handle in enumerate(["owls", "foxes"])
        ],
    )
    posts = jobs.official_account_harvest(spark, tables.path, out_dir)
    assert rows(posts, "link") == [(f"{SITE}/owls/status/0",)]
    assert rows(Store(spark, out_dir).read("review_list"), "searched_name") == [
        ("Foxes",)
    ]


def test_orphan_page_is_reported_and_its_posts_retained(spark, tables, out_dir):
    tables.add(
        "timeline_pages",
        timeline_page(1, 7, 1, json_body(post_item(1), post_item(2, None), declared=5)),
    )
    posts = jobs.timeline_post_extract(spark, tables.path, out_dir)
    assert rows(posts, "post_id", "account_name", "link") == [("1", None, None)]
    store = Store(spark, out_dir)
    assert rows(store.read("orphan_pages")) == [(1, 7, 1)]
    assert rows(store.read("quarantine"), "item_no", "problem") == [
        (2, "incomplete_item")
    ]


def test_account_stats_are_appended_exactly_once_by_run_day(spark, tables, out_dir):
    tables.add(
        "profile_pages",
        profile_page(1, "owls", "Owls", followers="1.2万"),
        profile_page(2, "owls", None),
    )
    jobs.account_stats_harvest(spark, tables.path, out_dir)
    tables.add(
        "profile_pages",
        profile_page(3, "owls", "Owls", followers=7, fetched="2020-04-30"),
    )
    stats = jobs.account_stats_harvest(spark, tables.path, out_dir)
    assert rows(stats, "profile_id", "followers_cnt", "run_stamp") == [
        (1, None, "3004"),
        (3, 7, "3004"),
    ]
    store = Store(spark, out_dir)
    assert rows(store.read("account_files"), "run_day") == [
        (day("2019-04-30"),),
        (day("2020-04-30"),),
    ]
    assert rows(store.read("quarantine"), "profile_id") == [(2,)]


def test_name_history_merges_new_and_late_arriving_fetches(spark, tables, out_dir):
    def merge_fetches(*fetches):
        pages = [
            profile_page(n, "owls", name, fetched=f"2019-01-0{date}")
            for n, date, name in fetches
        ]
        tables.add("profile_pages", *pages)
        history = jobs.account_name_history(spark, tables.path, out_dir)
        return rows(history, "version_no", "account_name", "valid_to", "fetch_cnt")

    assert merge_fetches((1, 1, "Owls"), (2, 3, " Owls ")) == [(1, "Owls", None, 2)]
    assert merge_fetches((3, 5, "OWLS"), (4, 2, "Night Owls")) == [
        (1, "Owls", at("2019-01-02"), 1),
        (2, "Night Owls", at("2019-01-03"), 1),
        (3, "Owls", at("2019-01-05"), 1),
        (4, "OWLS", None, 1),
    ]
    assert merge_fetches((5, 2, "Owls")) == [
        (1, "Owls", at("2019-01-05"), 3),
        (2, "OWLS", None, 1),
    ]


@pytest.mark.parametrize("minutes_apart", [0, 25])
def test_refresh_cursor_is_last_post_id_of_previous_page(spark, tables, minutes_apart):
    times = [
        f"2019-01-05 {n * minutes_apart // 60:02d}:{n * minutes_apart % 60:02d}:00"
        for n in range(7)
    ]
    tables.add("posts", *[post("owls", n, time) for n, time in enumerate(times)])
    plan = jobs.refresh_cursor_plan(spark, tables.path, page_size=3)
    assert rows(plan, "page_no", "post_cnt", "last_post_id", "max_position") == [
        (1, 3, "4", None),
        (2, 3, "1", "4"),
        (3, 1, "0", "1"),
    ]


def test_roster_audit_uses_latest_page_with_account_name(spark, tables):
    profiles = {
        "current": (" Name ", 104),
        "stale": ("Name", 106),
        "renamed": ("New", 100),
    }
    handles = [*profiles, "no_page", None]
    roster = [
        team(handle or "no_link", handle, account_name="Name", follower_cnt=100)
        for handle in handles
    ]
    pages = [
        profile_page(n, handle, name, followers=followers)
        for n, (handle, (name, followers)) in enumerate(profiles.items())
    ]
    tables.add("teams", *roster)
    tables.add(
        "profile_pages", *pages, profile_page(9, "current", None, fetched="2019-05-01")
    )
    audit = rows(jobs.roster_profile_audit(spark, tables.path), "team_name", "status")
    assert [name == status for name, status in audit] == [True] * 5


def test_account_list_can_replace_roster(spark, tables, tmp_path):
    accounts_path = tmp_path / "accounts.csv"
    accounts_path.write_text("owls,The Owls\n")
    requests = jobs.crawl_request_list(
        spark, tables.path, account_list=str(accounts_path)
    )
    urls = dict(rows(requests, "kind", "url"))
    assert urls["profile"] == f"{SITE}/owls"
    assert "q=The%20Owls&" in urls["account_search"]
    assert "from%3Aowls%20" in urls["season_search"]
