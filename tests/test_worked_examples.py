"""Report tests with hand-computed expected results, covering ties, nulls and window boundaries."""

from datetime import timedelta

import pytest

from statline.plans.crawl import jobs as crawl
from statline.plans.engagement import jobs as engagement
from statline.plans.games import jobs as games
from statline.plans.marts import jobs as marts
from statline.plans.viewership import jobs as viewership
from tests.made_up import (
    at,
    calendar_line,
    day,
    entry,
    feed,
    first_page_body,
    game,
    game_page,
    json_body,
    post,
    post_item,
    profile_page,
    search_page,
    season_page,
    team,
    timeline_page,
    video,
)
from tests.support import rows


@pytest.fixture
def run(spark, tables):
    """Seed two teams in one league and one in another; return a job runner for the test tables."""
    tables.add(
        "teams",
        team("Owls", "owls"),
        team("Foxes", "foxes"),
        team("Elks", "elks", league_id=2),
    )
    return lambda job, *columns: rows(job(spark, tables.path), *columns)


def january_timestamp(day_of_month: int, time: str = "12:00:00") -> str:
    return f"2019-01-{day_of_month:02d} {time}"


def test_chart_series_preserves_nulls_and_labels_every_fourteenth_row(tables, run):
    dates = [str(day("2019-01-01") + timedelta(days=2 * n)) for n in range(15)]
    likes = [10, 20, 30, 40, 50, 60, "?", *[5] * 8]
    tables.add(
        "posts", *[post("owls", n, f"{dates[n]} 00:00:00", likes[n]) for n in range(15)]
    )
    tables.add(
        "calendars",
        calendar_line("win", "1-Jan-19", 1),
        calendar_line("win", "3-Jan-19", -1),
    )
    expected_moving_avg = [*[None] * 4, 30, 40, *[None] * 5, 5, 5, 5, 5]
    assert run(engagement.engagement_chart_series) == [
        (
            "owls",
            "Owls",
            15,
            dates,
            [60, 20, *[0] * 13],
            expected_moving_avg,
            ["2019-01-01", "2019-01-29"],
        )
    ]


def test_outcome_lift_uses_off_days_as_baseline(tables, run):
    day_like_pairs = [(1, 30), (1, "?"), (2, 5), (3, 20), (4, 5), (5, 15)]
    tables.add(
        "posts",
        *[
            post("owls", n, january_timestamp(d), likes)
            for n, (d, likes) in enumerate(day_like_pairs)
        ],
    )
    tables.add("posts", post("foxes", 1, january_timestamp(1), 0))
    calendar_entries = [
        ("win", 1, 1),
        ("win", 2, -1),
        ("game", 2, 1),
        ("game", 3, 1),
        ("game", 4, None),
    ]
    tables.add(
        "calendars",
        *[
            calendar_line(sheet, f"{d}-Jan-19", flag)
            for sheet, d, flag in calendar_entries
        ],
    )
    assert run(engagement.game_outcome_lift) == [
        ("Foxes", "off", 1, 1, 0, 0, 0, None),
        ("Owls", "game", 1, 1, 20, 0, 0, 2),
        ("Owls", "loss", 1, 1, 5, 0, 0, 0.5),
        ("Owls", "off", 2, 2, 10, 0, 0, 1),
        ("Owls", "win", 1, 2, 30, 0, 0, 3),
    ]


def test_rollup_sums_posts_and_counts_distinct_days(tables, run):
    tables.add(
        "posts",
        post("owls", 1, january_timestamp(31, "23:59:59"), 4),
        post("owls", 2, "2019-02-01 00:00:00", "?"),
        post("foxes", 1, january_timestamp(31), 8),
        post("stranger", 1, january_timestamp(31), 99),
    )
    assert run(engagement.engagement_rollup) == [
        ("all", None, None, None, 3, 2, 12, 0, 0, 6, 8),
        ("league", 1, None, None, 3, 2, 12, 0, 0, 6, 8),
        ("team", 1, "Foxes", None, 1, 1, 8, 0, 0, 8, 8),
        ("team", 1, "Owls", None, 2, 2, 4, 0, 0, 4, 4),
        ("team_month", 1, "Foxes", day("2019-01-01"), 1, 1, 8, 0, 0, 8, 8),
        ("team_month", 1, "Owls", day("2019-01-01"), 1, 1, 4, 0, 0, 4, 4),
        ("team_month", 1, "Owls", day("2019-02-01"), 1, 1, None, 0, 0, None, None),
    ]


def test_hourly_engagement_starts_week_on_monday_and_interpolates_median(tables, run):
    sunday_posts = [
        post("owls", likes, january_timestamp(6, "23:59:59"), likes)
        for likes in (1, 2, 10, "?")
    ]
    tables.add(
        "posts", *sunday_posts, post("foxes", 1, january_timestamp(13, "23:00:00"), 3)
    )
    tables.add("posts", post("elks", 1, january_timestamp(7, "00:00:00"), None))
    assert run(engagement.engagement_by_hour) == [
        (1, 7, 23, 5, 2, 4, 2.5),
        (2, 1, 0, 1, 1, None, None),
    ]


def test_hashtags_are_deduplicated_per_post_using_latest_scrape(tables, run):
    tables.add(
        "posts",
        post("owls", 1, None, 4, txt="#Go #GO! a#b_2 # ##赢"),
        post("owls", 1, None, 99, "2019-01-01", txt="#stale"),
        post("foxes", 1, None, "?", txt="#go"),
        post("foxes", 2, None, 7),
    )
    assert run(engagement.hashtag_engagement) == [
        (1, "b_2", 1, 1, 4, 4),
        (1, "go", 2, 2, 4, 4),
        (1, "赢", 1, 1, 4, 4),
    ]


def test_spike_exceeds_5x_median_and_requires_five_days_in_two_week_window(tables, run):
    for account, start_offset, peak_likes in [
        ("owls", 1, 76),
        ("level", 1, 75),
        ("early", 0, 999),
    ]:
        baseline_days = [start_offset + 1, 3, 4, 5, 15]
        baseline_posts = [
            post(account, f"u{n}", january_timestamp(d), 10 * (n + 1))
            for n, d in enumerate(baseline_days)
        ]
        tables.add(
            "posts",
            *baseline_posts,
            *[post(account, n, january_timestamp(16), peak_likes) for n in (9, 10)],
        )
    assert run(engagement.engagement_spikes) == [
        ("owls", day("2019-01-16"), 152, 30, 5, "10")
    ]


def test_like_growth_compares_consecutive_valid_scrapes(tables, run):
    scrapes = [
        (1, "11:59:59", 5),
        (1, "12:00:00", 0),
        (2, "11:59:59", 8),
        (2, "11:59:59", 8),
    ]
    scrapes += [(2, "12:00:00", 10), (3, "12:00:00", "?"), (4, "12:00:00", 9)]
    tables.add(
        "posts",
        *[
            post("owls", 1, january_timestamp(1), likes, january_timestamp(d, time))
            for d, time, likes in scrapes
        ],
    )
    assert run(engagement.like_growth_by_age) == [
        (0, 2, 2, 0, 8, 18, 2.25),
        (1, 1, 0, 1, 10, 9, 0.9),
    ]


def test_likes_are_normalized_by_follower_count_as_of_post_time(tables, run):
    follower_snapshots = [(1, 100, 5), (2, 200, 5), (3, 0, 6), (4, 1, 9)]
    tables.add(
        "profile_pages",
        *[
            profile_page(
                n, "owls", "O", followers=follower_count, fetched=january_timestamp(d)
            )
            for n, follower_count, d in follower_snapshots
        ],
    )
    post_times = [
        january_timestamp(5, "11:59:59"),
        january_timestamp(5),
        january_timestamp(7),
    ]
    tables.add(
        "posts", *[post("owls", n, time, 10 * n) for n, time in enumerate(post_times)]
    )
    tables.add("posts", post("foxes", 1, january_timestamp(7), 3))
    assert run(engagement.engagement_per_follower) == [
        ("foxes", day("2019-01-01"), 1, 0, None),
        ("owls", day("2019-01-01"), 3, 2, 75),
    ]


def test_engagement_from_search_pages_counts_every_fetch(tables, run):
    items = [post_item(1, likes="1.2千"), post_item(2), post_item(None, likes="9")]
    tables.add(
        "season_pages",
        season_page(1, "owls", None, first_page_body(*items)),
        season_page(
            2, "owls", "A", json_body(post_item(1, likes="300"), items[0], declared=1)
        ),
    )
    actual = run(
        engagement.season_search_engagement,
        "day",
        "like_avg",
        "liked_max",
        "tweets_cnt",
    )
    assert actual == [(day("2019-03-01"), 500, 1_200, 3)]


def test_coverage_includes_start_excludes_end_and_reports_earliest_longest_gap(
    tables, run
):
    dates = [
        "2018-10-12",
        "2018-10-13",
        "2019-01-11",
        "2019-01-12",
        "2019-04-12",
        "2019-04-13",
    ]
    tables.add("posts", *[post("owls", date, f"{date} 00:00:00") for date in dates])
    tables.add("posts", post("mute", 1, "soon"))
    assert run(crawl.season_window_coverage) == [
        ("mute", 0, 0, 1, 0, 182, day("2018-10-13")),
        ("owls", 4, 2, 0, 4, 89, day("2018-10-14")),
    ]


def test_url_is_resolved_by_successful_fetch_on_any_day(tables, run):
    tables.add(
        "game_pages",
        *[game_page(n, mid) for n, mid in enumerate(["mended", "lost", "lost"])],
        game_page(3, "mended", video("1"), fetched="2019-05-01"),
    )
    tables.add("account_searches", search_page(1, "Owls"))
    tables.add(
        "season_pages",
        season_page(1, "owls", None, first_page_body()),
        season_page(2, "owls", "A", json_body()),
    )
    assert run(crawl.crawl_health) == [
        ("account_searches", day("2018-10-08"), 1, 0, 1, 1),
        ("game_pages", day("2019-04-30"), 3, 0, 2, 1),
        ("game_pages", day("2019-05-01"), 1, 1, 1, 0),
        ("season_pages", day("2019-04-28"), 2, 1, 2, 1),
    ]


def test_crawl_sources_are_compared_within_overlapping_time_range(tables, run):
    season_items = [
        post_item(1),
        post_item(1),
        post_item(2, "2019-01-01"),
        post_item(3, "2019-04-13"),
    ]
    timeline_items = [
        post_item(1),
        post_item(4),
        post_item(5),
        post_item(6, "2018-12-31 23:59:59"),
    ]
    tables.add("season_pages", season_page(1, "owls", "A", json_body(*season_items)))
    tables.add("profile_pages", profile_page(1, "owls", "Owls"))
    tables.add(
        "timeline_pages",
        *[timeline_page(n, n, 1, json_body(*timeline_items)) for n in (1, 2)],
    )
    assert run(crawl.crawl_source_overlap) == [("owls", 1, 1, 2)]


def test_audit_reports_only_mismatches_between_calendar_and_results(tables, run):
    tables.add(
        "games",
        game(1, january_timestamp(1), "Owls", "Foxes", (2, 2)),
        game(2, january_timestamp(1), "Elks", "Owls"),
    )
    calendar_entries = [("game", 1, 2), ("win", 1, 3), ("win", 2, -1), ("game", 3, 0)]
    tables.add(
        "calendars",
        *[
            calendar_line(sheet, f"{d}-Jan-19", flag)
            for sheet, d, flag in calendar_entries
        ],
    )
    assert run(games.calendar_results_audit) == [
        ("Elks", day("2019-01-01"), 1, 0, 1, 0),
        ("Foxes", day("2019-01-01"), 1, 0, -1, 0),
        ("Owls", day("2019-01-02"), 0, 0, 0, -1),
    ]


def test_visitor_is_excluded_from_its_own_attendance_baseline(tables, run):
    visitor_attendance = [
        ("Foxes", "1,000"),
        ("Foxes", "3,000"),
        ("Elks", "500"),
        ("Voles", "0"),
    ]
    home_games = [
        game(n, january_timestamp(n + 1), "Owls", visitor, attendance=attendance)
        for n, (visitor, attendance) in enumerate(visitor_attendance)
    ]
    tables.add(
        "games",
        *home_games,
        game(9, january_timestamp(9), "Elks", "Foxes", attendance="7"),
    )
    assert run(games.visitor_draw) == [
        (1, "Elks", 1, 1, 500, 2_000, 0.25),
        (1, "Foxes", 2, 1, 2_000, 500, 4),
    ]


@pytest.fixture
def watched(tables):
    """Seed viewership for two Owls-Foxes games and one game whose latest entry has no home team."""
    close_game = {
        "home": "Owls",
        "visit": "Foxes",
        "home_score": "90",
        "visit_score": "91",
    }
    blowout_game = {**close_game, "home_score": "120", "visit_score": "80"}
    entries_by_date = {
        "2019-01-01": [entry("9", **close_game)],
        "2019-01-02": [entry("10", **blowout_game)],
    }
    tables.add(
        "schedule_feeds",
        feed(
            1,
            "2019-01-01",
            {
                **entries_by_date,
                "2019-01-03": [entry("x", home="Elks", home_score="7")],
            },
        ),
        feed(
            2,
            "2019-02-01",
            {"2019-01-04": [entry("x", "1", visit="Owls", visit_score="n/a")]},
        ),
    )
    tables.add(
        "game_pages",
        game_page(1, "9", video("10"), fetched="2019-04-28"),
        game_page(2, "9", video("50"), video("40"), video("999", "花絮")),
        game_page(3, "10", video("50"), video("0"), video("5"), video("5")),
        game_page(4, "x", video("8")),
    )


def test_viewer_records_do_not_fill_nulls_from_older_entries(watched, run):
    replay_url = "https://video.example/game.htm?mid={}&replay=1".format
    assert run(viewership.game_viewer_records) == [
        (
            "10",
            1,
            day("2019-01-02"),
            "Foxes",
            "Owls",
            80,
            120,
            replay_url(10),
            0,
            50,
            15,
        ),
        ("9", 1, day("2019-01-01"), "Foxes", "Owls", 91, 90, replay_url(9), 40, 50, 45),
        ("x", 1, day("2019-01-04"), "Owls", None, None, None, replay_url("x"), 8, 8, 8),
    ]


def test_team_top_game_breaks_ties_by_lexicographically_smallest_mid(watched, run):
    assert run(viewership.team_viewership) == [
        ("Foxes", 0, 2, None, 30, "10", 50, "Owls"),
        ("Owls", 2, 1, 30, 8, "10", 50, "Foxes"),
    ]


def test_close_game_lift_uses_home_team_mean_as_baseline(watched, run):
    actual = run(
        viewership.close_game_audience, "viewer_avg", "game_cnt", "viewer_lift"
    )
    assert actual == [(15, 1, 0.5), (45, 1, 1.5)]


def test_replay_view_growth_requires_distinct_fetch_timestamps(watched, run):
    assert run(viewership.replay_view_growth) == [
        ("9", 2, at("2019-04-28"), at("2019-04-30"), 10, 50, 20)
    ]


def test_game_and_rivalry_marts_join_attendance_viewers_and_likes(tables, watched, run):
    tables.add(
        "games",
        game(1, january_timestamp(1), "Owls", "Foxes", (90, 91), attendance="1,000"),
        game(2, january_timestamp(1), "Owls", "Foxes", (1, 0)),
        game(3, january_timestamp(20), "Foxes", "Owls", (70, 70), attendance="n/a"),
    )
    tables.add(
        "posts",
        post("owls", 1, january_timestamp(1, "23:59:59"), 5),
        post("owls", 2, january_timestamp(2, "00:00:00"), 50),
        post("foxes", 1, january_timestamp(1), "?"),
        post("elks", 1, january_timestamp(1), 500),
    )
    assert run(marts.game_audience_mart) == [
        (1, 1, day("2019-01-01"), "Owls", "Foxes", -1, 1_000, "9", 45, 2, 5),
        (3, 1, day("2019-01-20"), "Foxes", "Owls", 0, None, None, None, 0, 0),
    ]
    assert run(marts.rivalry_audience) == [
        (1, "Foxes", "Owls", 2, 2, 0.5, 1_000, 45, 2.5)
    ]
