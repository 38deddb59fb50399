import math
from collections import Counter, defaultdict

import pytest

from statline.plans.engagement import accounts, around_games, daily, jobs, leagues
from statline.plans.engagement.sql import HASHTAG_USES
from statline.plans.sql import DATED_TEAM_POSTS, TEAM_ACCOUNTS, TYPED_POSTS
from statline.sources.store import Store
from tests.made_up import day, game, post, profile_page, team
from tests.support import get_test_data_dir, rows, run_sql


def calendar_line(sheet: str, day_label: str, **flags) -> dict:
    return {
        "league_id": 1,
        "sheet": sheet,
        "day_label": day_label,
        "team_names": list(flags),
        "flags": list(flags.values()),
    }


def january_post(day_of_month: int, post_id, likes, account="owls") -> dict:
    return post(account, post_id, f"2019-01-{day_of_month:02d} 12:00:00", likes)


@pytest.fixture
def league(tables):
    tables.add("teams", team("Owls", "owls"), team("Foxes", "foxes"))
    return tables


def test_daily_engagement_joins_calendars_and_overwrites_on_rerun(
    spark, league, out_dir
):
    likes_by_day = {1: 10, 2: 20, 3: 30, 4: 40, 5: 50, 7: 90}
    league.add(
        "posts",
        *[january_post(date, date, likes) for date, likes in likes_by_day.items()],
    )
    league.add("posts", january_post(1, 1, 5, "stranger"), post("owls", 9, "soon"))
    league.add(
        "calendars",
        calendar_line("game", "2-Jan-19", Owls=1, Foxes=1),
        calendar_line("win", "2-Jan-19", Foxes=1, Owls=-1),
        calendar_line("win", "3-Jan-19", Owls=1),
        calendar_line("game", "6-Jan-19", Owls=None),
    )
    jobs.daily_engagement(spark, league.path, out_dir)
    series = jobs.daily_engagement(spark, league.path, out_dir)
    daily_rows = rows(series, "day", "tweets_cnt", "has_game", "win", "like_avg_ma5")
    assert [row[1:] for row in daily_rows] == [
        (1, 0, 0, None),
        (1, 90, 30, None),
        (1, 0, 90, None),
        (1, 0, 0, None),
        (1, 0, 0, 30),
        (None, 0, 0, None),
        (1, 0, 0, None),
    ]
    store = Store(spark, out_dir)
    assert rows(store.read("unmatched_accounts"), "account", "status") == [
        ("stranger", "unknown")
    ]
    assert rows(store.read("undated_posts"), "post_time") == [("soon",)]


def test_reads_single_team_stats_from_csv(spark, league, out_dir):
    league.add(
        "posts",
        *[january_post(n + 1, n, n) for n in range(4)],
        january_post(1, 1, 5, "foxes"),
    )
    jobs.engagement_summary_stats(spark, league.path, out_dir)
    stats = daily.read_team_stats(
        Store(spark, out_dir).read("summary_stats_csv"), "owls"
    )
    assert stats.count() == 11
    assert rows(stats.filter("measure = 'like_avg'"), "p25", "p50", "p75") == [
        (0.75, 1.5, 2.25)
    ]


def test_game_windows_are_start_inclusive_and_may_overlap(league):
    times = ["16:29:59", "16:30:00", "19:29:59", "19:30:00", "22:30:00"]
    posts = [
        post("owls", n, f"2019-01-05 {time}", 10**n) for n, time in enumerate(times)
    ]
    next_day_posts = [
        post("owls", 8, "2019-01-06 01:29:59", None),
        post("owls", 9, "2019-01-06 01:30:00", 7),
    ]
    league.add("posts", *posts, *next_day_posts)
    league.add(
        "games",
        game(1, "2019-01-05 19:30", "Owls", "Unlisted"),
        game(2, "2019-01-05 22:30", "Foxes", "Owls"),
    )
    assert rows(
        around_games.aggregate_game_window_engagement(
            league["posts"], league["teams"], league["games"]
        )
    ) == [
        (1, "home", "Owls", True, 2, 1, 2, 110, 1_000, 10_000),
        (1, "visitor", "Unlisted", False, 0, 0, 0, 0, 0, 0),
        (2, "home", "Foxes", True, 0, 0, 0, 0, 0, 0),
        (2, "visitor", "Owls", False, 1, 2, 1, 1_000, 10_000, 7),
    ]


def test_post_matches_most_recently_started_game(league):
    times = ["2019-01-05 22:59:59", "2019-01-05 23:00:00", "2019-03-01 00:00:00"]
    league.add("posts", *[post("owls", n, time) for n, time in enumerate(times)])
    league.add(
        "games",
        game(3, "2019-01-05 23:00", "Owls", "Elks"),
        game(2, "2019-01-05 23:00", "Foxes", "Owls", score=(80, 80)),
        game(4, "2019-02-01 20:00", "Owls", "Foxes", start_at=None),
    )
    actual = around_games.match_posts_to_last_game(
        league["posts"], league["teams"], league["games"]
    )
    assert rows(actual, "post_id", "game_id", "opponent", "won", "seconds_since") == [
        ("0", None, None, None, None),
        ("1", 2, "Foxes", False, 0),
        ("2", 2, "Foxes", False, 54 * 86_400 + 3_600),
    ]


def test_post_game_lift_uses_all_account_posts_as_baseline(league):
    likes_by_time = {
        "05 10:00:00": 50,
        "05 22:59:59": 300,
        "06 19:59:59": 0,
        "06 20:00:00": 50,
    }
    league.add(
        "posts",
        *[post("owls", ts, f"2019-01-{ts}", n) for ts, n in likes_by_time.items()],
    )
    league.add("games", game(1, "2019-01-05 20:00", "Owls", "Foxes"))
    actual = around_games.compute_post_game_lift(
        league["posts"], league["teams"], league["games"]
    )
    assert rows(actual, "won", "hours_since", "like_lift") == [
        (True, 2, 3.0),
        (True, 23, 0.0),
    ]


def test_format_label_includes_every_content_type(league):
    likes_by_text = {"#Go pic.example/1": 40, "mail desk@club.example": 10, None: 10}
    league.add(
        "posts",
        *[post("owls", txt, None, n, txt=txt) for txt, n in likes_by_text.items()],
    )
    formats = leagues.compute_format_lift(league["posts"], league["teams"])
    assert rows(formats, "format", "like_lift") == [
        ("picture+hashtag", 2.0),
        ("plain", 0.5),
    ]


def test_tied_teams_share_rank_and_rank_change_is_null_after_missing_week(league):
    owls = [(7, 5), (14, 0), (28, 0)]
    foxes = [(13, 5), (20, 8)]
    league.add("posts", *[january_post(date, date, likes) for date, likes in owls])
    league.add(
        "posts", *[january_post(date, date, likes, "foxes") for date, likes in foxes]
    )
    ranking = leagues.compute_weekly_ranking(league["posts"], league["teams"])
    assert rows(
        ranking, "week_start", "team_name", "place", "share", "places_gained"
    ) == [
        (day("2019-01-07"), "Foxes", 1, 0.5, None),
        (day("2019-01-07"), "Owls", 1, 0.5, None),
        (day("2019-01-14"), "Foxes", 1, 1.0, 0),
        (day("2019-01-14"), "Owls", 2, 0.0, -1),
        (day("2019-01-28"), "Owls", 1, None, None),
    ]


def test_unparseable_latest_scrape_does_not_fall_back_to_older_scrape(tables):
    rescraped = post("owls", 1, None, "?", scraped="2019-04-01")
    tables.add(
        "posts",
        january_post(1, 1, 99),
        rescraped,
        january_post(1, 9, 5),
        january_post(1, 10, 5),
    )
    assert rows(
        accounts.get_most_liked_posts(tables["posts"]), "place", "post_id", "like_share"
    ) == [
        (1, "10", 0.5),
        (2, "9", 0.5),
    ]


def test_win_count_includes_previous_snapshot_day_and_excludes_current(league):
    snapshots = [("01 08:00", 50), ("01 20:00", 100), ("05 08:00", 80)]
    pages = [
        profile_page(
            n * 2 + offset,
            handle,
            "Name",
            followers=followers,
            fetched=f"2019-01-{time}",
        )
        for n, (time, followers) in enumerate(snapshots)
        for offset, handle in enumerate(["owls", "stranger"])
    ]
    league.add("profile_pages", *pages)
    league.add("games", *[game(n, f"2019-01-0{n}", "Owls", "Foxes") for n in (1, 4, 5)])
    gains = accounts.compute_follower_gains(
        league["profile_pages"], league["teams"], league["games"]
    )
    assert rows(gains, "account", "gain", "gain_per_day", "win_cnt") == [
        ("owls", -20, -5.0, 2),
        ("stranger", -20, -5.0, None),
    ]


@pytest.fixture(params=["given", "crowded"])
def sketched(request, tables):
    """Provide the shared test data, or a high-cardinality month that makes the sketches lossy."""
    if request.param == "given":
        return get_test_data_dir("sf0.01")
    tables.add("teams", team("Owls", "owls"))
    posts = [
        {
            **january_post(1 + n % 28, n, n * n % 100_003),
            "txt": f"#rare{n} #lead{min(n % 97, n % 89)}",
        }
        for n in range(40_000)
    ]
    tables.add("posts", *posts[:25_000])
    tables.add("posts", *posts[15_000:])
    return tables.path


def test_approx_quantile_rank_error_is_within_one_percent(spark, sketched):
    likes = defaultdict(list)
    exact_sql = f"SELECT league_id, month_start, likes FROM {DATED_TEAM_POSTS} WHERE likes IS NOT NULL"
    for league_id, month, value in rows(run_sql(sketched, exact_sql)):
        likes[league_id, month].append(value)
    actual = rows(jobs.approx_like_quantiles(spark, sketched))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(values) for key, values in likes.items()
    }
    for league_id, month, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for q, value in zip([0.25, 0.5, 0.75, 0.99], quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert value in likes[league_id, month][min_rank - 1 : max_rank]


def test_approx_distinct_post_count_is_within_five_percent(spark, sketched):
    exact_sql = f"""
        SELECT league_id, date_trunc('month', scraped_at)::DATE AS month, account, post_id
        FROM {TYPED_POSTS} JOIN {TEAM_ACCOUNTS} USING (account)
    """
    scrapes = rows(run_sql(sketched, exact_sql))
    actual = rows(jobs.approx_distinct_posts(spark, sketched))
    assert {row[:2]: row[2] for row in actual} == Counter(row[:2] for row in scrapes)
    for league_id, month, _, month_posts, posts_to_date in actual:
        scrapes_to_date = [
            row for row in scrapes if row[0] == league_id and row[1] <= month
        ]
        month_post_keys = {row[2:] for row in scrapes_to_date if row[1] == month}
        assert month_posts == pytest.approx(len(month_post_keys), rel=0.05, abs=2)
        assert posts_to_date == pytest.approx(
            len({row[2:] for row in scrapes_to_date}), rel=0.05, abs=2
        )


def test_approx_top_hashtags_includes_heavy_hitters_and_excludes_rare_tags(
    spark, sketched
):
    exact_sql = (
        f"SELECT month_start, hashtag FROM {HASHTAG_USES} WHERE posted_at IS NOT NULL"
    )
    uses = rows(run_sql(sketched, exact_sql))
    counts = Counter(uses)
    totals = Counter(month for month, _ in uses)
    actual = rows(jobs.approx_top_hashtags(spark, sketched))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters
    assert heavy_hitters <= {row[:2] for row in actual}
    for month, hashtag, total, estimate in actual:
        assert total == totals[month]
        assert counts[month, hashtag] >= 0.005 * total
        assert estimate == pytest.approx(counts[month, hashtag], abs=0.005 * total)
