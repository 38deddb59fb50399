import random
from collections import defaultdict
from pathlib import Path

import pytest

from statline.plans.games import crowds, elo, jobs, standings, strength
from statline.plans.sql import RESULTS
from statline.sources.store import Store
from statline.sources.tables import read_table
from tests.made_up import game, team
from tests.support import get_test_data_dir, rows, run_sql


def test_season_stats_count_every_row_and_overwrite_csv(spark, tables, out_dir):
    tables.add("teams", team("Owls"), team("Foxes"), team("Only Away"))
    tables.add(
        "games",
        game(2, "2019-01-02", "Owls", "Foxes", (None, 90), attendance="18,997"),
        game(1, "2019-01-03", "Owls", None, (90, 90), attendance="18997"),
        game(3, "2019-01-04", "Owls", "Only Away", (80, 90), attendance="1,000"),
        game(4, "2019-01-05", "Foxes", "Owls", (80, 90), attendance="n/a"),
    )
    jobs.team_season_stats(spark, tables.path, out_dir, away_games=1)
    jobs.team_season_stats(spark, tables.path, out_dir)
    stats = Store(spark, out_dir).read("season_stats_csv")
    assert rows(
        stats, "team_name", "home_win", "visit_lose", "visit_win", "visit_win_counted"
    ) == [
        ("Foxes", 0, 1, 41, 0),
        ("Owls", 2, 0, 42, 1),
    ]
    assert rows(
        stats, "home_max_attend", "home_max_attend_rival", "home_attend_mean"
    ) == [
        (None, None, None),
        (18_997, None, 12_998.0),
    ]


def test_rebuilt_sheets_have_one_column_per_team_and_one_row_per_day(
    spark, tables, out_dir
):
    tables.add(
        "games",
        game(1, "2018-10-31", "Owls, Red", "Élks", (5, 5)),
        game(2, "2018-11-02", "foxes", "Élks", (1, 2)),
    )
    jobs.calendars_from_games(spark, tables.path, out_dir)
    [folder] = Store(spark, out_dir).folders("calendar_sheets")
    [sheet] = Path(folder, "league_id=1", "sheet=win").glob("part-*")
    assert sheet.read_text(encoding="utf-8").splitlines() == [
        'Date,"Owls, Red",foxes,Élks',
        "31-Oct-18,1,,-1",
        "1-Nov-18,,,",
        "2-Nov-18,,-1,1",
    ]


def test_streaks_span_home_and_away_games(tables):
    scores = [(1, 0), (1, 0), (0, 1), (0, 1), (0, 1), (1, 0)]
    games = [
        game(n, f"2019-01-0{n + 1}", "Owls", "Foxes", score, attendance=str(100 + n))
        for n, score in enumerate(scores)
    ]
    games[3] = game(3, "2019-01-04", "Foxes", "Owls")
    tables.add("games", *games, {**games[0], "game_id": 9})
    by_streak = crowds.aggregate_attendance_by_streak(tables["games"])
    assert rows(by_streak, "streak", "attend_mean", "sellout_cnt") == [
        (-3, 105, 1),
        (-2, 104, 0),
        (0, 100, 0),
        (1, 101, 0),
        (2, 102, 0),
    ]
    league_table = standings.build_league_table(tables["games"])
    assert rows(
        league_table, "place", "team_name", "win_cnt", "longest_win_streak"
    ) == [
        (1, "Foxes", 3, 3),
        (2, "Owls", 3, 2),
    ]


@pytest.fixture(params=["given", "lopsided"])
def season(request, tables):
    """Return a data directory and an optional limit too low to fit its first league in one task."""
    if request.param == "given":
        return get_test_data_dir("sf0.01"), ()
    rng = random.Random(6)
    names = ["Hub"] * 6 + list("ABCDEFGH")
    games = [
        game(
            n,
            f"2019-01-{rng.randint(10, 20)}",
            *rng.sample(names, 2),
            (rng.randrange(3), 1),
        )
        for n in range(60)
    ]
    isolated_games = [
        game(70, "2019-01-01", "X", "Y"),
        game(71, "2019-01-01", "A", "B", league_id=2),
    ]
    tables.add("games", *games, *isolated_games)
    return tables.path, (2,)


def get_ordered_results(data_dir: str) -> list[tuple]:
    columns = "game_date, game_id, league_id, home, visitor, home_won"
    return [
        row[1:] for row in rows(run_sql(data_dir, f"SELECT {columns} FROM {RESULTS}"))
    ]


def test_ratings_satisfy_colley_equations(spark, season):
    data_dir, limit_args = season
    actual = rows(
        strength.compute_colley_ratings(
            read_table(spark, data_dir, "games"), *limit_args
        )
    )
    ratings = {row[:2]: row[4] for row in actual}
    opponent_ratings = defaultdict(list)
    wins = defaultdict(int)
    for _, league, home, visitor, home_won in get_ordered_results(data_dir):
        opponent_ratings[league, home].append(ratings[league, visitor])
        opponent_ratings[league, visitor].append(ratings[league, home])
        wins[league, home if home_won else visitor] += 1
    assert [row[:4] for row in actual] == sorted(
        (*key, len(opponent_ratings[key]), wins[key]) for key in opponent_ratings
    )
    for league, name, game_count, win_count, rating in actual:
        assert (2 + game_count) * rating == pytest.approx(
            1 + win_count - game_count / 2 + sum(opponent_ratings[league, name]),
            abs=1e-9,
        )


def test_elo_ratings_match_sequential_reference(spark, season):
    data_dir, limit_args = season
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for game_id, league, home, visitor, home_won in get_ordered_results(data_dir):
        home_elo = ratings[league, home]
        visitor_elo = ratings[league, visitor]
        home_win_prob = 1 / (1 + 10 ** ((visitor_elo - home_elo - 100) / 400))
        ratings[league, home] += 20 * (home_won - home_win_prob)
        ratings[league, visitor] -= 20 * (home_won - home_win_prob)
        expected.append(
            (
                game_id,
                league,
                home_elo,
                visitor_elo,
                home_win_prob,
                ratings[league, home],
                ratings[league, visitor],
            )
        )
    batch_size = 16 if limit_args else elo.GAMES_PER_BATCH
    actual = rows(
        elo.compute_rating_history(read_table(spark, data_dir, "games"), batch_size)
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in sorted(expected)]


def test_rest_days_count_from_previous_game_and_are_capped(tables):
    dates = ["2019-01-01", "2019-01-02", "2019-01-02", "2019-01-30"]
    visitors = ["Foxes", "Elks", "Newts", "Voles"]
    games = [game(n, dates[n], "Owls", visitors[n], (n, 2)) for n in range(4)]
    tables.add("games", *games)
    assert rows(standings.aggregate_results_by_rest_days(tables["games"])) == [
        (1, "home", 0, 2, 0.5, -0.5),
        (1, "home", 3, 1, 1.0, 1.0),
    ]
