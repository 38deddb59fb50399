from pathlib import Path

import pytest

from statline.plans.marts import jobs as marts
from statline.plans.marts.correlations import VALUE_FACTORS, compute_value_correlations
from statline.plans.marts.teams import MART_INPUTS, STAGES
from statline.plans.valuation import jobs as valuation
from statline.sources.store import Store
from statline.sources.tables import SchemaError
from tests.made_up import make_df, game, post, team
from tests.support import rows


def chart(edition, totals, components=(), per_fan=()) -> dict:
    grids = {"components": components, "per_fan": per_fan, "totals": totals}
    grids_with_headers = {
        name: [["Owls", "999"], *grid_rows] for name, grid_rows in grids.items()
    }
    return {
        "chart_id": edition,
        "league_id": 1,
        "edition": edition,
        **grids_with_headers,
    }


def test_grids_are_joined_by_position_and_mismatches_are_reported(
    spark, tables, out_dir
):
    components = [["Owls", "1", "2", "3", "n/a"], ["Foxes"], None]
    totals = [["Owls", "10"], ["foxes", "20"], ["Elks", "30"], ["Average", "20"]]
    tables.add(
        "valuation_charts", chart(2019, totals, components, [["Owls", "5"], ["Foxes"]])
    )
    valuation.team_valuation(spark, tables.path, out_dir)
    store = Store(spark, out_dir)
    assert rows(
        store.read("valuation_csv"),
        "line_no",
        "team",
        "brand",
        "rev_per_fan",
        "rev_total",
    ) == [
        (1, "Owls", "n/a", "5", "10"),
        (2, "Foxes", None, None, "20"),
        (3, None, None, None, "30"),
    ]
    assert rows(store.read("misaligned_lines"), "line_no", "problem") == [
        (2, "different"),
        (3, "missing"),
        (4, "missing"),
    ]


def test_growth_ratio_requires_prior_year_value(spark, tables):
    tables.add("teams", team("Owls"))
    totals_by_year = {
        2015: ["0"],
        2016: ["100", "n/a", "90"],
        2017: ["150"],
        2019: ["300"],
    }
    tables.add(
        "valuation_charts",
        *[
            chart(year, [["Owls", x] for x in totals])
            for year, totals in totals_by_year.items()
        ],
    )
    growth_df = valuation.valuation_growth(spark, tables.path)
    assert rows(growth_df, "total_value", "growth_ratio", "league_share") == [
        (0, None, None),
        (100, None, 1.0),
        (150, 1.5, 1.0),
        (300, None, 1.0),
    ]


def test_valuation_breakdown_joins_totals_on_team_name(spark, tables):
    components = [
        ["Owls", "1", "2", "3", "4"],
        ["Foxes", "1", "n/a", "3", "4"],
        ["Elks", *"0000"],
    ]
    tables.add(
        "valuation_charts", chart(2019, [["Foxes", "20"], ["Owls", "11"]], components)
    )
    breakdown_df = valuation.valuation_makeup(spark, tables.path)
    assert rows(breakdown_df, "team_name", "brand_share", "gap") == [
        ("Elks", None, None),
        ("Owls", 0.4, 1),
    ]


def test_mart_writes_nothing_when_input_is_invalid(spark, tables, out_dir):
    with pytest.raises(SchemaError, match="games"):
        marts.team_mart(spark, tables.path, out_dir)
    assert not Path(out_dir).exists()


def test_mart_rerun_recomputes_only_stages_with_new_input(spark, tables, out_dir):
    def build_mart():
        mart_df = marts.team_mart(spark, tables.path, out_dir)
        stage_dirs = {
            name: Store(spark, f"{out_dir}/stages/{name}").folders(name)
            for name in STAGES
        }
        return (
            rows(
                mart_df, "game_cnt", "post_cnt", "like_avg", "viewer_avg", "total_value"
            ),
            stage_dirs,
        )

    for name in MART_INPUTS:
        tables.add(name)
    tables.add("teams", team("Owls", "owls"))
    tables.add("posts", post("owls", 1, None, 8))
    tables.add(
        "valuation_charts", chart(2018, [["Owls", "7"]]), chart(2019, [["Owls", "n/a"]])
    )
    first_result, dirs_before = build_mart()
    assert first_result == [(0, 1, 8.0, None, 7)]
    tables.add("games", game(1, "2019-01-05", "Owls", "Foxes"))
    second_result, dirs_after = build_mart()
    assert second_result == [(1, 1, 8.0, None, 7)]
    assert [name for name in STAGES if dirs_before[name] != dirs_after[name]] == [
        "season"
    ]
    correlations_df = marts.value_driver_correlations(
        spark, "nowhere", mart_dir=out_dir
    )
    assert dict(rows(correlations_df, "driver", "n"))["like_avg"] == 1


def test_correlations_are_null_without_variance(spark):
    schema = ", ".join(f"{name} double" for name in ["total_value", *VALUE_FACTORS])
    teams = [
        (1, 1, 5, None, 3, 7, 0.1),
        (2, 10, 5, None, 2, None, 0.1),
        (3, 100, 5, None, 1, None, 0.1),
    ]
    correlations = {
        row[0]: row[1:]
        for row in rows(compute_value_correlations(make_df(spark, schema, teams)))
    }
    assert correlations["follower_cnt"][2] == pytest.approx(1)
    assert correlations["post_cnt"] == pytest.approx((3, -1, -1, -1))
    assert (
        correlations["win_cnt"] == correlations["viewer_avg"] == (3, None, None, None)
    )
    assert correlations["like_avg"] == (1, None, None, None)
    assert correlations["home_attend_mean"] == (0, None, None, None)
