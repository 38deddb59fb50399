"""Test the source file readers with synthetic data."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statline.plans.games import jobs as games
from statline.plans.valuation.charts import build_valuation_table
from statline.sources import csv_files, landed
from statline.sources.store import Store
from statline.sources.tables import SchemaError, read_table, validate_tables
from tests.made_up import at, day, make_df, team, write_files
from tests.support import rows


def test_roster_and_account_list_columns_are_read_by_position(spark, tmp_path):
    roster_csv = 'a,b,c,d,e,f,g,h\n"Owls, The",OWLS,owls,,/owls,7,1200,\n'
    write_files(
        tmp_path, {"roster (3004).csv": roster_csv, "accounts.csv": "owls,The Owls\n"}
    )
    assert rows(csv_files.read_roster(spark, f"{tmp_path}/roster (3004).csv")) == [
        ("Owls, The", "OWLS", "owls", None, "/owls", 7, 1200, None, None)
    ]
    accounts_df = csv_files.read_account_list(spark, f"{tmp_path}/accounts.csv")
    assert rows(accounts_df) == [("owls", "The Owls")]


def test_result_sheets_load_disambiguates_duplicate_points_columns(
    spark, tmp_path, out_dir
):
    sheet = """Id,League,Date,Visitor/Neutral,PTS,Home/Neutral,PTS,Attend.
1,1,2018-10-16,Foxes,101,Owls,99,"18,997"
2,1,2018-10-17,Owls,,Owls,,n/a
3,1,2018-10-18,Foxes,,Owls,99,
4,1,2018-10-19,Foxes,99,Owls,99,
5,1,2018-10-20,Foxes,98,Owls,99,n/a
"""
    write_files(tmp_path, {"sheets/october.csv": sheet})
    loaded_df = games.result_sheets_load(spark, f"{tmp_path}/sheets", out_dir)
    assert rows(
        loaded_df, "game_id", "visitor_pts", "attendance", "home_win", "problem"
    ) == [
        (1, 101, 18_997, 0, None),
        (2, None, None, 1, "team"),
        (3, None, None, 1, "points"),
        (4, 99, None, 1, "level"),
        (5, 98, None, 1, "attendance"),
    ]
    assert Store(spark, out_dir).read("problem_games").count() == 4


def test_calendar_sheets_are_parsed_with_per_file_headers(spark, tmp_path, out_dir):
    sheets = {
        "in/league_id=1/sheet=game/a.csv": ',Owls,"Foxes, Red"\r\n3-Nov-18,1,\r\nTotal,1,0\r\n',
        "in/league_id=1/sheet=win/b.csv": 'Day,"Foxes, Red",Owls\n03-NOV-18,,-1.0\n4-Nov-18,1\n',
    }
    write_files(tmp_path, sheets)
    assert rows(games.calendar_sheets_load(spark, f"{tmp_path}/in", out_dir)) == [
        ("Foxes, Red", day("2018-11-03"), None, None),
        ("Foxes, Red", day("2018-11-04"), None, 1),
        ("Owls", day("2018-11-03"), 1, -1),
        ("Owls", day("2018-11-04"), None, None),
    ]
    assert rows(Store(spark, out_dir).read("quarantined_lines"), "day_label") == [
        ("Total",)
    ]


def test_read_documents_preserves_file_paths_and_newlines(spark, tmp_path):
    write_files(tmp_path, {"run 1/a+b 100%.html": "<p>one\ntwo</p>"})
    [(path, text)] = rows(
        landed.read_documents(spark, str(tmp_path)), "file_path", "text"
    )
    assert path.endswith("/run 1/a+b 100%.html")
    assert text == "<p>one\ntwo</p>"


def test_read_fetch_log_returns_page_table(spark, tmp_path):
    log_entry = {
        "fetch_id": 4,
        "url": "u",
        "fetched_at": "2019-04-30T05:10:00",
        "html": "<p>\n",
    }
    write_files(tmp_path, {"log.jsonl": json.dumps(log_entry)})
    pages_df = landed.read_fetch_log(spark, str(tmp_path), "game_pages")
    assert rows(pages_df) == [(4, "u", at("2019-04-30 05:10"), "<p>\n")]


def test_chart_json_is_parsed_into_valuation_table(spark):
    grids = [
        [["", "Sport"], ["Owls", "1", "2", "3", "4"]],
        [[""], ["Owls", "5"]],
        [[""], ["Owls", "10"]],
    ]
    schema = "chart_id bigint, league_id bigint, edition int, text string"
    charts_df = make_df(
        spark, schema, [(1, 1, 2019, json.dumps(grids)), (2, 1, 2019, "[[[")]
    )
    assert rows(build_valuation_table(landed.parse_chart_grids(charts_df))) == [
        (1, 1, 1, 2019, "Owls", "1", "2", "3", "4", "5", "10")
    ]


def test_schema_validation_reports_every_mismatch(spark, tables):
    tables.add("teams", team("Owls"))
    validate_tables(spark, tables.path, "teams")
    pq.write_table(
        pa.table({"game_id": ["1"]}), f"{tables.path}/games.parquet/odd.parquet"
    )
    with pytest.raises(
        SchemaError, match="game_id: should be bigint, is string.*missing.*posts"
    ):
        validate_tables(spark, tables.path, "teams", "games", "posts")


def test_schema_validation_accepts_narrower_integers_and_naive_timestamps(
    spark, tmp_path
):
    columns = {"fetch_id": pa.array([4], pa.int32()), "url": ["u"], "html": [""]}
    arrow_table = pa.table({**columns, "fetched_at": [at("2019-04-30 05:10")]})
    pq.write_table(arrow_table, tmp_path / "game_pages.parquet")
    validate_tables(spark, str(tmp_path), "game_pages")
    pages_df = read_table(spark, str(tmp_path), "game_pages")
    assert rows(pages_df) == [(4, "u", at("2019-04-30 05:10"), "")]
