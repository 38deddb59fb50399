"""End-to-end tests that import a delivery of synthetic raw files and run jobs on it."""

import json

import pytest

from statline.cli import main
from statline.plans.engagement.jobs import daily_engagement
from statline.plans.intake import REJECTED_RECORDS, import_delivery
from statline.plans.marts.jobs import team_mart
from statline.sources.tables import table_path
from tests.made_up import day, entry, game_page, video, write_files
from tests.support import rows

GRIDS = [
    [[""], ["Owls", "1", "2", "3", "4"]],
    [[""], ["Owls", "5"]],
    [[""], ["Owls", "10"]],
]
DELIVERY = {
    "teams/account stats (3004).csv": "a,b,c,d,e,f,g,h\nOwls,OWLS,owls,,/owls,7,1200,\n",
    "games/season.csv": (
        "Id,League,Date,Visitor/Neutral,PTS,Home/Neutral,PTS,Attend.\n"
        '1,1,2018-11-03,Foxes,98,Owls,99,"18,997"\n'
    ),
    "calendars/league_id=1/sheet=game/games.csv": ",Owls\n3-Nov-18,1\n4-Nov-18,\n",
    "calendars/league_id=1/sheet=win/wins.csv": ",Owls\n3-Nov-18,1\n",
    "posts/run 1/owls Tweets (3004).csv": (
        "1,7,1.2千,,3,2018-11-03 23:00:00,Owls,Won\r\n1,,5,,3,,Owls,No id\r\ncut,off\r\n"
    ),
    "schedule_feeds/league_id=1/pull.txt": json.dumps(
        {"2018-11-03": [entry("m", home="Owls")]}
    ),
    "valuation_charts/league_id=1/edition=2019/chart.json": json.dumps(GRIDS),
    "game_pages/log.jsonl": json.dumps(game_page(1, "m", video("2万")), default=str),
}


def test_import_produces_job_inputs_and_refuses_to_overwrite(spark, tmp_path):
    delivery_dir = f"{tmp_path}/delivery"
    data_dir = f"{tmp_path}/data"
    write_files(tmp_path / "delivery", DELIVERY)
    main(["import", delivery_dir, data_dir], spark)
    assert rows(daily_engagement(spark, data_dir), "day", "like_avg", "win") == [
        (day("2018-11-03"), 1_200, 1_200),
        (day("2018-11-04"), None, 0),
    ]
    assert rows(team_mart(spark, data_dir)) == [
        ("Owls", 1, 1_200, 1, 1, 18_997, 1, 1_200, 20_000, 10)
    ]
    rejected_df = spark.read.parquet(table_path(data_dir, REJECTED_RECORDS))
    assert rows(rejected_df, "problem") == [("field_count",), ("post_id",)]
    with pytest.raises(FileExistsError, match="teams"):
        import_delivery(spark, delivery_dir, data_dir)


def test_import_requires_table_and_partition_directories(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the folders"):
        import_delivery(spark, str(tmp_path), f"{tmp_path}/data")
    write_files(tmp_path, {"schedule_feeds/pull.txt": "{}"})
    with pytest.raises(Exception, match="no folder league_id"):
        import_delivery(spark, str(tmp_path), f"{tmp_path}/data")
