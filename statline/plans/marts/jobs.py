"""Job entry points for the data marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statline.operators.reuse import run_concurrently
from statline.plans.marts.correlations import compute_value_correlations
from statline.plans.marts.games import game_audience, summarize_rivalries
from statline.plans.marts.teams import MART_INPUTS, STAGES, assemble_mart, read_mart
from statline.sources.store import Store, replace
from statline.sources.tables import (
    fingerprint_tables,
    read_table,
    read_tables,
    validate_tables,
)


def team_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the processing stages and publish `team_mart` with one row per team.

    All inputs are validated before anything is written. Each stage is persisted in its own store
    under `stages` and reused on restart if its input files have not changed.
    """
    validate_tables(spark, data_dir, *MART_INPUTS)
    store = Store(spark, out_dir)
    stages = run_concurrently(
        spark,
        [
            partial(_materialize_stage, spark, data_dir, store.path, name)
            for name in STAGES
        ],
    )
    return store.publish(
        "team_mart", assemble_mart(read_table(spark, data_dir, "teams"), stages)
    )


def game_audience_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each game's attendance, replay viewership and social engagement as `game_audience`.

    There is one row per completed game. Post metrics cover both teams' posts on the game date.
    """
    return Store(spark, out_dir).publish(
        "game_audience", _build_game_audience(spark, data_dir)
    )


def rivalry_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize results, attendance, viewers and likes per team pair, for picking featured games.

    Each pair appears once, with the name that sorts first as `team_name`; `win_cnt` counts its wins.
    """
    return summarize_rivalries(_build_game_audience(spark, data_dir))


def value_driver_correlations(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Correlate team value with followers, wins, attendance, post count, likes and viewers.

    Pass the output directory of `team_mart` as `mart_dir` to avoid recomputing the mart.
    """
    return compute_value_correlations(read_mart(spark, data_dir, mart_dir))


def _build_game_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "games", "schedule_feeds", "game_pages", "posts", "teams"
    )
    return game_audience(*tables)


def _materialize_stage(
    spark: SparkSession, data_dir: str, out_dir: str, name: str
) -> DataFrame:
    build, inputs = STAGES[name]
    store = Store(spark, f"{out_dir}/stages/{name}")
    commit_metadata = {"inputs": fingerprint_tables(spark, data_dir, *inputs)}
    if store.marks != commit_metadata:
        store.commit(
            commit_metadata,
            **{name: replace(build(*read_tables(spark, data_dir, *inputs)))},
        )
    return store.read(name)
