"""Entry points for the model jobs.

The four forecasts write their model, `predictions` and `errors` to the output directory. Later
runs with the same directory reuse the stored model unless `retrain` is set. The two team models
read the output of `team_mart` from `mart_dir`, or compute the mart if it is not given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from statline.models import teams, topics
from statline.models.audiences import AttendanceModel, ViewershipModel
from statline.models.home_wins import HomeWinModel
from statline.models.likes import LikesModel
from statline.plans.marts.teams import read_mart
from statline.plans.viewership.audience import build_viewer_records_from_raw
from statline.season import HOLDOUT_START
from statline.sources.csv_files import WITH_HEADER
from statline.sources.store import Store, replace
from statline.sources.tables import read_table, read_tables


def attendance_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    retrain: bool = False,
) -> DataFrame:
    """Forecast attendance at each late-season game from its home team, away team and date."""
    examples = AttendanceModel.examples(read_table(spark, data_dir, "games"))
    return AttendanceModel().run(
        examples, Store(spark, out_dir), holdout_start, retrain
    )


def viewership_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    retrain: bool = False,
) -> DataFrame:
    """Forecast the replay audience of each late-season game from its teams and its date."""
    records = build_viewer_records_from_raw(
        *read_tables(spark, data_dir, "schedule_feeds", "game_pages")
    )
    return ViewershipModel().run(
        ViewershipModel.examples(records), Store(spark, out_dir), holdout_start, retrain
    )


def home_win_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    retrain: bool = False,
) -> DataFrame:
    """Estimate the home team's win probability in each late-season game from earlier results."""
    examples = HomeWinModel.examples(read_table(spark, data_dir, "games"))
    return HomeWinModel().run(examples, Store(spark, out_dir), holdout_start, retrain)


def post_likes_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    retrain: bool = False,
) -> DataFrame:
    """Predict each late-season post's likes from its account, text, hour and team's last game."""
    examples = LikesModel.examples(
        *read_tables(spark, data_dir, "posts", "teams", "games")
    )
    return LikesModel().run(examples, Store(spark, out_dir), holdout_start, retrain)


def team_value_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Compute out-of-fold predictions of each team's value from its audience and performance.

    Writes `predictions`, `errors` and `feature_weights`.
    """
    examples = teams.build_value_examples(read_mart(spark, data_dir, mart_dir))
    fold_models = teams.fit_folds(examples)
    predictions = teams.predict_team_values(examples, fold_models)
    return Store(spark, out_dir).publish(
        "predictions",
        predictions,
        errors=replace(teams.evaluate_value_predictions(predictions), WITH_HEADER),
        feature_weights=replace(teams.feature_weights(fold_models), WITH_HEADER),
    )


def team_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Cluster teams into four audience segments; a team missing a feature gets a null segment.

    Writes `segments` and `segment_profiles`.
    """
    assignments = teams.assign_segments(read_mart(spark, data_dir, mart_dir))
    teams_df = read_table(spark, data_dir, "teams")
    return Store(spark, out_dir).publish(
        "segments",
        teams_df.join(assignments, "team_name", "left").select("team_name", "segment"),
        segment_profiles=replace(teams.segment_profiles(assignments), WITH_HEADER),
    )


def post_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = topics.TOPICS,
) -> DataFrame:
    """Cluster team posts into topics and compare engagement across topics.

    Writes each post's topic to `post_topics` and the comparison to `topic_engagement`.
    """
    store = Store(spark, out_dir)
    posts_df, teams_df = read_tables(spark, data_dir, "posts", "teams")
    assignments = store.publish(
        "post_topics", topics.with_topic(posts_df, teams_df, count)
    )
    return store.publish("topic_engagement", topics.topic_engagement(assignments))
