"""Attendance and viewership forecasts based on a game's teams and weekday."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expm1, greatest, lit, log1p, weekday

from statline.models.holdout import AdditiveEffectsForecast
from statline.plans.games.results import get_completed_games


class AttendanceModel(AdditiveEffectsForecast):
    """Forecasts game attendance.

    Attendance varies far more between arenas than within one, so arena effects get little
    shrinkage. Visitor and weekday effects are proportional, so they scale with arena size.
    """

    terms = {"arena": 0.01, "visitor": 2.0, "weekday": 2.0}
    scaled = True
    baseline_key = "home"

    @staticmethod
    def examples(games: DataFrame) -> DataFrame:
        """Build one example per completed game."""
        return get_completed_games(games).select(
            "game_id",
            "home",
            concat_ws(" ", "league_id", "home").alias("arena"),
            "visitor",
            col("game_date").alias("day"),
            weekday("game_date").alias("weekday"),
            col("attendance").alias("label"),
        )

    def present(self, scored: DataFrame) -> DataFrame:
        return scored.select(
            "game_id",
            col("label").alias("attendance"),
            greatest("estimate", lit(0.0)).alias("predicted_attendance"),
        )


class ViewershipModel(AdditiveEffectsForecast):
    """Forecasts mean replay views. Team effects are multiplicative, so the label is log-scaled."""

    terms = {"league_id": 1.0, "home": 1.0, "visit": 1.0, "weekday": 5.0}

    @staticmethod
    def examples(viewer_records: DataFrame) -> DataFrame:
        """Build one example per game with viewership data."""
        return viewer_records.select(
            "mid",
            "league_id",
            "home",
            "visit",
            "viewer_avg",
            col("game_date").alias("day"),
            weekday("game_date").alias("weekday"),
            log1p("viewer_avg").alias("label"),
        )

    def present(self, scored: DataFrame) -> DataFrame:
        predicted = expm1(greatest("estimate", lit(0.0)))
        return scored.select("mid", "viewer_avg", predicted.alias("predicted_viewers"))
