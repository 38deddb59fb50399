"""Predict the home team's win probability from both teams' results on earlier dates."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when, zeroifnull

from statline.functions.numbers import clamp
from statline.models.holdout import ForecastModel, get_model_path, save_model
from statline.operators.lookups import skew_aware_join
from statline.plans.games.results import TEAM_KEY, get_completed_games, to_team_games
from statline.sources.store import Store

# Smooth each team's form with a prior of this many tied games.
PRIOR_GAMES = 8
# Cap the point margin to limit the influence of blowouts and mistyped scores.
MAX_MARGIN = 40
# Upper bound on the predicted probability of either outcome.
MAX_PROBABILITY = 0.99


class HomeWinModel(ForecastModel):
    """Logistic regression on the home-minus-away differences in mean margin and win rate."""

    @staticmethod
    def examples(games: DataFrame) -> DataFrame:
        """Build one example per completed game, using only earlier dates to avoid data leakage."""
        team_games = to_team_games(get_completed_games(games))
        team_date_key = [*TEAM_KEY, "game_date"]
        daily_stats = team_games.groupBy(*team_date_key).agg(
            count("*").alias("games"),
            F.sum(clamp(col("margin"), -MAX_MARGIN, MAX_MARGIN)).alias("points"),
            F.sum(col("won").cast("int") - 0.5).alias("wins"),
        )
        history_window = (
            Window.partitionBy(*TEAM_KEY)
            .orderBy("game_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        smoothed_game_cnt = F.sum("games").over(history_window) + PRIOR_GAMES
        stat_columns = ["points", "wins"]
        team_form = daily_stats.select(
            *team_date_key,
            *[
                (F.sum(name).over(history_window) / smoothed_game_cnt).alias(name)
                for name in stat_columns
            ]
        )
        home_sign = when(col("side") == "home", 1).otherwise(-1)
        form_diffs = [F.sum(home_sign * zeroifnull(name)) for name in stat_columns]
        return (
            skew_aware_join(team_games, team_form, team_date_key)
            .groupBy(
                "game_id",
                col("game_date").alias("day"),
                col("home_won").cast("int").alias("label"),
            )
            .agg(array(*form_diffs).alias("leads"))
        )

    def train(
        self, train_df: DataFrame, store: Store, metadata: dict[str, object]
    ) -> None:
        # A synthetic win and loss between equal teams keep the fit defined with few or no games.
        prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).select(
            "id", lit([0.0, 0.0])
        )
        examples = _with_features(train_df.select("label", "leads").union(prior_df))
        model = LogisticRegression(regParam=0.001, tol=1e-5).fit(examples)
        store.commit(metadata | save_model(model, store))

    def score(self, examples: DataFrame, store: Store) -> DataFrame:
        model = LogisticRegressionModel.load(get_model_path(store))
        win_probability = vector_to_array(col("probability"))[1]
        estimate = clamp(win_probability, 1 - MAX_PROBABILITY, MAX_PROBABILITY)
        return model.transform(_with_features(examples)).select(
            *examples.columns, estimate.alias("estimate")
        )

    def present(self, scored: DataFrame) -> DataFrame:
        return scored.select(
            "game_id",
            col("label").alias("home_win"),
            col("estimate").alias("win_probability"),
        )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("leads")))
