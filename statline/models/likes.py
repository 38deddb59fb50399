"""Predict a post's likes from its account, text, hour of day and its team's last game."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    transform,
    when,
)

from statline.functions.text import detect_attachments, words
from statline.functions.times import SECONDS_PER_HOUR, hour_of
from statline.models.effects import EffectsModel
from statline.models.holdout import ForecastModel, get_model_path, save_model
from statline.operators.reuse import materialize
from statline.plans.engagement.around_games import with_last_game
from statline.plans.posts.records import POST_KEY, get_dated_posts
from statline.sources.store import Store

ACCOUNT_PRIOR = 1.0
# Size of the hashed feature vector, independent of vocabulary size.
NUM_HASH_FEATURES = 1_024
RIDGE_REG_PARAM = 0.1

# A game's outcome is a feature only once the game is over; game features expire at POST_GAME_HOURS.
GAME_HOURS = 2
POST_GAME_HOURS = 12


class LikesModel(ForecastModel):
    """A per-account baseline plus a ridge regression on hashed post features, on a log scale."""

    baseline_key = "account"

    @staticmethod
    def examples(posts: DataFrame, teams: DataFrame, games: DataFrame) -> DataFrame:
        """Build one example per current post with a valid timestamp and a parseable like count.

        Text is hashed during the scan, and only keys and timestamps go through the game lookup.
        """
        text = coalesce("txt", lit(""))
        attachment_hashes = transform(
            detect_attachments(text), lambda name: F.hash(lit("has"), name)
        )
        text_hashes = concat(
            transform(words(text), lambda word: F.hash(word)), attachment_hashes
        )
        labeled_posts = materialize(
            get_dated_posts(posts, wording=text_hashes).filter(col("likes").isNotNull())
        )
        last_games = with_last_game(
            labeled_posts.select(*POST_KEY, "posted_at"), teams, games
        )
        hours_since_game = floor(col("seconds_since") / SECONDS_PER_HOUR)
        game_hash = F.hash(
            lit("game"),
            hours_since_game,
            when(hours_since_game >= GAME_HOURS, col("won")),
        )
        context_hashes = array(
            F.hash(lit("hour"), hour_of(col("posted_at"))),
            when(hours_since_game < POST_GAME_HOURS, game_hash),
        )
        feature_hashes = concat("wording", array_compact(context_hashes))
        return labeled_posts.join(last_games.drop("posted_at"), POST_KEY).select(
            *POST_KEY,
            "day",
            "likes",
            log1p("likes").alias("label"),
            feature_hashes.alias("cues"),
        )

    def train(
        self, train_df: DataFrame, store: Store, metadata: dict[str, object]
    ) -> None:
        account_model = EffectsModel.fit(train_df, {"account": ACCOUNT_PRIOR})
        residuals = account_model.apply(train_df).select(
            "cues", (col("label") - col("estimate")).alias("label")
        )
        # A synthetic post with no features and a zero residual keeps the fit defined on empty input.
        prior_df = train_df.sparkSession.range(1).select(array(), lit(0.0))
        regression = LinearRegression(regParam=RIDGE_REG_PARAM, solver="normal")
        model = regression.fit(_with_features(residuals.union(prior_df)))
        store.commit(
            metadata | account_model.marks() | save_model(model, store),
            **account_model.writes(),
        )

    def score(self, examples: DataFrame, store: Store) -> DataFrame:
        model = LinearRegressionModel.load(get_model_path(store))
        scored = model.transform(
            _with_features(EffectsModel.load(store).apply(examples))
        )
        estimate = greatest(col("estimate") + col("prediction"), lit(0.0))
        return scored.select(*POST_KEY, "likes", "label", estimate.alias("estimate"))

    def present(self, scored: DataFrame) -> DataFrame:
        return scored.select(
            *POST_KEY, "likes", expm1("estimate").alias("predicted_likes")
        )


def _with_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="cues",
        outputCol="features",
    )
    return hashing_tf.transform(examples)
