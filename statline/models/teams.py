"""Team valuation and segmentation models built on the team mart."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    map_from_arrays,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from statline.functions.numbers import clamp
from statline.operators.reuse import materialize_with_metrics, run_concurrently

VALUE_FEATURES = [
    "follower_cnt",
    "game_cnt",
    "win_cnt",
    "home_attend_mean",
    "post_cnt",
    "like_avg",
    "viewer_avg",
]
NUM_FOLDS = 5
RIDGE_REG_PARAM = 0.02
# Clip each feature to this many standard deviations from its mean.
MAX_DEVIATION = 3.0

AUDIENCE_FEATURES = ["follower_cnt", "like_avg", "home_attend_mean", "viewer_avg"]
NUM_SEGMENTS = 4
# K-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3)


def standardize_features(
    df: DataFrame, features: Mapping[str, Column]
) -> tuple[DataFrame, int]:
    """Materialize `df`, add the features' z-scores as `scores`, and return it with its row count.

    Null values and constant features get a z-score of 0.
    """
    materialized, metrics = materialize_with_metrics(
        df,
        row_cnt=count("*"),
        means=array(*map(avg, features.values())),
        deviations=array(*map(stddev_pop, features.values())),
    )
    z_scores = [
        zeroifnull((feature - mean) / stddev) if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            features.values(), metrics["means"], metrics["deviations"], strict=True
        )
    ]
    return materialized.withColumn("scores", array(*z_scores)), metrics["row_cnt"]


def build_value_examples(mart: DataFrame) -> DataFrame:
    """Return clipped z-scores, a log-value label and a fold for each team with a positive value."""
    features = {name: log1p(name) for name in VALUE_FEATURES}
    standardized, _ = standardize_features(
        mart.filter(col("total_value") > 0), features
    )
    return standardized.select(
        "team_name",
        "total_value",
        transform("scores", lambda z: clamp(z, -MAX_DEVIATION, MAX_DEVIATION)).alias(
            "scores"
        ),
        log("total_value").alias("label"),
        pmod(F.hash("team_name"), lit(NUM_FOLDS)).alias("fold"),
    )


def fit_folds(examples: DataFrame) -> DataFrame:
    """For each fold, fit a ridge regression on the others; return its `intercept` and `weights`."""

    def fit_fold(fold: int) -> tuple[int, float, list[float]]:
        other_folds = examples.filter(col("fold") != fold)
        if other_folds.isEmpty():
            return fold, 0.0, [0.0] * len(VALUE_FEATURES)
        train_df = other_folds.withColumn("features", array_to_vector(col("scores")))
        model = LinearRegression(regParam=RIDGE_REG_PARAM, solver="normal").fit(
            train_df
        )
        return fold, model.intercept, model.coefficients.toArray().tolist()

    spark = examples.sparkSession
    fold_models = run_concurrently(
        spark, [partial(fit_fold, fold) for fold in range(NUM_FOLDS)]
    )
    model_structs = array(*[struct(*map(lit, model)) for model in fold_models])
    return spark.range(1).select(
        inline(model_structs).alias("fold", "intercept", "weights")
    )


def predict_team_values(examples: DataFrame, fold_models: DataFrame) -> DataFrame:
    """Return the out-of-fold prediction of each team's value."""
    terms = zip_with("scores", "weights", lambda score, weight: score * weight)
    log_prediction = aggregate(terms, col("intercept"), lambda acc, term: acc + term)
    # `fold_models` has only NUM_FOLDS rows, so it is safe to broadcast.
    return examples.join(broadcast(fold_models), "fold").select(
        "team_name", "total_value", exp(log_prediction).alias("predicted_value")
    )


def evaluate_value_predictions(predictions: DataFrame) -> DataFrame:
    """Compare the out-of-fold RMSE on a log scale with a baseline that always predicts the mean."""
    model_rmse = sqrt(avg(F.pow(log(col("predicted_value") / col("total_value")), 2)))
    baseline_rmse = stddev_pop(log("total_value"))
    return predictions.agg(
        count("*").alias("scored_cnt"),
        model_rmse.alias("model_rmse"),
        baseline_rmse.alias("baseline_rmse"),
        try_divide(model_rmse, baseline_rmse).alias("rmse_ratio"),
    )


def feature_weights(fold_models: DataFrame) -> DataFrame:
    """Summarize across folds each feature's effect on log value per standard deviation."""
    exploded = explode(map_from_arrays(lit(VALUE_FEATURES), "weights"))
    weights = fold_models.select(exploded.alias("feature", "weight"))
    return weights.groupBy("feature").agg(
        avg("weight").alias("weight"), stddev_pop("weight").alias("spread_over_folds")
    )


def assign_segments(mart: DataFrame) -> DataFrame:
    """Assign a k-means `segment` to each team, dropping teams missing any of the five features."""
    win_rate = try_divide("win_cnt", "game_cnt")
    features = {name: log1p(name) for name in AUDIENCE_FEATURES} | {
        "win_rate": col("win_rate")
    }
    complete_teams = mart.withColumn("win_rate", win_rate).filter(
        sum(features.values()).isNotNull()
    )
    standardized, team_cnt = standardize_features(complete_teams, features)
    if not team_cnt:
        return standardized.select("team_name", *features, lit(0).alias("segment"))
    vectors = standardized.withColumn("features", array_to_vector(col("scores")))
    estimators = [
        KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=60, predictionCol="segment")
        for seed in SEEDS
    ]
    models = run_concurrently(
        mart.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select("team_name", *features, "segment")


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return each segment's team count and feature means in their original units."""
    means = [avg(name).alias(name) for name in [*AUDIENCE_FEATURES, "win_rate"]]
    return assignments.groupBy("segment").agg(count("*").alias("team_cnt"), *means)
