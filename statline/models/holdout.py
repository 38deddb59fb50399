"""Holdout workflow for all forecasts: train on the early season, score the rest, and evaluate."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from typing import ClassVar

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide

from statline.models.effects import EffectsModel
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize
from statline.sources.csv_files import WITH_HEADER
from statline.sources.store import Store, replace


class ForecastModel(ABC):
    """Base class for models whose examples have a `day` and a `label` (null when unknown)."""

    # The baseline predicts the training mean grouped by this column, or else the global mean.
    baseline_key: ClassVar[str | None] = None

    @abstractmethod
    def train(
        self, train_df: DataFrame, store: Store, metadata: dict[str, object]
    ) -> None:
        """Fit the model and commit it to the store along with `metadata`."""

    @abstractmethod
    def score(self, examples: DataFrame, store: Store) -> DataFrame:
        """Add the stored model's `estimate` of the label."""

    @abstractmethod
    def present(self, scored: DataFrame) -> DataFrame:
        """Select the output columns and convert them to their original units."""

    def run(
        self,
        examples: DataFrame,
        store: Store,
        holdout_start: date,
        retrain: bool = False,
    ) -> DataFrame:
        """Write `predictions` and their `errors` for dates on or after `holdout_start`.

        Reuses a stored model trained with the same cutoff date unless `retrain` is set.
        """
        examples = materialize(examples)
        is_before_holdout = col("day") < lit(holdout_start)
        train_df = examples.filter(is_before_holdout & col("label").isNotNull())
        if retrain or store.marks.get("trained_before") != str(holdout_start):
            self.train(train_df, store, {"trained_before": str(holdout_start)})
        scored = store.stage(
            "scored_examples", self.score(examples.filter(~is_before_holdout), store)
        )
        errors = replace(self._errors(train_df, scored), WITH_HEADER)
        return store.publish("predictions", self.present(scored), errors=errors)

    def _errors(self, train_df: DataFrame, scored: DataFrame) -> DataFrame:
        baseline = train_df.agg(avg("label")).scalar()
        if self.baseline_key:
            group_means = train_df.groupBy(self.baseline_key).agg(
                avg("label").alias("own_mean")
            )
            scored = skew_aware_join(scored, group_means, [self.baseline_key], "left")
            baseline = coalesce("own_mean", baseline)
        model_rmse, baseline_rmse = [
            sqrt(avg(F.pow(col(name) - col("label"), 2)))
            for name in ("estimate", "baseline")
        ]
        return scored.withColumn("baseline", baseline).agg(
            count("label").alias("scored_cnt"),
            model_rmse.alias("model_rmse"),
            baseline_rmse.alias("baseline_rmse"),
            try_divide(model_rmse, baseline_rmse).alias("rmse_ratio"),
        )


class AdditiveEffectsForecast(ForecastModel):
    """A forecast that uses only an additive effects model over `terms`."""

    terms: ClassVar[Mapping[str, float]]
    scaled: ClassVar[bool] = False

    def train(
        self, train_df: DataFrame, store: Store, metadata: dict[str, object]
    ) -> None:
        model = EffectsModel.fit(train_df, self.terms, self.scaled)
        store.commit(metadata | model.marks(), **model.writes())

    def score(self, examples: DataFrame, store: Store) -> DataFrame:
        return EffectsModel.load(store).apply(examples)


def save_model(model: MLWritable, store: Store) -> dict[str, object]:
    """Save an MLlib model to a new store directory. Commit the returned metadata to activate it."""
    model_dir = f"_models/{uuid.uuid4().hex}"
    model.save(f"{store.path}/{model_dir}")
    return {"fitted": model_dir}


def get_model_path(store: Store) -> str:
    """Return the path of the store's active MLlib model."""
    return f"{store.path}/{store.marks['fitted']}"
