"""An additive model over categorical features of any cardinality.

The estimate is the global mean plus one effect per term, such as the home team, the away team and
the weekday. Each effect is the mean residual of the other terms, shrunk towards 0 for levels with
few examples. Terms are fitted in turn (backfitting) until the error converges. A level that was
not seen in training has no effect.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, zeroifnull

from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize_with_metrics
from statline.sources.store import Store, TableWrite, replace

# Fitting stops once a pass over all terms reduces the squared error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class EffectsModel:
    """The global mean and, for each term, a table of levels and their effects.

    In a `scaled` model, later effects are proportional to the mean plus the first term's effect.
    """

    mean: float
    tables: Mapping[str, DataFrame]
    scaled: bool = False

    @classmethod
    def fit(
        cls, examples: DataFrame, terms: Mapping[str, float], scaled: bool = False
    ) -> EffectsModel:
        """Fit the model to `label`. `terms` maps each term to its prior weight, a pseudo-count."""
        model = cls(examples.agg(avg("label")).first()[0] or 0.0, {}, scaled)
        prev_error = None
        while True:
            for term, prior_weight in terms.items():
                model, error = model._refitted(examples, term, prior_weight)
            if (
                len(terms) == 1
                or prev_error is not None
                and error >= prev_error * (1 - _CONVERGENCE_TOLERANCE)
            ):
                return model
            prev_error = error

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as the `estimate` column."""
        return self._with_effects(df).select(
            *df.columns, self._estimate().alias("estimate")
        )

    def _refitted(
        self, examples: DataFrame, term: str, prior_weight: float
    ) -> tuple[EffectsModel, float]:
        """Refit one term to the others' residuals; return the new model and its squared error."""
        slope = self._slope(term)
        residual = col("label") - self._estimate(without=term)
        sum_xy = F.sum(slope * residual)
        sum_xx = F.sum(slope * slope)
        effect = zeroifnull(
            try_divide(sum_xy, sum_xx * (1 + prior_weight / count("*")))
        )
        error = F.sum(residual * residual) - effect * (2 * sum_xy - effect * sum_xx)
        by_level = self._with_effects(examples).groupBy(term)
        table, metrics = materialize_with_metrics(
            by_level.agg(effect.alias(f"{term}_effect"), error.alias("error")),
            error=F.sum("error"),
        )
        tables = {**self.tables, term: table.drop("error")}
        return EffectsModel(self.mean, tables, self.scaled), max(
            0.0, metrics["error"] or 0.0
        )

    def _with_effects(self, df: DataFrame) -> DataFrame:
        for term, table in self.tables.items():
            df = skew_aware_join(df, table, [term], "left")
        return df

    def _estimate(self, without: str | None = None) -> Column:
        terms = [term for term in self.tables if term != without]
        effects = (self._slope(term) * zeroifnull(f"{term}_effect") for term in terms)
        return sum(effects, lit(self.mean))

    def _slope(self, term: str) -> Column:
        first_term = next(iter(self.tables), term)
        is_scaled = self.scaled and term != first_term
        return self.mean + zeroifnull(f"{first_term}_effect") if is_scaled else lit(1.0)

    def marks(self) -> dict[str, object]:
        """Return the metadata that `load` needs in addition to the tables from `writes`."""
        return {"mean": self.mean, "terms": list(self.tables), "scaled": self.scaled}

    def writes(self) -> dict[str, TableWrite]:
        """Return the effect table writes to include in a commit."""
        return {
            f"{term}_effects": replace(table) for term, table in self.tables.items()
        }

    @classmethod
    def load(cls, store: Store) -> EffectsModel:
        """Load the model committed to `store`."""
        metadata = store.marks
        tables = {term: store.read(f"{term}_effects") for term in metadata["terms"]}
        return cls(metadata["mean"], tables, metadata["scaled"])
