"""Robust distances from minimum covariance determinant (MCD) estimates, for groups of any size.

The MCD estimate is the mean and covariance of the most concentrated majority of a group's points.
It is fitted with concentration steps (Rousseeuw and Van Driessen, 1999): select the points nearest
to the current estimate, refit, and repeat until the determinant stops decreasing.

Each step is a single pass over all groups. Tasks pre-aggregate moments into distance bins (shells),
which are narrowest at the support boundary, so only these sums are shuffled for each group.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from statline.operators.lookups import skew_aware_join
from statline.operators.picking import min_row_per_key
from statline.operators.reuse import materialize, materialize_with_metrics
from statline.shipping import ship_package

logger = logging.getLogger(__name__)

# Low enough to tolerate a third of a group being outliers, such as near-duplicates of one text.
SUPPORT_FRACTION = 0.6
MIN_GROUP_SIZE = 100

_MAX_STEPS = 50
_TOLERANCE = 2e-3
_ESTIMATE_SCHEMA = (
    "group string, start int, centre array<double>, whitening array<double>, radius double, "
    "log_det double, gain double"
)


def with_robust_distance(
    df: DataFrame,
    keys: Sequence[str],
    resolution: Sequence[float],
    sample_id: Column,
    support_fraction: float = SUPPORT_FRACTION,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Add the Mahalanobis `distance` of each row's `vector` from the MCD estimate of its `group`.

    Points are deduplicated by `sample_id` and vector. Rows with a null id are scored but excluded
    from fitting. Each estimate uses `support_fraction` of its group's points. Rows are grouped by
    `keys`, treating null as a value. A group with fewer than `min_group_size` points falls back to
    coarser groups, dropping the last key each time. If even the global group is too small, the
    distance is null.

    `resolution` is the minimum standard deviation of each coordinate. It keeps the covariance
    nonsingular when most rows are identical. `df` is scanned twice, so it should be materialized.
    """
    ship_package(df.sparkSession)
    n_dims = len(resolution)
    scaled = [col("vector")[i] / scale for i, scale in enumerate(resolution)]
    rollup_keys = [_group_key(keys[:n_keys]) for n_keys in range(len(keys), -1, -1)]
    keyed = df.withColumns({"point": array(*scaled), "groups": array(*rollup_keys)})

    samples = (
        keyed.filter(sample_id.isNotNull())
        .select("groups", "point", sample_id)
        .distinct()
    )
    deduplicated = materialize(samples.select("groups", "point"))
    points = deduplicated.select(explode("groups").alias("group"), "point")
    eligible_groups = (
        points.groupBy("group").count().filter(col("count") >= min_group_size)
    )
    candidates = keyed.select("groups").distinct().select("*", posexplode("groups"))
    candidates = skew_aware_join(
        candidates.toDF("groups", "breadth", "group"), eligible_groups, ["group"]
    )
    assignments = materialize(
        min_row_per_key(candidates, ["groups"], ["breadth"]).select("groups", "group")
    )

    fit_points = skew_aware_join(
        points, assignments.select("group").distinct(), ["group"], "left_semi"
    )
    estimates = _run_concentration_steps(
        points, _initial_estimates(fit_points, n_dims), n_dims, support_fraction
    )
    assigned_estimates = materialize(skew_aware_join(assignments, estimates, ["group"]))
    return skew_aware_join(keyed, assigned_estimates, ["groups"], "left").select(
        *df.columns, "group", _mahalanobis_distance(n_dims).alias("distance")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for `dof` degrees of freedom, found by bisection."""
    low, high = 0.0, 10.0 * dof + 200
    for _ in range(60):
        middle = (low + high) / 2
        is_below = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shapes = [dof / 2 + n for n in range(int(value) + 100)]
    half = value / 2
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes)


def _group_key(keys: Sequence[str]) -> Column:
    return to_json(struct(*keys), {"ignoreNullFields": "false"}) if keys else lit("{}")


def _mahalanobis_distance(n_dims: int) -> Column:
    """Return the norm of `whitening @ (point - centre)`, where `whitening` is lower triangular."""
    whitened = [
        " + ".join(
            f"whitening[{i * n_dims + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    ]
    return expr(f"sqrt({' + '.join(f'pow({term}, 2)' for term in whitened)})")


def _initial_estimates(points: DataFrame, n_dims: int) -> DataFrame:
    """Return two initial estimates per group: median with IQR, and mean with standard deviation."""
    # Rounding lowers cardinality, and exact percentiles only need memory per distinct value.
    summaries = [
        expr(
            f"struct(percentile(rint(point[{i}] * 8) / 8, array(0.25, 0.5, 0.75)) AS q, "
            f"avg(point[{i}]) AS mean, stddev_pop(point[{i}]) AS spread) AS axis{i}"
        )
        for i in range(n_dims)
    ]

    def build_estimate_sql(
        start_id: int, centre_template: str, scale_template: str
    ) -> str:
        axes = [f"axis{i}" for i in range(n_dims)]
        centres = ", ".join(centre_template.format(axis) for axis in axes)
        whitening = ", ".join(
            (
                f"1 / hypot(1, {scale_template.format(row_axis)})"
                if row_axis == col_axis
                else "0D"
            )
            for row_axis in axes
            for col_axis in axes
        )
        return f"struct({start_id} AS start, array({centres}) AS centre, array({whitening}) AS whitening)"

    robust = build_estimate_sql(0, "{0}.q[1]", "({0}.q[2] - {0}.q[0]) / 1.349")
    classical = build_estimate_sql(1, "{0}.mean", "{0}.spread")
    return (
        points.groupBy("group")
        .agg(*summaries)
        .selectExpr("group", f"inline(array({robust}, {classical}))")
        .withColumns({"radius": lit(math.sqrt(n_dims)), "log_det": lit(math.inf)})
    )


def _run_concentration_steps(
    points: DataFrame,
    initial_estimates: DataFrame,
    n_dims: int,
    support_fraction: float,
) -> DataFrame:
    """Refine all estimates until convergence, then keep the lowest-determinant one per group."""
    # Correct for the variance lost by using only the central part of a normal sample.
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )

    def refit_estimates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for shells, log_det in zip(
                batch["shells"], batch["log_det"].to_pylist(), strict=True
            ):
                moments = shells.values.flatten().to_numpy().reshape(len(shells), -1)
                estimate = _estimate_from_inner_shells(
                    moments, n_dims, support_fraction, consistency_factor
                )
                records.append(estimate | {"gain": log_det - estimate["log_det"]})
            result = pa.RecordBatch.from_pylist(records)
            yield result.add_column(0, "start", batch["start"]).add_column(
                0, "group", batch["group"]
            )

    estimates = materialize(initial_estimates)
    for _ in range(_MAX_STEPS):
        shells = _moments_by_shell(
            skew_aware_join(points, estimates, ["group"]), n_dims
        )
        estimates, metrics = materialize_with_metrics(
            shells.mapInArrow(refit_estimates, _ESTIMATE_SCHEMA), gain=F.max("gain")
        )
        logger.info("largest fall of a log determinant: %s", metrics["gain"])
        if (metrics["gain"] or 0) < _TOLERANCE:
            break
    best = min_row_per_key(estimates, ["group"], ["log_det", "start"])
    return best.select("group", "centre", "whitening")


def _moments_by_shell(points: DataFrame, n_dims: int) -> DataFrame:
    """Return each estimate's shells, innermost first: outer radius, count, sums, product sums."""
    # Shells widen exponentially away from the previous radius, so there are only a few dozen.
    shell = floor(3 * asinh(500 * (col("distance") - col("radius"))))
    sums = [f"sum(point[{i}])" for i in range(n_dims)]
    products = [
        f"sum(point[{i}] * point[{j}])" for i in range(n_dims) for j in range(i + 1)
    ]
    moments = expr(f"array(max(distance), count(*), {', '.join(sums + products)})")
    estimate_keys = ["group", "start", "log_det"]
    return (
        points.withColumn("distance", _mahalanobis_distance(n_dims))
        .groupBy(*estimate_keys, shell)
        .agg(moments.alias("moments"))
        .groupBy(*estimate_keys)
        .agg(sort_array(collect_list("moments")).alias("shells"))
    )


def _estimate_from_inner_shells(
    shells: np.ndarray, n_dims: int, support_fraction: float, consistency_factor: float
) -> dict:
    """Fit an estimate to the innermost shells, giving the boundary shell a fractional weight."""
    radii = shells[:, 0]
    counts = shells[:, 1]
    moments = shells[:, 2:]
    support_size = math.ceil(support_fraction * counts.sum())
    weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
    means = weights @ moments / support_size
    centre = means[:n_dims]
    products = np.zeros((n_dims, n_dims))
    products[np.tril_indices(n_dims)] = means[n_dims:]
    covariance = products + np.tril(products, -1).T - np.outer(centre, centre)
    cholesky_factor = np.linalg.cholesky(
        consistency_factor * covariance + np.eye(n_dims)
    )
    return {
        "centre": centre,
        "whitening": np.linalg.inv(cholesky_factor).ravel(),
        "radius": float(np.interp(support_size, np.cumsum(counts), radii)),
        "log_det": float(2 * np.log(cholesky_factor.diagonal()).sum()),
    }
