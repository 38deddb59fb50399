"""Graph algorithms over an edge table with the columns `src` and `dst`.

Each iteration is a join and an aggregation, and results are materialized to shared storage. This
keeps query plans short and limits recomputation after an executor failure to one materialization.
A node's neighbours are never collected into an adjacency list.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Stop doubling the stride once branching has grown the number of jump edges by this factor.
_MAX_JUMP_GROWTH = 4

# A node's outgoing edges are salted into join buckets of at most roughly this size.
MAX_EDGES_PER_PART = 500_000
_STEPS_PER_PASS = 8


def compute_hop_counts(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the shortest distance, as `hops`, from any `node` in `starts` to each reachable node.

    Uses pointer jumping for long chains: the stride doubles, so n edges take log n iterations.
    """
    # Rows with a src are jump edges of exactly one stride; rows without are final distances.
    is_jump = col("src").isNotNull()
    metric_exprs = {
        "jumps": count("src"),
        "farthest": F.max(when(~is_jump, col("hops"))),
    }
    origins = starts.select(col("node").alias("dst"), lit(0).alias("hops"))
    one_hop_paths = edges.select("src", "dst", lit(1).alias("hops"))
    paths, metrics = materialize_with_metrics(
        one_hop_paths.unionByName(origins, allowMissingColumns=True).distinct(),
        **metric_exprs,
    )
    jump_limit = _MAX_JUMP_GROWTH * metrics["jumps"]
    stride, depth = 1, 0
    while metrics["jumps"] and metrics["farthest"] == depth:
        visited = paths.filter(~is_jump)
        jumps = paths.filter(is_jump).join(visited, "dst", "left_anti")
        next_jumps = jumps.select(col("src").alias("dst"), col("dst").alias("beyond"))
        should_double = metrics["jumps"] <= jump_limit
        extended_paths = (
            (paths if should_double else visited)
            .join(next_jumps, "dst")
            .select(
                "src", col("beyond").alias("dst"), (col("hops") + stride).alias("hops")
            )
        )
        candidate_paths = visited.unionByName(extended_paths)
        shortest_paths = candidate_paths.groupBy("src", "dst").agg(
            F.min("hops").alias("hops")
        )
        if not should_double:
            shortest_paths = shortest_paths.unionByName(jumps)
        paths, metrics = materialize_with_metrics(shortest_paths, **metric_exprs)
        depth += stride
        logger.info("followed chains for %d hops", depth)
        stride *= 2 if should_double else 1
    return paths.filter(~is_jump).select(col("dst").alias("node"), "hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another with `component`, its minimum reachable node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    undirected_edges = materialize(
        edges.filter(col("src") != col("dst"))
        .select(greatest("src", "dst").alias("high"), least("src", "dst").alias("low"))
        .distinct()
    )
    while not _is_star_forest(undirected_edges):
        undirected_edges = materialize(_small_star(_large_star(undirected_edges)))
    leaves = undirected_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    roots = leaves.select(col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_edges_per_part: int = MAX_EDGES_PER_PART,
) -> DataFrame:
    """Compute the PageRank, as `rank`, of each `node`. Edges must have a positive `weight`.

    Ranks sum to 1, and their total error is below `tolerance`. Dangling nodes (no outgoing
    edges) distribute their rank evenly over all nodes. That only scales the solution of

        score = 1 + damping * (sum of contributions from incoming edges),

    so iterations need no global sum, and the scores are normalized once at the end. Reduced-rank
    extrapolation (Sidi, 2008) is applied every few iterations to accelerate convergence.
    """
    transitions = materialize(
        _build_transition_edges(edges, damping, max_edges_per_part)
    )
    scores = transitions.filter(col("parts").isNotNull()).select(
        col("src").alias("node"), "parts", lit(1.0).alias("score")
    )
    prev_change, should_extrapolate = math.inf, True
    while True:
        new_scores, metrics = _run_power_iterations(scores, transitions)
        logger.info("largest relative change of a rank: %s", metrics["change"])
        if not metrics["total"] or metrics["change"] <= tolerance * (1 - damping):
            return new_scores.select(
                "node", (col("score") / lit(metrics["total"])).alias("rank")
            )
        # Power iteration always converges, so fall back to it if extrapolation stops helping.
        should_extrapolate = should_extrapolate and metrics["change"] < prev_change
        prev_change = metrics["change"]
        score = (
            _extrapolate_scores(metrics["products"])
            if should_extrapolate
            else col("score")
        )
        scores = new_scores.select("node", "parts", score.alias("score"))


def _build_transition_edges(
    edges: DataFrame, damping: float, max_edges_per_part: int
) -> DataFrame:
    """Return the edges with their damped transition probability as `share`.

    Every node also gets a self-loop with a zero share, which keeps it in each iteration's output
    and carries `parts`, the number of salt buckets for its outgoing edges.
    """
    endpoints = edges.select(
        "weight", posexplode(array("dst", "src")).alias("is_source", "src")
    )
    nodes = endpoints.groupBy("src").agg(
        F.sum(col("is_source") * col("weight")).alias("out_weight"),
        (floor(F.sum("is_source") / max_edges_per_part) + 1).alias("parts"),
    )
    self_loops = nodes.select("src", col("src").alias("dst"), "parts")
    transitions = skew_aware_join(edges, nodes, ["src"]).select(
        "src",
        "dst",
        pmod(xxhash64("dst"), "parts").alias("part"),
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True).fillna(
        0, ["part", "share"]
    )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame
) -> tuple[DataFrame, dict]:
    """Run several power iterations, recording each node's score history in `trail`.

    Also returns metrics: the total score, the last iteration's maximum relative change, and the
    pairwise inner products of all iterations' relative changes.
    """
    current_scores = scores.withColumn("trail", array("score"))
    for _ in range(_STEPS_PER_PASS):
        salted_scores = current_scores.selectExpr(
            "node AS src", "score", "trail", "explode(sequence(0, parts - 1)) AS part"
        )
        current_scores = (
            transitions.join(salted_scores, ["src", "part"])
            .groupBy(col("dst").alias("node"))
            .agg(
                F.max("parts").alias("parts"),
                expr("1 + sum(score * share) AS score"),
                max_by("trail", "parts").alias("trail"),
            )
            .withColumn("trail", array_append("trail", col("score")))
        )
    changes = [f"(trail[{n + 1}] - trail[{n}]) / score" for n in range(_STEPS_PER_PASS)]
    inner_products = ", ".join(
        f"sum({left} * {right})" for left in changes for right in changes
    )
    return materialize_with_metrics(
        current_scores,
        total=F.sum("score"),
        change=expr(f"max(abs({changes[-1]}))"),
        products=expr(f"array({inner_products})"),
    )


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Return the weighted mean of the scores in `trail` that minimizes the residual norm."""
    gram = np.reshape(inner_products, (_STEPS_PER_PASS, _STEPS_PER_PASS))
    weights = np.linalg.solve(
        gram + 1e-13 * np.diag(gram.diagonal()), np.ones(len(gram))
    )
    weights /= weights.sum()
    terms = [col("trail")[n + 1] * float(weight) for n, weight in enumerate(weights)]
    return greatest(sum(terms), lit(1.0))
