"""Colley ratings: win-loss records adjusted for strength of schedule.

Each league is one linear system, with an equation per team:

    (2 + games) * rating - the sum of the opponents' ratings = 1 + wins - games / 2

The system is solved with the conjugate gradient method. Leagues that fit in a single task are
solved in parallel with pandas; larger leagues use distributed joins and aggregations.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize, materialize_with_metrics
from statline.operators.sizing import apply_by_group_size
from statline.plans.games.results import TEAM_KEY, get_completed_games, to_team_games

logger = logging.getLogger(__name__)

# Maximum number of (team, opponent) pairs for a league to be solved in a single task.
MAX_PAIRINGS_IN_TASK = 500_000

# The matrix has no eigenvalue below 2, so each rating's error is at most half this residual.
_RESIDUAL_TOLERANCE = 1e-10
_SCHEMA = (
    "league_id bigint, team_name string, game_cnt bigint, win_cnt bigint, rating double"
)


def compute_colley_ratings(
    games: DataFrame, max_pairings_in_task: int = MAX_PAIRINGS_IN_TASK
) -> DataFrame:
    """Return the game count, win count and Colley rating for each team in each league."""
    pairings = materialize(
        to_team_games(get_completed_games(games))
        .groupBy(*TEAM_KEY, "opponent")
        .agg(count("*").alias("meetings"), count_if("won").alias("wins"))
    )
    return apply_by_group_size(
        pairings,
        ["league_id"],
        is_large=count("*") > max_pairings_in_task,
        small=_solve_with_pandas,
        large=_solve_with_joins,
    )


def _solve_with_pandas(pairings: DataFrame) -> DataFrame:
    def solve_league(league_pdf: pd.DataFrame) -> pd.DataFrame:
        team_idx, team_names = pd.factorize(league_pdf["team_name"])
        opponent_idx = team_names.get_indexer(league_pdf["opponent"])
        meetings = league_pdf["meetings"].to_numpy()
        game_counts = np.bincount(team_idx, meetings).astype(np.int64)
        win_counts = np.bincount(team_idx, league_pdf["wins"]).astype(np.int64)
        rating = np.full(len(team_names), 0.5)
        residual = direction = win_counts - game_counts / 2
        while (squared_residual := residual @ residual) > _RESIDUAL_TOLERANCE**2:
            matvec = (2 + game_counts) * direction - np.bincount(
                team_idx, meetings * direction[opponent_idx]
            )
            alpha = squared_residual / (direction @ matvec)
            rating = rating + alpha * direction
            residual = residual - alpha * matvec
            direction = residual + (residual @ residual) / squared_residual * direction
        return pd.DataFrame(
            {
                "league_id": league_pdf["league_id"].iloc[0],
                "team_name": team_names,
                "game_cnt": game_counts,
                "win_cnt": win_counts,
                "rating": rating,
            }
        )

    return pairings.groupBy("league_id").applyInPandas(solve_league, _SCHEMA)


def _solve_with_joins(pairings: DataFrame) -> DataFrame:
    """Solve all leagues as one block-diagonal system, with ratings initialized to 0.5."""
    initial_residual = col("win_cnt") - col("game_cnt") / 2
    state = (
        pairings.groupBy(*TEAM_KEY)
        .agg(F.sum("meetings").alias("game_cnt"), F.sum("wins").alias("win_cnt"))
        .withColumns(
            {
                "rating": lit(0.5),
                "residual": initial_residual,
                "direction": initial_residual,
            }
        )
    )
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    while True:
        state, metrics = materialize_with_metrics(
            _with_matrix_vector_product(state, pairings),
            error=F.sum(residual * residual),
            curvature=F.sum(direction * matvec),
            residual_image=F.sum(residual * matvec),
            image_image=F.sum(matvec * matvec),
        )
        logger.info("squared residual: %s", metrics["error"])
        if metrics["error"] <= _RESIDUAL_TOLERANCE**2:
            return state.select(*TEAM_KEY, "game_cnt", "win_cnt", "rating")
        alpha = metrics["error"] / metrics["curvature"]
        beta = (alpha * metrics["image_image"] - metrics["residual_image"]) / metrics[
            "curvature"
        ]
        state = state.withColumns(
            {
                "rating": col("rating") + alpha * direction,
                "residual": residual - alpha * matvec,
                "direction": residual - alpha * matvec + beta * direction,
            }
        )


def _with_matrix_vector_product(state: DataFrame, pairings: DataFrame) -> DataFrame:
    """Set `image` to the product of the system matrix and `direction`. The matrix is symmetric."""
    opponent_sums = (
        skew_aware_join(pairings, state.select(*TEAM_KEY, "direction"), TEAM_KEY)
        .groupBy("league_id", col("opponent").alias("team_name"))
        .agg(F.sum(col("meetings") * col("direction")).alias("received"))
    )
    matvec = (2 + col("game_cnt")) * col("direction") - col("received")
    return (
        state.join(opponent_sums, TEAM_KEY).withColumn("image", matvec).drop("received")
    )
