"""Per-game Elo ratings.

A rating depends on all earlier games in its league, so each league is split into sequential
batches of bounded size, and only the team ratings are carried from one batch to the next.
Leagues are processed in parallel, and updates for independent games are vectorized.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from statline.operators.lookups import skew_aware_join
from statline.operators.ordered import with_preceding_aggregates
from statline.operators.picking import max_row_per_key
from statline.operators.reuse import materialize, materialize_with_metrics
from statline.plans.games.results import PLAY_ORDER, get_completed_games
from statline.shipping import ship_package

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 100.0
# Rating difference at which a win is ten times as likely as a loss.
SCALE = 400.0
# Maximum rating change per game.
K_FACTOR = 20.0

GAMES_PER_BATCH = 100_000

_SIDES = ("home", "visitor")
_RATING_COLUMNS = (
    "home_before",
    "visitor_before",
    "home_expected",
    "home_after",
    "visitor_after",
)


def compute_rating_history(
    games: DataFrame, games_per_batch: int = GAMES_PER_BATCH
) -> DataFrame:
    """Compute pre- and post-game ratings and the home win probability for each completed game."""
    ship_package(games.sparkSession)
    completed = get_completed_games(games).select(
        "league_id", *PLAY_ORDER, *_SIDES, "home_won"
    )
    block = struct("game_date", floor(col("game_id") / games_per_batch))
    numbered = with_preceding_aggregates(
        completed, ["league_id"], PLAY_ORDER, block, {"turn": lit(1)}
    )
    # Prefix team names with the league ID because they are not unique across leagues.
    team_keys = {side: concat_ws(" ", "league_id", side) for side in _SIDES}
    batch_col = floor(col("turn") / games_per_batch)
    batched_games, metrics = materialize_with_metrics(
        numbered.withColumns({**team_keys, "stretch": batch_col}),
        games=count("*"),
        last=F.max("stretch"),
    )
    shard = pmod(
        xxhash64("league_id"), lit(math.ceil(metrics["games"] / games_per_batch) or 1)
    )
    schema = batched_games.withColumns(
        dict.fromkeys(_RATING_COLUMNS, lit(None).cast("double"))
    ).schema

    rated_batches, ratings = [], None
    for batch_id in range((metrics["last"] or 0) + 1):
        if rated_batches:
            rated_batches[-1] = materialize(rated_batches[-1])
            ratings = materialize(_get_latest_ratings(rated_batches[-1], ratings))
        batch = _with_ratings(batched_games.filter(col("stretch") == batch_id), ratings)
        rated_batches.append(batch.groupBy(shard).applyInArrow(_replay_games, schema))
    return reduce(DataFrame.union, rated_batches).select(
        "game_id", "league_id", *_RATING_COLUMNS
    )


def _with_ratings(games: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Add both teams' ratings as of the start of the batch."""
    for side in _SIDES:
        if ratings is None:
            games = games.withColumn(f"{side}_before", lit(INITIAL_RATING))
        else:
            side_ratings = ratings.select("team", "rating").toDF(side, f"{side}_before")
            games = skew_aware_join(games, side_ratings, [side], "left").fillna(
                {f"{side}_before": INITIAL_RATING}
            )
    return games


def _get_latest_ratings(
    rated_games: DataFrame, prior_ratings: DataFrame | None
) -> DataFrame:
    side_ratings = [
        rated_games.select(side, "turn", f"{side}_after") for side in _SIDES
    ]
    all_ratings = reduce(
        DataFrame.union,
        side_ratings if prior_ratings is None else [*side_ratings, prior_ratings],
    )
    return max_row_per_key(
        all_ratings.toDF("team", "turn", "rating"), ["team"], ["turn"]
    )


def _replay_games(games: pa.Table) -> pa.Table:
    """Rate games in vectorized passes. A game is ready once both teams' earlier games are rated."""
    games, n_games = games.sort_by("turn"), games.num_rows
    # For game i, array slot i holds the home team and slot n_games + i holds the visitor.
    team_keys = pa.concat_arrays([games[side].combine_chunks() for side in _SIDES])
    team_codes = team_keys.dictionary_encode().indices.to_numpy()
    sorted_slots = np.lexsort((np.arange(2 * n_games) % n_games, team_codes))
    same_team_idx = np.flatnonzero(np.diff(team_codes[sorted_slots]) == 0)
    next_slot = np.full(2 * n_games, -1)
    has_rating = np.ones(2 * n_games, bool)
    next_slot[sorted_slots[same_team_idx]] = sorted_slots[same_team_idx + 1]
    has_rating[sorted_slots[same_team_idx + 1]] = False

    before = np.concatenate([games[f"{side}_before"] for side in _SIDES])
    after = np.empty(2 * n_games)
    expected = np.empty(n_games)
    home_won = games["home_won"].to_numpy()
    ready = np.arange(n_games)
    while len(ready := ready[has_rating[ready] & has_rating[ready + n_games]]):
        rating_diff = before[ready] + HOME_ADVANTAGE - before[ready + n_games]
        expected[ready] = 1 / (1 + 10 ** (-rating_diff / SCALE))
        delta = K_FACTOR * (home_won[ready] - expected[ready])
        slots = np.append(ready, ready + n_games)
        after[slots] = before[slots] + np.append(delta, -delta)
        slots = slots[next_slot[slots] >= 0]
        before[next_slot[slots]], has_rating[next_slot[slots]] = after[slots], True
        ready = np.unique(next_slot[slots] % n_games)

    rating_columns = dict(
        zip(
            _RATING_COLUMNS,
            [*np.split(before, 2), expected, *np.split(after, 2)],
            strict=True,
        )
    )
    return pa.table({name: games[name] for name in games.column_names} | rating_columns)
