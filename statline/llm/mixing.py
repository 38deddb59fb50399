"""Resample sources to target mixture weights using pivotal dependent rounding.

A source's target divided by its size is the expected number of copies of each of its documents.
Fractional parts are rounded with the pivotal method (Deville and Tillé, 1998): word mass is moved
randomly between two documents at a time, so that one is fully included or excluded. Each step
preserves the source total and both documents' expected copies. Blocks of documents are rounded in
parallel, and each passes at most one unresolved document to the next level of a tree reduction.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from statline.llm.columns import document_key, join_decisions, sanitize_text
from statline.operators.lookups import skew_aware_join
from statline.operators.ordered import with_preceding_aggregates
from statline.operators.reuse import materialize, materialize_with_metrics
from statline.shipping import ship_package

MAX_COPIES = 3
BLOCK_SIZE = 1_000

_WORD = r"[^\x20\x09-\x0D]++"
_EPSILON = 1e-9


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign each `source` a `weight` cycling from 1 to `period`, by code point with null last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    block_key = struct("is_null", substring("source", 1, 4))
    ranked = with_preceding_aggregates(
        sources, [], ["source"], block_key, totals={"earlier": lit(1)}
    )
    return ranked.select("source", (col("earlier") % period + 1).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the `copies` of each row for a mix of `fraction` times the corpus word count.

    The word budget is allocated by `weights`, a table of `source` and `weight`. Null is a valid
    source, and sources without a weight get no budget. Each `target` is capped at `max_copies`
    times `source_size`, and the excess is redistributed to the other sources. `size` is a row's
    word count and `taken` is `size * copies`. A source's sampled words differ from its target by
    at most half a document, because the last unresolved one is rounded to the nearest integer.

    Rows without words get zero copies. Duplicate rows are rounded as one document and get the same
    copy count. The result depends on the seed, but not on row order or partitioning.
    """
    doc_sizes, copy_counts = _compute_copy_counts(
        docs, weights, fraction, max_copies, seed, block_size
    )
    return skew_aware_join(doc_sizes, copy_counts, ["key"]).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "origin.source",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, keeping all columns."""
    _, copy_counts = _compute_copy_counts(
        docs, weights, fraction, max_copies, seed, BLOCK_SIZE
    )
    sampled = copy_counts.filter("copies > 0").select("key", "copies")
    return join_decisions(docs, _key(), sampled).select(
        inline(array_repeat("doc", col("copies")))
    )


def with_source_targets(
    sources: DataFrame, word_budget: float, max_copies: int
) -> DataFrame:
    """Add `target`, allocating `word_budget` by `weight`, capped at `max_copies * source_size`."""
    cap = (col("source_size") * max_copies).cast("double")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = max(
            words_per_weight, (word_budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def pivotal_rounding(
    probs: list[float], masses: list[float], draws: list[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, using one uniform draw for each.

    Preserves the mass-weighted sum exactly, and each probability in expectation.
    """
    probs, pivot = list(probs), None
    for current, draw in enumerate(draws):
        if pivot is not None:
            pivot_mass = probs[pivot] * masses[pivot]
            pair_mass = pivot_mass + probs[current] * masses[current]
            upper = min(masses[pivot], pair_mass)
            lower = max(0.0, pair_mass - masses[current])
            pivot_mass = upper if draw * (upper - lower) < pivot_mass - lower else lower
            probs[pivot] = _snap_to_integer(pivot_mass / masses[pivot])
            probs[current] = _snap_to_integer(
                (pair_mass - pivot_mass) / masses[current]
            )
        unresolved = (i for i in (pivot, current) if i is not None and 0 < probs[i] < 1)
        pivot = next(unresolved, None)
    return probs


def _snap_to_integer(prob: float) -> float:
    return float(round(prob)) if abs(prob - round(prob)) < _EPSILON else prob


def _key() -> Column:
    return document_key(sanitize_text(), isnull("source"), "source")


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float,
    max_copies: int,
    seed: int,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the key, source and size of each row, and the copy count for each key."""
    if block_size < 2:
        raise ValueError("a block must hold at least two documents")
    source_key = struct("source").alias("origin")
    word_count = regexp_count(sanitize_text(), lit(_WORD)).cast("bigint")
    doc_sizes = materialize(
        docs.select(_key().alias("key"), source_key, word_count.alias("size"))
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    source_weights = weights.groupBy(source_key).agg(
        greatest(F.sum("weight"), lit(0.0)).alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        source_totals.join(source_weights, "origin", "left").fillna({"weight": 0.0}),
        words=F.sum("source_size"),
        largest=F.max("n"),
    )
    targets = with_source_targets(
        sources, fraction * (metrics["words"] or 0), max_copies
    )

    units = doc_sizes.groupBy("key", "origin").agg(F.sum("size").alias("mass"))
    sampling_rate = when(col("mass") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    unresolved = skew_aware_join(units, targets, ["origin"]).select(
        "key",
        "origin",
        "mass",
        "source_size",
        "target",
        floor(sampling_rate).alias("whole"),
        (sampling_rate - floor(sampling_rate)).alias("chance"),
        pmod(xxhash64("key", lit(seed)), "n").alias("block"),
    )
    rounded = _round_hierarchically(
        unresolved, metrics["largest"] or 0, block_size, seed
    )
    copies = (col("whole") + F.round("chance")).cast("int").alias("copies")
    return doc_sizes, rounded.select("key", "source_size", "target", copies)


def _round_hierarchically(
    units: DataFrame, n_blocks: int, block_size: int, seed: int
) -> DataFrame:
    """Round `chance` by tree reduction until at most one row per source is still fractional."""
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    resolved = []
    ship_package(units.sparkSession)
    while n_blocks > 1:
        hash_bits = xxhash64("key", lit(seed), lit(len(resolved)))
        level = units.withColumns(
            {
                "block": floor(col("block") / block_size),
                "draw": shiftrightunsigned(hash_bits, 11) / 2.0**53,
            }
        )
        rounded = level.groupBy("origin", "block").applyInArrow(
            _round_block, level.schema
        )
        materialized = materialize(rounded.drop("draw"))
        resolved.append(materialized.filter(~is_fractional))
        units = materialized.filter(is_fractional)
        n_blocks = -(-n_blocks // block_size)
    return reduce(DataFrame.unionByName, resolved, units)


def _round_block(block: pa.Table) -> pa.Table:
    # Process long documents first so that the unresolved one tends to be short.
    ordered = block.sort_by([("mass", "descending"), ("draw", "ascending")])
    probs = ordered["chance"].to_numpy().copy()
    masses = ordered["mass"].to_numpy()
    draws = ordered["draw"].to_numpy()
    # The sort order depends on the high bits of each draw, so use the low bits for rounding.
    rounding_draws = draws * 2**24 % 1
    is_fractional = probs > 0
    inputs = [
        values[is_fractional].tolist() for values in (probs, masses, rounding_draws)
    ]
    probs[is_fractional] = pivotal_rounding(*inputs)
    return ordered.set_column(
        ordered.column_names.index("chance"), "chance", pa.array(probs)
    )
