"""Toxicity scoring with gradient-boosted trees over a small set of dense text features.

The features are term densities for a fixed and a learned lexicon, the distance from those terms
to a second-person pronoun, and the rates of uppercase, punctuation and obfuscated spellings.
Isotonic regression calibrates the trees' margins into probabilities.

To avoid label leakage, a labelled text's lexicon features and the margins used for calibration
are both computed out-of-fold. Folds are assigned by content, so near-duplicates usually fall in
the same fold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, xxhash64

from statline.llm import abuse_terms
from statline.llm.abuse_terms import (
    NUM_FOLDS,
    Lexicon,
    normalize_words,
    deobfuscate_words,
)
from statline.llm.boosting import BoostedTrees, IsotonicCalibrator
from statline.llm.chunks import (
    CharacterClass,
    Words,
    to_list_array,
    count_character_classes,
    map_text_chunks,
    start_offsets,
    hash_strings,
    iter_text_chunks,
)
from statline.llm.columns import sanitize_text
from statline.operators.reuse import materialize
from statline.shipping import ship_package

MAX_LABELLED = 25_000

# Evidence thresholds for learned terms; each one gets its own count feature.
_EVIDENCE_LEVELS = (5, 10, 18)
_NEAR_WORDS, _FAR_WORDS = 3, 50

_fit_trees = partial(BoostedTrees.fit, trees=40, depth=4, rate=0.25)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted state needed for scoring. Its size is bounded by the lexicon size."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_labelled` documents are sampled by id hash. Identical texts are deduplicated and
    count as toxic if any of their labels is 1. With no toxic examples, every score is 0.
    """
    ship_package(docs.sparkSession)
    examples = _build_training_examples(docs, labels, max_labelled)
    lexicon = abuse_terms.fit_lexicon(examples)

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            chunk_features = extract_text_features(
                chunk["text"], lexicon, chunk["fold"].to_numpy()
            )
            feature_lists = to_list_array(
                chunk_features.ravel(),
                np.full(len(chunk_features), chunk_features.shape[1]),
            )
            yield chunk.drop_columns("text").append_column("features", feature_lists)

    schema = "text_hash bigint, toxic int, fold bigint, features array<double>"
    table = (
        examples.mapInArrow(featurize_batches, schema).toArrow().sort_by("text_hash")
    )
    targets = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()
    num_features = extract_text_features(pa.array([""]), lexicon).shape[1]
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(len(targets), num_features)
    )

    margins = np.zeros(len(features))
    for fold in range(NUM_FOLDS):
        in_fold = folds == fold
        margins[in_fold] = _fit_trees(features[~in_fold], targets[~in_fold]).margins(
            features[in_fold]
        )
    return ToxicityModel(
        lexicon, _fit_trees(features, targets), IsotonicCalibrator.fit(margins, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the toxicity probability as `score` for each row of `docs`.

    The score depends only on `text`. Rows with null or empty text, rows with null ids and
    duplicate rows are all scored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        local_model = broadcast_model.value
        return {
            "score": local_model.calibration(
                local_model.trees.margins(
                    extract_text_features(texts, local_model.lexicon)
                )
            )
        }

    return map_text_chunks(docs.select("doc_id", "text"), score_texts, "score double")


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray | None = None
) -> np.ndarray:
    """Return one feature row per text. If `folds` is given, lexicon features are out-of-fold."""
    words = Words.of(texts)
    char_counts = count_character_classes(texts)
    normalized = normalize_words(words.distinct)
    deobfuscated = deobfuscate_words(normalized)

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.ids]

    def match_terms(terms: list[str]) -> np.ndarray:
        return expand_to_words(
            pc.is_in(deobfuscated, deobfuscate_words(pa.array(terms)))
        )

    def count_per_text(selector: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[selector], minlength=len(texts))

    fold_columns = NUM_FOLDS if folds is None else folds[words.owners]
    evidence = lexicon.evidence_of(deobfuscated)[words.ids, fold_columns]
    is_insult = match_terms(abuse_terms.INSULTS)
    is_abuse = is_insult | (evidence >= _EVIDENCE_LEVELS[1])
    is_obfuscated = expand_to_words(pc.not_equal(normalized, deobfuscated))
    is_uppercase = expand_to_words(pc.utf8_is_upper(words.distinct))
    max_evidence = np.zeros(len(texts), np.float32)
    np.maximum.at(max_evidence, words.owners, evidence)

    abuse_positions = np.flatnonzero(is_abuse)
    distances = _nearest_word_distances(
        abuse_positions,
        np.flatnonzero(match_terms(abuse_terms.SECOND_PERSON)),
        words.owners,
    )
    min_distance = np.full(len(texts), _FAR_WORDS)
    np.minimum.at(min_distance, words.owners[abuse_positions], distances)

    term_masks = [
        is_insult,
        is_abuse,
        *(evidence >= threshold for threshold in _EVIDENCE_LEVELS),
    ]
    counts = [
        count_per_text(selector)
        for selector in (
            *term_masks,
            abuse_positions[distances <= _NEAR_WORDS],
            is_abuse & is_obfuscated,
        )
    ]
    count_matrix = np.column_stack(
        [*counts, count_per_text(is_obfuscated), count_per_text(is_uppercase)]
    )
    char_classes = [
        CharacterClass.CAPITAL,
        CharacterClass.EMPHASIS,
        CharacterClass.PUNCTUATION,
        CharacterClass.SYMBOL,
    ]
    return np.column_stack(
        [
            *counts,
            max_evidence,
            min_distance,
            np.log1p(words.counts),
            count_matrix / np.maximum(words.counts, 1)[:, None],
            char_counts[:, char_classes]
            / np.maximum(char_counts.sum(axis=1), 1)[:, None],
        ]
    )


def _nearest_word_distances(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return word distances to the nearest target in the same text, capped at `_FAR_WORDS`."""
    # Offset each text so that a position cannot match a target in another text.
    positions, targets = (
        indices + text_indices[indices] * _FAR_WORDS for indices in (positions, targets)
    )
    padded_targets = np.concatenate([[-_FAR_WORDS], targets, [np.iinfo(np.int64).max]])
    next_indices = padded_targets.searchsorted(positions)
    return np.minimum(
        np.minimum(
            padded_targets[next_indices] - positions,
            positions - padded_targets[next_indices - 1],
        ),
        _FAR_WORDS,
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return a materialized DataFrame of deduplicated texts with `toxic` and `fold` columns."""
    # The limit bounds the broadcast size, so the join does not need to shuffle document texts.
    sampled_labels = (
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    distinct_texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text").alias("text_hash"))
        .agg(F.max("toxic").alias("toxic"), first("text").alias("text"))
    )

    def assign_folds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            hashes, counts = words.window_hashes(hash_strings(words.distinct), 3)
            min_hashes = np.minimum.reduceat(hashes, start_offsets(counts))
            yield chunk.append_column(
                "fold", pa.array((min_hashes % NUM_FOLDS).astype(np.int64))
            )

    schema = "text_hash bigint, toxic int, text string, fold bigint"
    return materialize(distinct_texts.mapInArrow(assign_folds, schema))
