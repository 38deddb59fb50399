"""Quality filtering with two fixed thresholds and robust outlier detection per language and source.

Typical statistics vary by source, such as a forum versus a journal, so beyond the fixed thresholds
each document is compared with its own group. Its statistics are variance-stabilized, and it is
rejected if they are far from the group's minimum covariance determinant (MCD) estimate.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from statline.llm.chunks import (
    CharacterClass,
    Words,
    count_character_classes,
    map_text_chunks,
    concat_ranges,
    splitmix64_finalize,
    start_offsets,
)
from statline.llm.columns import document_key, join_decisions, sanitize_text
from statline.llm.mcd import MIN_GROUP_SIZE, chi_square_quantile, with_robust_distance
from statline.operators.reuse import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Fraction of documents that would be rejected if their features were normally distributed.
FALSE_ALARM_RATE = 1e-4

# Resolution of each transformed feature: differences this small are treated as noise.
FEATURE_RESOLUTION = {
    "word_length": 0.08,
    "capitals": 0.06,
    "digits": 0.12,
    "symbols": 0.04,
    "punctuation": 0.06,
    "duplicate_lines": 0.15,
    "repeated_windows": 0.15,
    "stutter": 0.08,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    docs: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return metrics and a `kept` flag for each row of `doc_id`, `text`, `lang` and `source`.

    Counts words, code points in words, the symbols `#*$%&|<>`, non-blank lines that duplicate an
    earlier line, and words covered by 8-grams that occur more than once in the text.
    `base_failed` flags texts with under 20 words, including null texts, or with over 30% of their
    words in repeated 8-grams. These are rejected and excluded from the estimates, in which
    duplicate texts count only once.

    `distance` is measured within `group`: the language and source, falling back to the language
    and then the whole corpus if there are too few documents. If the corpus is also too small, it
    is null and only the fixed thresholds apply. A null language or source is treated as a distinct
    value. Duplicate rows get the same result, other columns are ignored, and empty input produces
    empty output.
    """
    flagged_df = _with_quality_flags(docs, false_alarm_rate, min_group_size)
    return flagged_df.select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance", "group"
    )


def filter_by_quality(
    docs: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns."""
    rejected_df = (
        _with_quality_flags(docs, false_alarm_rate, min_group_size)
        .filter("NOT kept")
        .select("key")
    )
    return join_decisions(
        docs, _key(), materialize(rejected_df.distinct()), "left_anti"
    ).select("doc.*")


def _key() -> Column:
    return document_key(sanitize_text(), to_json(struct("lang", "source")))


def _with_quality_flags(
    docs: DataFrame, false_alarm_rate: float, min_group_size: int
) -> DataFrame:
    stats_df = map_text_chunks(
        docs.select(_key().alias("key"), "lang", "source", "text"),
        text_statistics,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS) + ", vector array<float>",
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = with_robust_distance(
        materialize(stats_df),
        ["lang", "source"],
        list(FEATURE_RESOLUTION.values()),
        sample_id=when(~base_failed, col("key.content")),
        min_group_size=min_group_size,
    )
    max_distance = math.sqrt(
        chi_square_quantile(1 - false_alarm_rate, len(FEATURE_RESOLUTION))
    )
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    return scored_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & is_inlier}
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `COUNT_COLUMNS` and a `vector` of the `FEATURE_RESOLUTION` features for each text."""
    words = Words.of(texts)
    char_counts = count_character_classes(texts)
    word_chars = char_counts.sum(axis=1) - char_counts[:, CharacterClass.SPACE]
    duplicate_lines, duplicate_chars = _count_duplicate_lines(texts)
    n_repeat_words = _count_words_in_repeated_windows(words)
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Apply the variance-stabilizing arcsine square root transform to `count / total`."""
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    punctuation_chars = (
        char_counts[:, CharacterClass.PUNCTUATION]
        + char_counts[:, CharacterClass.EMPHASIS]
    )
    features = {
        "word_length": np.log((word_chars + 1) / (words.counts + 1)),
        "capitals": arcsine_ratio(char_counts[:, CharacterClass.CAPITAL], word_chars),
        "digits": arcsine_ratio(char_counts[:, CharacterClass.DIGIT], word_chars),
        "symbols": arcsine_ratio(char_counts[:, CharacterClass.SYMBOL], word_chars),
        "punctuation": arcsine_ratio(punctuation_chars, word_chars),
        "duplicate_lines": arcsine_ratio(duplicate_chars, char_counts.sum(axis=1)),
        "repeated_windows": arcsine_ratio(n_repeat_words, words.counts),
        "stutter": arcsine_ratio(words.totals(repeats_previous), words.counts),
    }
    counts = [
        words.counts,
        word_chars,
        char_counts[:, CharacterClass.SYMBOL],
        duplicate_lines,
        n_repeat_words,
    ]
    vector = np.column_stack([features[name] for name in FEATURE_RESOLUTION]).astype(
        np.float32
    )
    return dict(zip(COUNT_COLUMNS, counts, strict=True), vector=vector)


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier line, and their code points."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_idx = pc.list_parent_indices(lines_per_text).to_numpy()
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate[np.unique(text_idx * len(lines) + line_ids, return_index=True)[1]] = (
        False
    )
    lengths = pc.utf8_length(lines.filter(is_duplicate)).to_numpy()
    text_idx = text_idx[is_duplicate]
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx, lengths, len(texts)
    )


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    word_hashes = splitmix64_finalize(np.arange(len(words.distinct), dtype=np.uint64))
    hashes, window_counts = words.window_hashes(word_hashes, REPEAT_WINDOW)
    hashes += np.repeat(np.arange(len(words.counts), dtype=np.uint64), window_counts)
    order = np.argsort(hashes)
    equals_next = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order[equals_next]] = is_repeated[order[equals_next + 1]] = True
    # Count each repeated window only up to the start of the next, to avoid double counting words.
    starts = concat_ranges(start_offsets(words.counts), window_counts)[is_repeated]
    covered_counts = np.minimum(np.diff(starts, append=len(words.ids)), REPEAT_WINDOW)
    return np.bincount(words.owners[starts], covered_counts, len(words.counts))
