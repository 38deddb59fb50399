"""PII detection and redaction using gradient boosting over candidate spans.

Generators propose overlapping spans, boosted trees score each on its format and context, and spans
whose calibrated probability reaches the threshold for their kind are redacted. Well-formed email
addresses, IP addresses, card numbers and international phone numbers are always redacted.

The trees are compiled into a SQL expression, so texts are processed with built-in functions only,
in the task that reads them, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from statline.llm import pii_candidates
from statline.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from statline.llm.columns import bind, prefix_scan, sanitize_text
from statline.llm.pii_candidates import KINDS
from statline.llm.pii_examples import generate_synthetic_examples
from statline.operators.reuse import with_columns_evaluated_once

MAX_CANDIDATES = 100_000

# Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 1.5

_DEFAULT_EXAMPLES = 6000
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their Platt scaling parameters, and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


@lru_cache(maxsize=1)
def default_pii_model(spark: SparkSession) -> PiiModel:
    """Return a model trained on synthetic sentences, fitted once per session."""
    return fit_pii_model(generate_synthetic_examples(spark, _DEFAULT_EXAMPLES))


def fit_pii_model(
    annotated_df: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiModel:
    """Train on rows of `text` and all its `spans`, each a struct of `kind`, `start` and `end`.

    A candidate is labeled positive if it closely overlaps a span of the same kind. At most
    `max_candidates` are sampled by hash. Candidates from about a quarter of the texts are held out
    to calibrate the trees and to choose, for each kind, the threshold that minimizes the cost of
    false negatives and false positives.
    """

    def matches_annotation(candidate: Column) -> Column:
        def matches_span(span: Column) -> Column:
            overlap = least(candidate["end"], span["end"]) - greatest(
                candidate["start"], span["start"]
            )
            union = greatest(candidate["end"], span["end"]) - least(
                candidate["start"], span["start"]
            )
            return (span["kind"] == candidate["kind"]) & (
                overlap >= _MIN_OVERLAP * union
            )

        return coalesce(exists("spans", matches_span), lit(False))

    candidate_col = col("one")
    sample = (
        _with_candidates(annotated_df.select("text", "spans"))
        .withColumn("one", explode("candidates"))
        .select(
            xxhash64("text").alias("draw"),
            "one.kind",
            matches_annotation(candidate_col).alias("is_right"),
            pii_candidates.features(candidate_col).alias("features"),
        )
        .orderBy("draw", "features")
        .limit(max_candidates)
        .collect()
    )
    if not sample:
        raise ValueError("the annotated texts hold no candidate to learn from")
    text_hashes, kinds, labels, features = map(np.array, zip(*sample, strict=True))
    is_holdout = text_hashes % 4 == 0
    trees = BoostedTrees.fit(
        features[~is_holdout], labels[~is_holdout], trees=30, depth=5, rate=0.4
    )
    slope, intercept = fit_platt_scaling(
        trees.margins(features[is_holdout]), labels[is_holdout]
    )
    probs = sigmoid(slope * trees.margins(features) + intercept)
    thresholds = {}
    for kind in KINDS:
        mask = is_holdout & (kinds == kind)
        thresholds[kind] = _min_cost_threshold(
            probs[mask], labels[mask], false_negative_cost
        )
    return PiiModel(trees, slope, intercept, thresholds)


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return the `doc_id` and PII `spans` for each row of `docs`. A null `text` has no spans.

    A span has a `kind`, a `start` and an exclusive `end` in code points, a probability (`chance`),
    and a `certain` flag that is set if its format alone identifies it as PII. Spans are sorted by
    start, then in `KINDS` order. They may overlap, but a span contained in another is dropped
    unless it is certain; among spans with the same bounds, the most probable is kept. Null IDs and
    duplicate rows are preserved, and other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select("doc_id", "spans")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace every PII span in `text` with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved. Texts that are null, empty or have no spans are unchanged.
    Overlapping spans are fully redacted and each get a placeholder.
    """
    # Temporarily rename the other columns by position to avoid name collisions.
    names = [
        name if name == "text" else f"column{n}" for n, name in enumerate(docs.columns)
    ]
    spans = col("spans")
    text = when(size(spans) > 0, _redact_spans(col("content"), spans)).otherwise(
        col("text")
    )
    spans_df = _with_spans(docs.toDF(*names), model)
    return spans_df.withColumn("text", text).select(*names).toDF(*docs.columns)


def _min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties toward the perfectly calibrated optimum."""

    def cost(threshold: float) -> tuple[float, float]:
        false_neg = labels & (probs < threshold)
        false_pos = ~labels & (probs >= threshold)
        return false_negative_cost * false_neg.sum() + false_pos.sum(), abs(
            threshold - 1 / (1 + false_negative_cost)
        )

    return float(min(np.linspace(0.1, 0.9, 17), key=cost))


def _with_candidates(docs: DataFrame) -> DataFrame:
    content = col("content")
    sanitized_df = with_columns_evaluated_once(docs, content=sanitize_text())
    triggers_df = with_columns_evaluated_once(
        sanitized_df, triggers=pii_candidates.triggers(content)
    )
    return with_columns_evaluated_once(
        triggers_df, candidates=pii_candidates.candidates(content, col("triggers"))
    )


def _with_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    features = transform(
        "candidates", lambda candidate: pii_candidates.features(candidate)
    )
    margins = expr(f"transform(features, x -> {model.trees.as_sql('x[{}]'.format)})")
    thresholds = lit([model.thresholds[kind] for kind in KINDS])

    def to_span(candidate: Column, margin: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            (array_position(lit(list(KINDS)), candidate["kind"]).cast("int") - 1).alias(
                "rank"
            ),
            candidate["end"].alias("end"),
            candidate["kind"].alias("kind"),
            (1 / (1 + exp(-model.slope * margin - model.intercept))).alias("chance"),
            candidate["certain"].alias("certain"),
        )

    accepted = F.filter(
        zip_with("candidates", margins, to_span),
        lambda span: span["certain"] | (span["chance"] >= thresholds[span["rank"]]),
    )
    scored_df = with_columns_evaluated_once(
        with_columns_evaluated_once(_with_candidates(docs), features=features),
        accepted=accepted,
    )
    sorted_spans = sort_array(_drop_nested_spans(col("accepted")))
    return with_columns_evaluated_once(
        scored_df, spans=transform(sorted_spans, lambda span: span.dropFields("rank"))
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans that are contained in another span, unless they are flagged `certain`."""

    def with_sort_keys(span: Column) -> Column:
        keys = [span["start"], -span["end"], ~span["certain"], -span["chance"]]
        return struct(
            *[key.alias(f"by{n}") for n, key in enumerate(keys)], span.alias("span")
        )

    def drop_covered(sorted_spans: Column) -> Column:
        return bind(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            ),
        )

    return bind(sort_array(transform(spans, with_sort_keys))["span"], drop_covered)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, then the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text` with placeholders.

    Slices UTF-32 bytes, because slicing a string by code point scans it from the start each time.
    """

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                encoded, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = slice_text(max_ends[i], span["start"])
            return when(span["end"] > max_ends[i], concat(prefix, placeholder))

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    inputs = struct(
        encode(text, "UTF-32").alias("encoded"),
        _running_max_end(spans).alias("covered"),
    )
    return bind(
        inputs, lambda fields: build_redacted_text(fields["encoded"], fields["covered"])
    )
