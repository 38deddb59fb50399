"""Toxicity classifier tests. All abusive texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from statline.llm import jobs
from statline.llm.abuse_terms import (
    NUM_FOLDS,
    Lexicon,
    normalize_words,
    deobfuscate_words,
)
from statline.llm.boosting import (
    BoostedTrees,
    IsotonicCalibrator,
    fit_platt_scaling,
    sigmoid,
)
from statline.llm.tables import TABLE_SCHEMAS
from statline.llm.toxicity import fit_toxicity, score_toxicity, extract_text_features
from tests.llm.corpus import EDGE_CASE_ROWS, VOCABULARY, make_numbered_documents, prose
from tests.made_up import make_df
from tests.support import apply_column_function, rows

EMPTY_LEXICON = Lexicon(
    pa.array([], pa.string()), np.zeros((0, NUM_FOLDS + 1), np.float32)
)


def test_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(0).normal(size=(3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    trees = BoostedTrees.fit(
        features[:2_500], labels[:2_500], trees=15, depth=3, rate=0.5
    )
    margins = trees.margins(features[2_500:])
    assert np.mean((margins > 0) == labels[2_500:]) > 0.95
    margin_expr = expr(trees.as_sql("value[{}]".format))
    sql_margins = apply_column_function(
        spark, lambda _: margin_expr, features[2_500:].tolist(), "array<double>"
    )
    assert sql_margins == pytest.approx(margins)


def test_calibration_recovers_true_probabilities():
    calibrator = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1])
    )
    assert calibrator(np.array([0, 2.5, 9])).tolist() == [0, 0.5, 1]
    rng = np.random.default_rng(1)
    margins = rng.normal(size=300_000)
    labels = rng.random(len(margins)) < sigmoid(2 * margins - 1)
    grid = np.linspace(-2, 2, 9)
    assert IsotonicCalibrator.fit(margins, labels)(grid) == pytest.approx(
        sigmoid(2 * grid - 1), abs=0.04
    )
    assert fit_platt_scaling(margins, labels) == pytest.approx((2, -1), abs=0.06)


def test_normalizes_and_deobfuscates_words():
    raw_words = pa.array(
        ["“Id10t!”", "s.t.u.p.i.d", "LOOOOSER", "$cum,", "fool", "éé", "..."]
    )
    expected = ["idiot", "stupid", "loser", "scum", "fool", "éé", ""]
    assert deobfuscate_words(normalize_words(raw_words)).to_pylist() == expected


def test_features_capture_insult_proximity_and_are_independent_of_batching():
    texts = [
        "so you",
        "idiot said one two three you",
        "one two three said you idiot",
        "",
    ]
    batched = extract_text_features(pa.array(texts), EMPTY_LEXICON)
    assert np.array_equal(
        batched,
        [extract_text_features(pa.array([text]), EMPTY_LEXICON)[0] for text in texts],
    )
    assert not np.array_equal(batched[1], batched[2])


def test_detects_held_out_abuse_from_learned_stems_and_targeted_insults(
    spark, tmp_path
):
    rng = random.Random(2)

    def make_text(doc_id):
        insult = rng.choice(["idiot", "1d1ot", "MORON", "looooser"])
        phrases = [
            f"you {insult}",
            f"grov{rng.choice(VOCABULARY)}",
            f"the {insult}",
            "you",
            "",
        ]
        return f"{prose(doc_id, 40)} {phrases[doc_id % 5]} {prose(-doc_id - 1, 40)}"

    # Flip the held-out labels to check that they do not leak into training.
    held_out_ids = {n for n in range(1_000) if zlib.crc32(str(n).encode()) % 5 == 0}
    labels = [(n, None, int((n % 5 < 2) != (n in held_out_ids))) for n in range(1_000)]
    make_numbered_documents(spark, list(map(make_text, range(1_000)))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, TABLE_SCHEMAS["labels"], labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions = rows(
        jobs.toxicity_scores(spark, str(tmp_path)).filter("held_out"),
        "doc_id",
        "predicted",
    )
    assert {n for n, _ in predictions} == held_out_ids
    assert np.mean([predicted == (n % 5 < 2) for n, predicted in predictions]) > 0.97


@pytest.mark.parametrize(
    "labels", [[], [(-1, 1), (-4, 0), (-4, 1), (-21, None), (None, 1), (-8, 0)]]
)
def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, odd_docs, no_docs, labels
):
    model = fit_toxicity(odd_docs, make_df(spark, "doc_id long, toxic int", labels))
    scores = [score for (score,) in rows(score_toxicity(odd_docs, model), "score")]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= bool(labels) for score in scores)
    assert score_toxicity(no_docs, model).isEmpty()
