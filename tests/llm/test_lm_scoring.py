import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from statline.llm import jobs, sql
from statline.llm.attention import Architecture, AttentionModel, Trainer
from statline.llm.lm_scoring import score_documents, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_numbered_documents,
    prose,
)
from tests.support import assert_same_rows, rows

SMALL_ARCHITECTURE = Architecture(width=8, context=8, overlap=3, classes=12)
VOCAB_SIZE = 20


@pytest.fixture
def model():
    untrained = AttentionModel.untrained(
        np.arange(VOCAB_SIZE) + 1.0, np.arange(VOCAB_SIZE) % 2 == 0, SMALL_ARCHITECTURE
    )
    return replace(untrained, weights=untrained.weights.astype(np.float64) * 6)


def test_next_token_probabilities_sum_to_one_and_are_causal(model):
    inputs = np.tile(
        np.random.default_rng(0).integers(0, VOCAB_SIZE, 8), (VOCAB_SIZE, 1)
    )
    targets = np.repeat(np.arange(VOCAB_SIZE)[:, None], 8, axis=1)
    log_probs = model.token_log_chances(inputs, targets)
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1, abs=1e-5)
    inputs[:, 5] += 1 - 2 * (inputs[:, 5] > 0)
    changed = ~np.isclose(model.token_log_chances(inputs, targets), log_probs).all(
        axis=0
    )
    assert changed.tolist() == [False] * 5 + [True] * 3


def test_large_logits_do_not_overflow(model):
    scaled_model = replace(model, weights=model.weights.astype(np.float32) * 20)
    inputs, targets = np.meshgrid(np.arange(8), np.arange(VOCAB_SIZE))
    log_probs = scaled_model.token_log_chances(inputs, targets)
    assert np.isfinite(log_probs).all()
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1, abs=1e-5)


def test_overlapping_windows_score_each_token_once(model):
    rng = np.random.default_rng(1)
    eos_id = VOCAB_SIZE - 1
    sequences = [
        rng.integers(0, eos_id, size).tolist()
        for size in (0, 1, 7, 8, 9, 12, 13, 0, 40)
    ]

    def reference_log_probs(sequence):
        padded = [eos_id, *sequence, eos_id, *[0] * 8]
        for pos in range(len(sequence) + 1):
            start = max(0, (pos - 3) // 5 * 5)
            window = np.array([padded[start : start + 9]])
            yield model.token_log_chances(window[:, :-1], window[:, 1:])[0, pos - start]

    token_ids = np.array([token for sequence in sequences for token in sequence])
    actual = model.log_likelihoods(token_ids, np.array(list(map(len, sequences))))
    assert actual == pytest.approx(
        [sum(reference_log_probs(sequence)) for sequence in sequences]
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    [batch] = model.windows(rng.integers(0, VOCAB_SIZE - 1, 30), np.array([11, 19]), 0)
    row_indices, gradient = model.gradient(batch)

    def loss(row, column, step):
        weights = model.weights.copy()
        weights[row, column] += step
        log_probs = replace(model, weights=weights).token_log_chances(
            batch.inputs, batch.targets
        )
        return -log_probs[batch.counted].sum()

    numerical_gradient = [
        (loss(row, 2, 1e-5) - loss(row, 2, -1e-5)) / 2e-5 for row in row_indices
    ]
    assert gradient[:, 2] == pytest.approx(numerical_gradient, abs=1e-5)


def test_attention_learns_non_adjacent_dependencies():
    # Every other token is 0, and the ones between repeat the sequence's first token.
    first_tokens = np.random.default_rng(3).integers(1, 5, 100_000)
    token_ids = np.outer(first_tokens, [1, 0, 1, 0, 1, 0, 1]).ravel()
    counts = np.append(np.bincount(token_ids), len(first_tokens))
    trainer = Trainer(
        AttentionModel.untrained(counts, counts > 0, SMALL_ARCHITECTURE),
        rate=0.02,
        seed=0,
    )
    trainer.learn(token_ids, np.full(len(first_tokens), 7))
    pattern_score, corrupted_score = trainer.model.log_likelihoods(
        np.array([2, 0, 2, 0, 2, 0, 2, 2, 0, 3, 0, 1, 0, 4]), np.array([7, 7])
    )
    assert pattern_score > corrupted_score + 3


def test_held_out_sentences_score_higher_than_shuffled_text(spark, tmp_path):
    rng = random.Random(4)
    slots = ["the a one", "red old shy", "fox owl cat", "saw met led", "him her us"]

    def generate_sentences():
        return [rng.choice(slot.split()) for _ in range(60) for slot in slots]

    held_out_ids = [n for n in range(1_500) if zlib.crc32(str(n).encode()) % 10 == 0]
    texts = [generate_sentences() for _ in range(1_500)]
    for doc_id in held_out_ids[::2]:
        rng.shuffle(texts[doc_id])
    make_numbered_documents(spark, list(map(" ".join, texts))).coalesce(
        2
    ).write.parquet(f"{tmp_path}/documents.parquet")
    scored = (
        jobs.language_model_scores(spark, str(tmp_path)).filter("held_out").toArrow()
    )
    scores = dict(rows(scored, "doc_id", "score"))
    assert sorted(scores) == held_out_ids
    assert min(scores[n] for n in held_out_ids[1::2]) > max(
        scored["base_score"].to_pylist()
    )
    assert max(scores[n] for n in held_out_ids[::2]) < min(
        scored["base_score"].to_pylist()
    )


def test_frequency_scores_match_sql_when_most_words_need_a_join(spark, tokenizer):
    docs = make_numbered_documents(
        spark, [*map(prose, range(30)), *EDGE_CASE_TEXTS, "É É é ABC abc"]
    )
    train_df = docs.filter("doc_id % 3 != 0")
    model = train_language_model(train_df, tokenizer, max_common_words=50)
    expected = run_duckdb_query(
        sql.WORD_FREQUENCY_SCORES, documents=docs, training=train_df
    )
    assert_same_rows(
        score_documents(docs, model).select(*expected.column_names), expected
    )


def test_model_trained_on_empty_corpus_scores_edge_case_rows(
    odd_docs, no_docs, tokenizer
):
    model = train_language_model(no_docs, tokenizer)
    scored = rows(score_documents(odd_docs, model), "score", "n_known", "train_tokens")
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(-np.inf < score < 0 and counts == [0, 0] for score, *counts in scored)
    assert score_documents(no_docs, model).isEmpty()
