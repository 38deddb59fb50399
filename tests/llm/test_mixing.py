import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from statline.llm.mixing import (
    cyclic_weights,
    mix_documents,
    plan_mix,
    pivotal_rounding,
)
from tests.llm.corpus import EDGE_CASE_ROWS, doc, documents, split_words
from tests.made_up import make_df
from tests.support import rows


def test_pivotal_rounding_preserves_total_and_is_unbiased():
    probabilities = [0.2, 0.5, 0.9, 0.3, 0.6, 0.5]
    sizes = [7, 1, 3, 3, 10, 2]
    trials = np.random.default_rng(0).random((20_000, len(probabilities))).tolist()
    rounded = np.array(
        [pivotal_rounding(probabilities, sizes, draws) for draws in trials]
    )
    assert rounded @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert (rounded % 1 > 0).sum(axis=1).max() == 1
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src1", "src10", "src2", "é", "\uffff", "🏀", None]
    weights = cyclic_weights(
        documents(spark, [doc(1, "", source=name) for name in sources * 2])
    )
    assert dict(weights.collect()) == {
        name: n % 3 + 1 for n, name in enumerate(sources)
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 800,
        "other": 90,
        "blank": 0,
        "unlisted": 100,
    }
    records = [
        doc(n, "w " * size, source=name) for n, (name, size) in enumerate(sizes.items())
    ]
    weights = [("tiny", 4), ("small", 3), ("large", 4), ("other", 1), ("blank", 2)]
    plan = plan_mix(
        documents(spark, records), make_df(spark, "source string, weight int", weights)
    )
    assert dict(rows(plan, "source", "target")) == pytest.approx(
        {
            "tiny": 30,
            "small": 300,
            "large": 616,
            "other": 154,
            "blank": 0,
            "unlisted": 0,
        }
    )


def test_multilevel_rounding_stays_within_half_a_document_of_each_target(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", None], [6, 1, 2, 1], k=900)
    docs = documents(
        spark,
        [doc(n, "w " * rng.randrange(41), source=s) for n, s in enumerate(sources)],
    )
    plan = plan_mix(docs, cyclic_weights(docs), block_size=10).toArrow()
    sampled_words = Counter()
    copies_by_rate = defaultdict(set)
    for row in plan.to_pylist():
        sampled_words[row["source"], row["target"]] += row["taken"]
        if row["size"]:
            copies_by_rate[row["target"] / row["source_size"]].add(row["copies"])
    assert all(
        abs(words - target) <= 20 for (_, target), words in sampled_words.items()
    )
    assert all(
        copies == {np.floor(rate), np.ceil(rate)}
        for rate, copies in copies_by_rate.items()
    )
    assert rows(plan) == rows(
        plan_mix(docs.repartition(5), cyclic_weights(docs), block_size=10)
    )


def test_mix_upsamples_edge_case_rows_as_planned(odd_docs, no_docs):
    plan = plan_mix(odd_docs, cyclic_weights(odd_docs)).toArrow()
    assert Counter(rows(plan, "doc_id", "size")) == Counter(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    mixed_df = mix_documents(odd_docs, cyclic_weights(odd_docs))
    assert mixed_df.columns == odd_docs.columns
    expected = [
        (doc_id,)
        for doc_id, copies in rows(plan, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert rows(mixed_df, "doc_id") == expected
    assert expected.count((-20,)) == 3
    assert plan_mix(no_docs, cyclic_weights(no_docs)).isEmpty()
