import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from statline.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from statline.llm.probminhash import Shingles, probability_jaccard
from tests.llm.corpus import make_numbered_documents, prose, split_words
from tests.support import rows


def shingles_of(text: str, width: int = 5) -> Counter:
    words = split_words(text.lower())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def reference_probability_jaccard(left: Counter, right: Counter) -> float:
    keys = list(left | right)
    x = np.array([left[key] for key in keys])
    y = np.array([right[key] for key in keys])
    shared = (x > 0) & (y > 0)
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


def cluster_by_brute_force(texts: list[str]) -> list[tuple]:
    bags, cluster_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        low, high = sorted((cluster_ids[i], cluster_ids[j]))
        if (
            low != high
            and reference_probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9
        ):
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return list(enumerate(cluster_ids))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "pair", [("a a a a b c", "a b b d"), ("a b c d e", "a b c d"), ("a", "b")]
)
def test_exact_and_estimated_probability_jaccard_match_reference(pair):
    left, right = (shingles_of(text, 1) for text in pair)
    expected = reference_probability_jaccard(left, right)
    weights = [
        np.array([bag[key] / bag.total() for key in left & right])
        for bag in (left, right)
    ]
    assert probability_jaccard(*weights) == pytest.approx(expected)
    signatures = Shingles.of(pa.array(pair), 1).signatures(10_000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = ["", "one", prose(1), prose(2, 5_000)]
    batched = Shingles.of(pa.array(texts), 5).signatures(125)
    unbatched = [Shingles.of(pa.array([text]), 5).signatures(125)[0] for text in texts]
    assert np.array_equal(batched, unbatched)


@pytest.mark.parametrize("block_shingles", [3_000, 400_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rng = random.Random(9)
    # A tight cluster, a group around the threshold, a transitive chain, and a shared passage.
    texts = [
        apply_random_edits(prose(1, 200), rng.choice([0, 1, 1, 1, 4, 5]), rng)
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(prose(2, 150), rng.choice([2, 3]), rng) for _ in range(50)
    ]
    texts += [
        " ".join(prose(3, 400).split()[start:][:100]) for start in range(0, 200, 8)
    ]
    texts += [f"{prose(4, 60)} {prose(10 + n, 20)}" for n in range(30)]
    # Pairs exactly at the threshold, just below it, and differing only in shingle weights.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += [prose(5) + " la" * 5, prose(5) + " la" * 200]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_numbered_documents(spark, texts), block_shingles=block_shingles
    )
    assert rows(clusters_df) == cluster_by_brute_force(texts)


def test_deduplication_keeps_one_edge_case_row_per_cluster(odd_docs, no_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert [n for (n,) in rows(deduped_df, "doc_id")] == [
        None,
        -22,
        -22,
        -21,
        -20,
        -8,
        -7,
        -6,
        -5,
        -4,
        -3,
    ]
    assert cluster_near_duplicates(no_docs).isEmpty()
