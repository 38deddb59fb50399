import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col, size

from statline.llm import jobs
from statline.llm.tables import read_corpus
from statline.llm.winnowing import (
    GRAM,
    WINDOW,
    fingerprint_documents,
    fingerprints,
    matches,
    jaccard_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.made_up import make_df
from tests.support import (
    apply_column_function,
    get_test_data_dir,
    get_physical_plan,
    rows,
)


def reference_fingerprints(text: str, gram: int, window: int) -> list[dict]:
    tokens = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in re.findall(r"\w+", text.lower())
    ]
    hashes = []
    for start in range(max(1, len(tokens) - gram + 1)):
        value = 0
        for token in (tokens[start : start + gram] + [0] * gram)[:gram]:
            value = (value << 1 | value >> 63) % 2**64 ^ token
        hashes.append(value - (value >> 63 << 64))
    windows = [
        range(len(hashes))[i : i + window]
        for i in range(max(1, len(hashes) - window + 1))
    ]
    selected = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows if tokens
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected)]


@pytest.mark.parametrize(("gram", "window"), [(GRAM, WINDOW), (1, 1), (3, 5)])
def test_fingerprints_match_rightmost_minima_of_reference_hashes(spark, gram, window):
    rng = random.Random(3)
    texts = [prose(count, count) for count in (0, 1, 3, 4, 10, 11, 12, 19, 20, 21, 500)]
    texts += [
        "tie " * 40,
        "...",
        *(" ".join(rng.choices("ab", k=90)) for _ in range(10)),
    ]
    actual = apply_column_function(
        spark, lambda text: fingerprints(text, gram, window), texts
    )
    assert actual == [reference_fingerprints(text, gram, window) for text in texts]


def test_shared_passages_at_guarantee_threshold_match_at_correct_positions(spark):
    length = GRAM + WINDOW - 1
    passages = [" ".join(f"shared{n}x{k}" for k in range(length)) for n in range(100)]
    pairs = [
        (
            f"{prose(n, 30)} {passage} {prose(n + 100)}",
            f"{prose(n + 200, 7)} {passage.upper()}!",
        )
        for n, passage in enumerate(passages)
    ]
    pairs_df = make_df(spark, "one string, other string", pairs)
    matches_expr = matches(fingerprints(col("one")), fingerprints(col("other")))
    for (positions,) in pairs_df.select(matches_expr).collect():
        assert positions
        assert all(
            30 <= left <= 30 + length - GRAM and left - right == 23
            for left, right in positions
        )


def test_jaccard_similarity_ranges_from_zero_for_unrelated_to_one_for_identical(spark):
    first, second = prose(1, 400), prose(2, 400)
    pairs = [
        (first, first.upper()),
        (first, f"{first} {second}"),
        (first, second),
        (None, ""),
    ]

    def compute_similarity(pair):
        return jaccard_similarity(fingerprints(pair[0]), fingerprints(pair[1]))

    identical, partial, unrelated, empty = apply_column_function(
        spark, compute_similarity, pairs, "array<string>"
    )
    assert (identical, unrelated, empty) == (1, 0, 1)
    assert 0.4 < partial < 0.6


def test_cjk_text_is_tokenized_by_character(spark):
    text = "".join(chr(0x4E00 + n) for n in range(100))
    assert len(apply_column_function(spark, fingerprints, [text])[0]) > 10


def test_duplicate_texts_in_sample_corpus_have_identical_fingerprints(spark):
    data_dir = get_test_data_dir("sf0.001")
    result_df = jobs.document_fingerprints(spark, data_dir).join(
        read_corpus(spark, data_dir), "doc_id"
    )
    distinct_count = result_df.select("text").distinct().count()
    assert (
        result_df.select("text", "fingerprints").distinct().count()
        == distinct_count
        < result_df.count()
    )


def test_handles_edge_case_rows_and_empty_input_without_udfs_or_shuffles(
    odd_docs, no_docs
):
    result_df = fingerprint_documents(odd_docs)
    sizes = rows(result_df.select("doc_id", size("fingerprints")))
    assert len(sizes) == len(EDGE_CASE_ROWS)
    assert [dict(sizes)[doc_id] for doc_id in (-1, -2, -3, -4, -6)] == [0, 0, 0, 1, 1]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert fingerprint_documents(no_docs).isEmpty()
