import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from statline.llm import jobs, sql
from statline.llm.mcd import chi_square_quantile, with_robust_distance
from statline.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
    text_statistics,
)
from statline.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    doc,
    documents,
    prose,
    split_words,
)
from tests.made_up import make_df
from tests.support import assert_same_rows, get_test_data_dir, rows


def counted_by_hand(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_text_statistics_match_reference():
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\t", "\n", "\r\n", "#é ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    texts += [text or "" for text in EDGE_CASE_TEXTS] + ["", ""]
    stats = text_statistics(pa.array(["skipped", *texts])[1:])
    assert list(zip(*[stats[name] for name in COUNT_COLUMNS], strict=True)) == list(
        map(counted_by_hand, texts)
    )


def test_chi_square_quantile_matches_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 8) == pytest.approx(26.124, abs=1e-3)


def test_robust_distances_match_reference_and_detect_masked_outliers(spark):
    rng = np.random.default_rng(2)
    inliers = rng.multivariate_normal([5, -3], [[1, 0.9], [0.9, 1]], 800)
    points = np.vstack([inliers, rng.normal([7, -5], 0.2, (200, 2))])

    def squared_distances(subset):
        centred = points - subset.mean(axis=0)
        return np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(np.cov(subset.T, ddof=0)), centred
        )

    support = inliers
    for _ in range(30):
        support = points[np.argsort(squared_distances(support))[:750]]

    df = make_df(
        spark,
        "n int, kind string, vector array<double>",
        [(n, None, list(p)) for n, p in enumerate(points)],
    )
    distances_df = with_robust_distance(
        df.repartition(3), ["kind"], [1e-3] * 2, col("n"), 0.75
    )
    distances = np.array(
        [distance for _, distance in rows(distances_df, "n", "distance")]
    )
    ratios = distances / np.sqrt(squared_distances(support))
    assert np.quantile(ratios, 0.95) < 1.05 * np.quantile(ratios, 0.05)
    assert distances[800:].min() > 4 > distances[:800].max()
    assert np.sqrt(squared_distances(points)[800:]).max() < 3


def test_outliers_are_detected_per_source(spark):
    def make_table_text(seed):
        return prose(seed, 60 + seed).replace(" ", " | ")

    records = [doc(n, prose(n, 60 + n), source="news") for n in range(150)]
    records += [doc(200 + n, make_table_text(n), source="tables") for n in range(40)]
    records += [
        doc(300, make_table_text(77), source="news"),
        doc(301, prose(9).upper(), source="small"),
    ]
    records += [doc(302, prose(10), "fr", None)]
    # A large number of duplicates must not skew the group's baseline.
    records += [doc(400 + n, prose(11).upper(), source="news") for n in range(300)]
    quality_df = evaluate_quality(documents(spark, records), min_group_size=30)
    results = {row[0]: row[1:] for row in rows(quality_df, "doc_id", "kept", "group")}
    assert {n for n, (kept, _) in results.items() if not kept} == {
        300,
        301,
        *range(400, 700),
    }
    assert [results[n][1] for n in (200, 301, 302)] == [
        '{"lang":"en","source":"tables"}',
        '{"lang":"en"}',
        "{}",
    ]


def test_sample_corpus_counts_match_sql_and_verdicts_match_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    quality_df = jobs.quality_verdicts(spark, data_dir)
    expected = run_duckdb_query(sql.TEXT_COUNTS, documents=read_corpus(spark, data_dir))
    assert_same_rows(quality_df.select(*expected.column_names), expected)
    labelled_df = quality_df.filter("NOT base_failed").join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [kept == quality for kept, quality in rows(labelled_df, "kept", "quality")]
        )
        > 0.98
    )


def test_edge_case_rows_use_only_fixed_thresholds_and_keep_their_columns(
    odd_docs, no_docs
):
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert rows(filtered_df, "doc_id") == [
        (None,),
        (-22,),
        (-22,),
        (-21,),
        (-21,),
        (-20,),
        (-8,),
    ]
    assert evaluate_quality(odd_docs).count() == len(EDGE_CASE_ROWS)
    assert evaluate_quality(no_docs).isEmpty()
