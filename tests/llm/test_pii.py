"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import inline

from statline.llm import jobs, pii
from statline.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import make_numbered_documents
from tests.support import assert_same_rows, get_physical_plan, rows


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_pii_model(spark)


def passes_luhn(digits: str) -> bool:
    doubled = [int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))]
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def reference_pii_spans(text: str) -> list[str]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [span for *_, span in sorted(spans)]


def test_rule_based_spans_match_reference_and_are_always_retained(spark, tmp_path):
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        ".",
        "-",
        "_",
        " ",
        "\n",
        "+",
        "(",
        ")",
        "🏀",
        "é",
        "٣",
    ]
    fragments += [
        "1",
        "007",
        "255",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)
    ] + [None]
    make_numbered_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = jobs.personal_data(spark, str(tmp_path)).collect()
    assert len(results) == len(texts)
    for row in results:
        expected = reference_pii_spans(texts[row.doc_id] or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "🏀 Write to ann.lee@post.example, or not.": "🏀 Write to [EMAIL], or not.",
        "ann [at] post [dot] org\ufeff is mine": "[EMAIL]\ufeff is mine",
        "Please call 4155550123 today": "Please call [PHONE] today",
        "Your order 4155550123 is late": None,
        "My card number 4111 1111 1111 1112 fails": "My card number [CARD] fails",
        "We counted to 4111111111111112 once": None,
        "She was born on 1984-03-12.": "She was born on [BIRTH_DATE].",
        "It was published 1984-03-12.": None,
        "Use password=3fa09c1b77de4a02c9 there": "Use password=[SECRET] there",
        "Under the Apache License, Version 2.0.": None,
        "From 10.0.0.1@host.example on": "From [EMAIL] on",
    }
    redacted_df = pii.redact_pii(make_numbered_documents(spark, list(cases)), model)
    expected = [redacted or original for original, redacted in cases.items()]
    assert [text for _, text in rows(redacted_df, "doc_id", "text")] == expected


def test_detection_has_high_recall_and_precision_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1).collect()
    pii_df = pii.detect_pii(
        make_numbered_documents(spark, [row.text for row in examples]), model
    )
    actual = set(
        rows(pii_df.select("doc_id", inline("spans")), "doc_id", "kind", "start", "end")
    )
    expected = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    assert len(actual & expected) > 0.95 * len(expected)
    assert len(actual & expected) > 0.93 * len(actual)


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "é a@b.c " * 10_000,
    ]
    redacted = rows(
        pii.redact_pii(make_numbered_documents(spark, texts), model), "doc_id", "text"
    )
    assert [text for _, text in redacted][1:] == [
        texts[1],
        "[EMAIL]",
        "é [EMAIL] " * 10_000,
    ]


def test_redaction_preserves_edge_case_rows_without_udfs_or_shuffles(
    odd_docs, no_docs, model
):
    redacted_df = pii.redact_pii(odd_docs, model)
    assert_same_rows(redacted_df, odd_docs)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redacted_df))
    assert pii.detect_pii(no_docs, model).isEmpty()
