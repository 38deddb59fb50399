"""Jobs that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    map_filter,
    sha1,
    sha2,
    size,
    transform,
    try_element_at,
)

from statline.llm import (
    lm_scoring,
    mixing,
    near_copies,
    packing,
    pii,
    quality,
    toxicity,
    url_filter,
    winnowing,
)
from statline.llm.subwords import Tokenizer
from statline.llm.tables import is_held_out, read_corpus
from statline.llm.url_filter import ALLOW, BLOCK, SiteRule
from statline.llm.warc_reader import read_warc, with_originals
from statline.llm.warc_writer import write_warc
from statline.operators.reuse import materialize
from statline.sources.folders import Folder, new_folder_path

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, read them back and return each record's payload metadata."""
    warc_dir = Folder(spark, out_dir or new_folder_path(spark, "warc")).location()
    write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    records_df = read_warc(spark, warc_dir).select(
        try_element_at("headers", lit("warc-page-id")).cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        map_filter("headers", lambda name, _: name == "warc-refers-to").alias(
            "headers"
        ),
    )
    resolved_df = with_originals(
        materialize(records_df), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved_df.select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the default glob patterns."""
    return url_filter.evaluate_urls(read_corpus(spark, data_dir, "pages"), SITE_RULES)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winnowing fingerprints and their positions for each document."""
    return winnowing.fingerprint_documents(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or outliers for their language and source."""
    return quality.evaluate_quality(read_corpus(spark, data_dir))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return near_copies.cluster_near_duplicates(read_corpus(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 hash of those marked `certain`."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    pii_df = pii.detect_pii(read_corpus(spark, data_dir), pii.default_pii_model(spark))
    return pii_df.select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_labelled: int = toxicity.MAX_LABELLED
) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents' labels from training."""
    docs_df = read_corpus(spark, data_dir)
    held_out = is_held_out(5)
    labels_df = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df, max_labelled)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Score all documents with a language model trained on 90% of them."""
    docs_df = read_corpus(spark, data_dir)
    held_out = is_held_out(10)
    model = lm_scoring.train_language_model(
        docs_df.filter(~held_out), Tokenizer.load(vocabulary)
    )
    scored_df = lm_scoring.score_documents(docs_df, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute each document's copy count in a mix with source weights cycling through 1, 2, 3."""
    docs_df = read_corpus(spark, data_dir)
    return mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df), seed=seed)


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack document tokens into training sequences of 256 to 8,192 tokens."""
    return packing.pack_documents(
        read_corpus(spark, data_dir), Tokenizer.load(vocabulary)
    )
