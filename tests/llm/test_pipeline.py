"""End-to-end corpus pipeline tests. The email address in the test documents is synthetic."""

import corpus_pipeline
from statline.operators.reuse import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, doc, documents, prose
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [doc(n, prose(100 + n, 300), source="ab"[n % 2]) for n in range(150)]
    dirty_rows = [
        doc(200, prose(1, 300).upper()),
        doc(201, clean_rows[0][1] + " More."),
        doc(202, prose(7, 300) + " Ask ann@post.example"),
    ]
    docs = documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS[:7])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = results[name] = materialize(stage(spark, docs, "unused"))

    def get_doc_ids(stage_name):
        return [doc_id for (doc_id,) in rows(results[stage_name], "doc_id")]

    assert get_doc_ids("quality_rules") == [*range(150), 201, 202]
    assert get_doc_ids("near_dedup") == [*range(150), 202]
    assert rows(results["pii"]) == [
        *clean_rows,
        doc(202, prose(7, 300) + " Ask [EMAIL]"),
    ]
    assert get_doc_ids("mixing").count(202) == 3
    assert get_doc_ids("packing") == get_doc_ids("mixing")


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
