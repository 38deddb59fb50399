import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from statline.sources import keyed
from statline.sources.csv_files import HEADERLESS, with_partition_columns
from statline.sources.folders import get_shared_folder
from statline.sources.keyed import KeyedSlice, read_keyed, upsert
from statline.sources.store import Store, append, replace
from tests.made_up import make_df
from tests.support import get_physical_plan, rows


@pytest.fixture
def pairs(spark):
    return lambda *records: make_df(spark, "key string, value int", list(records))


def test_replaced_and_appended_tables_persist_across_runs(spark, out_dir, pairs):
    partitioned_csv = with_partition_columns(HEADERLESS, "key")
    for df in (pairs(("007", 1)), pairs(), pairs(("007", 2), ("8", 3))):
        Store(spark, out_dir).commit(
            latest=replace(df), every=append(df, partitioned_csv)
        )
    store = Store(spark, out_dir)
    assert rows(store.read("latest")) == [("007", 2), ("8", 3)]
    assert rows(store.read("every")) == [("007", 1), ("007", 2), ("8", 3)]
    assert [Path(folder).parent.name for folder in store.superseded()] == [
        "latest",
        "latest",
    ]


def test_failed_commit_leaves_tables_and_progress_markers_unchanged(
    spark, out_dir, pairs
):
    Store(spark, out_dir).commit({"step": 1}, good=append(pairs(("a", 1))))
    failing_df = pairs(("b", 2)).withColumn("value", raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        Store(spark, out_dir).commit(
            {"step": 2}, good=append(pairs(("b", 2))), bad=append(failing_df)
        )
    store = Store(spark, out_dir)
    assert (store.tables, store.marks) == (["good"], {"step": 1})
    assert rows(store.read("good")) == [("a", 1)]


def test_staged_table_is_visible_only_after_commit(spark, out_dir, pairs):
    store = Store(spark, out_dir)
    staged_df = store.stage("result", pairs(("a", 1)))
    assert Store(spark, out_dir).tables == []
    store.commit(copy=replace(staged_df, HEADERLESS))
    reopened_store = Store(spark, out_dir)
    assert (
        rows(reopened_store.read("result"))
        == rows(reopened_store.read("copy"))
        == [("a", 1)]
    )


def test_replacing_report_keeps_path_and_retains_previous_version(
    spark, out_dir, pairs
):
    for value in (1, 2):
        Store(spark, out_dir).commit(report=replace(pairs(("a", value)), HEADERLESS))
    assert rows(spark.read.csv(f"{out_dir}/report")) == [("a", "2")]
    assert rows(spark.read.csv(Store(spark, out_dir).superseded())) == [("a", "1")]


def test_keyed_update_reads_and_writes_only_affected_buckets(spark, out_dir, pairs):
    store = Store(spark, out_dir)
    records = [(str(n), 1) for n in range(50)]
    store.commit(t=upsert(store, "t", pairs(*records, (None, 1)), ["key"]))
    initial_df = read_keyed(store, "t")
    initial_dirs = set(store.folders("t"))

    keyed_slice = KeyedSlice(store, "t", pairs(("7", 0)).select("key"), like=initial_df)
    assert len({Path(file).parent for file in keyed_slice.rows.inputFiles()}) == 1
    assert re.search(
        r"PartitionFilters: \[[^]]*key_bucket", get_physical_plan(keyed_slice.rows)
    )
    assert "Window" not in get_physical_plan(keyed_slice.rows)
    store.commit(t=keyed_slice.replaced_by(pairs()))
    assert store.superseded() == list(initial_dirs - set(store.folders("t")))
    assert len(store.superseded()) == 1

    store.commit(t=upsert(store, "t", pairs((None, 2), ("new", 2)), ["key"]))
    assert rows(read_keyed(store, "t")) == [
        (None, 2),
        *sorted(records[:7] + records[8:]),
        ("new", 2),
    ]
    assert initial_df.count() == 51


def test_keyed_table_bucket_count_grows_with_size(spark, out_dir, pairs, monkeypatch):
    store = Store(spark, out_dir)
    records = [(f"{n:04d}", n) for n in range(2_000)]
    store.commit(t=upsert(store, "t", pairs(*records), ["key"]))
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 1_500)
    for _ in range(2):
        store.commit(t=upsert(store, "t", pairs(("0000", -1)), ["key"]))
    assert len(store.folders("t")) > keyed.FIRST_BUCKETS
    assert rows(read_keyed(store, "t")) == [("0000", -1), *records[1:]]


def test_concurrent_commit_is_rejected(spark, out_dir, pairs):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    first_writer.commit(t=replace(pairs(("a", 1))))
    with pytest.raises(FileExistsError):
        second_writer.commit(t=replace(pairs(("b", 2))))
    assert rows(Store(spark, out_dir).read("t")) == [("a", 1)]


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///w/"}))
        == "hdfs:///w"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))
