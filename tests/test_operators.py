import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    floor,
    lag,
    last,
    spark_partition_id,
    when,
    zeroifnull,
)

from statline.operators import ordered, partitioning, picking, series
from statline.operators.lookups import skew_aware_join
from statline.operators.statistics import (
    describe,
    compute_lift,
    middle_value,
    aggregate_owner_ratios,
    with_mean_rank,
)
from tests.made_up import at, make_df
from tests.support import (
    apply_column_function,
    assert_same_rows,
    get_physical_plan,
    rows,
)


@pytest.fixture(scope="module")
def numbers(spark):
    """Return a DataFrame with a skewed key, `n` unique per key, and tied and null values."""
    rng = random.Random(1)
    values = [None, None, -40, -1, 0, 0, 3, 3, 4, 1_000, 1_001]
    records = [(rng.choice("aaabc"), n, rng.choice(values)) for n in range(300)]
    return make_df(
        spark, "key string, n int, value int", [*records, ("alone", 0, None)]
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_blockwise_aggregates_match_single_window(numbers, descending, block_size):
    value = col("value")
    actual_df = ordered.with_preceding_aggregates(
        numbers,
        ["key"],
        ["n"],
        floor(col("n") / block_size),
        totals={"total": value},
        latest={"last": value},
        descending=descending,
    )
    window = Window.partitionBy("key").orderBy(desc("n") if descending else "n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = numbers.withColumns(
        {
            "total": zeroifnull(F.sum(value).over(preceding_window)),
            "last": last(value, True).over(preceding_window),
        }
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_lag_crosses_block_boundaries(numbers, block_size):
    block = floor(col("n") / block_size)
    actual_df = ordered.with_lag(numbers, ["key"], ["n"], block, before=col("value"))
    expected_lag = lag("value").over(Window.partitionBy("key").orderBy("n"))
    assert_same_rows(actual_df, numbers.withColumn("before", expected_lag))


def test_lift_is_relative_to_owner_mean(spark):
    large_rows = [("large", "a", 300), ("large", "b", 100)]
    small_rows = [("small", "b", 1)]
    edge_cases = [("small", "a", None), ("silent", "b", 0)]
    df = make_df(
        spark,
        "owner string, kind string, value int",
        large_rows + small_rows + edge_cases,
    )
    assert rows(
        compute_lift(aggregate_owner_ratios(df, ["owner"], ["kind"], "value"), "kind")
    ) == [
        ("a", 1, 300, 1.5),
        ("b", 3, pytest.approx(101 / 3), 0.75),
    ]


def test_rank_share_and_mean_rank_match_brute_force(numbers):
    non_null_df = numbers.dropna()
    ranked_df = with_mean_rank(
        ordered.with_rank_and_share(non_null_df, ["key"], "value"),
        ["key"],
        {"rank": "value"},
    )
    actual = rows(ranked_df, "key", "value", "place", "share", "rank")
    assert len(actual) == non_null_df.count()
    for key, value, rank, share, mean_rank in actual:
        group = [row[1] for row in actual if row[0] == key]
        assert rank == 1 + sum(other > value for other in group)
        assert share == pytest.approx(value / sum(group))
        assert (
            mean_rank
            == sum(other < value for other in group) + (group.count(value) + 1) / 2
        )


def test_as_of_join_returns_latest_state_at_or_before_event(spark):
    rng = random.Random(2)
    timestamps = [at("2019-01-01") + timedelta(minutes=20 * n) for n in range(200)]
    events = [(rng.choice("abz"), rng.choice(timestamps)) for _ in range(300)]
    states = [
        (key, time, rng.choice([1, 2, None]))
        for key in "ab"
        for time in rng.sample(timestamps, 15)
    ]
    joined_df = ordered.as_of_join(
        make_df(spark, "key string, seen timestamp", events),
        make_df(spark, "key string, since timestamp, level int", states),
        ["key"],
        "seen",
        "since",
    )

    def get_latest_state(key, time):
        candidates = [
            state[1:] for state in states if state[0] == key and state[1] <= time
        ]
        return max(candidates, default=(None, None))

    assert rows(joined_df) == [
        (*event, *get_latest_state(*event)) for event in sorted(events)
    ]


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = make_df(
        spark,
        "key int, n int, value string",
        [(1, 1, "old"), (1, 2, None), (2, 5, "x")],
    )
    assert rows(picking.max_row_per_key(df, ["key"], ["n"])) == [
        (1, 2, None),
        (2, 5, "x"),
    ]
    assert rows(picking.min_row_per_key(df, ["key"], ["n"])) == [
        (1, 1, "old"),
        (2, 5, "x"),
    ]
    assert rows(picking.filter_unique_keys(df, "key")) == [(2, 5, "x")]


def test_moving_mean_requires_full_window(spark):
    df = make_df(
        spark, "n int, value int", list(enumerate([1, 2, None, 4, 5, 6, 7, 8, 9]))
    )
    mean = series.full_window_moving_mean("value", Window.orderBy("n"), 5)
    assert [row[1] for row in rows(df.select("n", mean))] == [None] * 7 + [6.0, 7.0]


def test_longest_gap_prefers_earliest_tie_and_includes_boundaries(spark):
    active_days = [[], [0, 1, 2, 3, 4], [2], [3, 0], [0]]
    gaps = apply_column_function(
        spark, lambda days: series.longest_gap(days, 5), active_days, "array<int>"
    )
    assert [(gap["start"], gap["length"]) for gap in gaps] == [
        (0, 5),
        (0, 0),
        (0, 2),
        (1, 2),
        (1, 4),
    ]


def test_describe_interpolates_quantiles_and_keeps_all_null_columns(spark):
    records = [("k", n, 9 if n == 0 else None, None) for n in range(4)]
    df = make_df(spark, "key string, four int, one int, zero int", records)
    assert [
        row[2:] for row in rows(describe(df, ["key"], ["four", "one", "zero"]))
    ] == [
        (4, 1.5, pytest.approx(1.2909944487), 0, 0.75, 1.5, 2.25, 3),
        (1, 9, None, 9, 9, 9, 9, 9),
        (0, *[None] * 7),
    ]


@pytest.mark.parametrize("groups", [3, 60])
def test_medians_from_counts_are_exact(numbers, groups):
    keyed_df = numbers.withColumn("key", col("n") % groups)
    counts_df = keyed_df.groupBy("key", "value").count()
    middle_df = counts_df.withColumn("middle", middle_value(["key"], "value", "count"))
    values = rows(keyed_df.dropna(), "key", "value")
    for key, median in rows(middle_df.groupBy("key").agg(avg("middle"))):
        assert median == statistics.median(
            value for row_key, value in values if row_key == key
        )


@pytest.fixture
def session(spark):
    """Return a session with a 4 KB skewed partition threshold and auto-broadcast disabled."""
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4kb")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4kb"
    )
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set("spark.sql.shuffle.partitions", "997")
    return skew_session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(numbers, how):
    lookup_df = numbers.filter("n < 8").groupBy("key", "value").count()
    df = skew_aware_join(numbers, lookup_df, ["key", "value"], how)
    assert_same_rows(
        df, numbers.join(lookup_df, ["key", "value"], how).select(*df.columns)
    )


def test_skew_aware_join_splits_hot_key_between_aggregations(session):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = session.range(9_000, numPartitions=4).withColumn("key", key)
    counts_df = df.groupBy("key").count()
    totals_df = (
        skew_aware_join(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    assert len(totals_df.collect()) == 6_001
    assert "skew=true" in get_physical_plan(totals_df)


def test_repartition_for_write_splits_only_skewed_partitions(session):
    partition_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    df = session.range(9_000, numPartitions=4).withColumn("folder", partition_key)
    result_df = partitioning.repartition_for_write(df, "folder").withColumn(
        "task", spark_partition_id()
    )
    actual = rows(result_df, "id", "folder", "task")
    tasks_per_key = Counter(key for key, _ in {row[1:] for row in actual})
    assert tasks_per_key.pop(-1) > 1
    assert set(tasks_per_key.values()) == {1}
    assert [row[:2] for row in actual] == rows(df)


def test_bucket_filter_reads_one_bucket_per_day(spark, tmp_path):
    df = spark.range(1_050).selectExpr("string(id % 50) AS key", "id DIV 1000 AS day")
    bucketed_df = partitioning.with_bucket(df, "key", "day", rows_per_bucket=200)
    partitioning.repartition_for_write(bucketed_df, "day", "bucket").write.partitionBy(
        "day", "bucket"
    ).parquet(f"{tmp_path}/table")
    assert [len(list(tmp_path.glob(f"table/day={n}/bucket=*"))) for n in (0, 1)] == [
        5,
        1,
    ]
    pruned_df = spark.read.parquet(f"{tmp_path}/table").filter(
        partitioning.bucket_filter("7")
    )
    assert len(set(rows(pruned_df, "day", "bucket"))) == 2
    assert pruned_df.filter("key = '7'").count() == 21
