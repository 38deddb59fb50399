"""Test helpers for comparing results with DuckDB or expected rows and injecting job failures."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from statline.sources.folders import Folder
from tests.made_up import make_df

_STDOUT_LOCK = Lock()


def get_test_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.is_file() or any(path.glob("*.parquet")):
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def apply_column_function(
    spark: SparkSession, func: Callable, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    outputs = (
        input_df.select("n", func(input_df["value"]).alias("output"))
        .toArrow()
        .sort_by("n")
    )
    return [_normalize_value(value) for value in outputs["output"].to_pylist()]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After `collect`, this is the executed plan."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_rows_read(spark: SparkSession) -> int:
    """Return the cumulative number of rows a local session has read from files and caches."""
    context = spark.sparkContext._jsc.sc()
    source = context.env().metricsSystem().getSourcesByName("executor").head()
    return source.metricRegistry().counter("recordsRead").getCount()


@contextmanager
def stopped_before_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure when commit `number` is written but not yet published."""
    with _inject_publish_failure(number, published=False):
        yield


@contextmanager
def stopped_after_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure immediately after commit `number` is published."""
    with _inject_publish_failure(number, published=True):
        yield


@contextmanager
def _inject_publish_failure(number: int, published: bool) -> Iterator[None]:
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = int(Path(name).stem) == number
        if published or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with (
        patch.object(Folder, "publish_text", publish_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted row tuples, with timestamps in naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*values, strict=True)),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.6g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
