"""A job's output directory, with atomic commits across multiple tables.

Each commit writes new directories with Spark's built-in writers, then publishes a small manifest
listing the current directories of each table. A job that fails midway therefore leaves the
previous state readable, and records are never committed without their input progress metadata.

Nothing is ever deleted; `Store.superseded` lists what is safe to clean up. CSV reports are read
by external tools, so each is stored directly in the directory named after it, and the previous
version is kept under `_superseded`. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from statline.operators.reuse import run_concurrently
from statline.sources.folders import Folder, new_folder_path

logger = logging.getLogger(__name__)

_COMMIT = "commit"
_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class Layout:
    """A table's file format, format options and partition columns."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()


PARQUET = Layout()


@dataclass(frozen=True)
class TableWrite:
    """A write to one table in a commit. Build it with `replace`, `append` or `replace_parts`."""

    rows: DataFrame
    keeps_earlier: bool
    layout: Layout = PARQUET
    replaced_parts: Collection[str] | None = None

    @property
    def is_report(self) -> bool:
        """Whether this overwrites a non-Parquet table, i.e. a report for external tools."""
        return self.layout.format != PARQUET.format and not self.keeps_earlier


def replace(df: DataFrame, layout: Layout = PARQUET) -> TableWrite:
    """Build a write that overwrites the whole table with `df`."""
    return TableWrite(df, keeps_earlier=False, layout=layout)


def append(df: DataFrame, layout: Layout = PARQUET) -> TableWrite:
    """Build a write that appends `df` to the table."""
    return TableWrite(df, keeps_earlier=True, layout=layout)


def replace_parts(
    df: DataFrame, partition_col: str, partitions: Collection[str]
) -> TableWrite:
    """Build a write that overwrites only the given partitions with `df`."""
    return TableWrite(
        df, True, Layout(partition_by=[partition_col]), frozenset(partitions)
    )


class Store:
    """The tables under `path`, which defaults to a new directory under the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_folder_path(spark, "output")
        self._log = Folder(spark, f"{self.path}/_commits")
        self._state = {"number": 0, "tables": {}, "marks": {}}
        self._staged: dict[str, dict] = {}
        if manifests := [name for name in self._log.names() if name.endswith(".json")]:
            self._state = json.loads(self._log.read_text(manifests[-1]))

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the stored tables."""
        return sorted(self._state["tables"])

    @property
    def marks(self) -> dict[str, object]:
        """The progress metadata recorded by previous commits."""
        return dict(self._state["marks"])

    def folders(self, table: str) -> list[str]:
        """Return the directories containing a table's current files."""
        return [
            f"{self.path}/{folder}"
            for folder in self._state["tables"][table]["folders"]
        ]

    def parts(self, table: str) -> dict[str, str]:
        """Map partition values to directories for a `replace_parts` table, if it exists."""
        return (
            {_parse_partition_value(folder): folder for folder in self.folders(table)}
            if table in self
            else {}
        )

    def superseded(self) -> list[str]:
        """List directories of replaced or incomplete commits. Call only when no job is writing."""
        current = {folder for table in self.tables for folder in self.folders(table)}
        current_parents = {folder.rpartition("/")[0] for folder in current}
        roots = {f"{self.path}/{name}" for name in (*self.tables, _SUPERSEDED)}
        existing = {
            f"{parent}/{name}"
            for parent in (roots | current_parents) - current - {self.path}
            for name in Folder(self.spark, parent).names()
            if not name.startswith(("_", "."))
        }
        return sorted(existing - current - current_parents)

    def read(
        self,
        table: str,
        like: DataFrame | str | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect it, unless it is a CSV report.

        If `like` (a DataFrame or DDL schema) is given, a missing table reads as empty. For tables
        written by `replace_parts`, `partitions` prunes all other partitions before file listing.
        """
        if table in self:
            return self._scan(table, self._state["tables"][table], partitions)
        if like is None:
            raise LookupError(f"{self.path} holds no table {table}")
        schema = StructType.fromDDL(like) if isinstance(like, str) else like.schema
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(1).select(*null_columns).filter(lit(False))

    def unlisted(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose keys are not yet in the table.

        The last key should be a generally increasing ID or timestamp. Its minimum new value,
        computed from the keys alone, lets the scan skip old files and avoid shuffling them.
        """
        if table not in self:
            return df
        existing_keys = self.read(table).select(*keys)
        incremental_key = keys[-1]
        min_new_value = (
            df.join(existing_keys, list(keys), "left_anti")
            .agg(F.min(incremental_key))
            .scalar()
        )
        return df.filter(col(incremental_key) >= min_new_value).join(
            existing_keys, list(keys), "left_anti"
        )

    def stage(self, table: str, data: DataFrame | TableWrite) -> DataFrame:
        """Stage a Parquet write (an overwrite by default) for the next commit and read it back.

        Downstream copies, reports and checks then read these files, avoiding recomputation.
        """
        self._staged[table] = self._write(
            table, data if isinstance(data, TableWrite) else replace(data)
        )
        return self._scan(table, self._staged[table])

    def commit(
        self, marks: Mapping[str, object] | None = None, **writes: TableWrite
    ) -> None:
        """Write tables concurrently, then commit them atomically with staged writes and `marks`."""
        tasks = [partial(self._write, table, write) for table, write in writes.items()]
        entries = self._staged | dict(
            zip(writes, run_concurrently(self.spark, tasks), strict=True)
        )
        for table, write in writes.items():
            if write.is_report:
                entries[table]["folders"] = [
                    self._put_in_place(table, *entries[table]["folders"])
                ]
        version = self._state["number"] + 1
        state = {
            "number": version,
            "tables": {**self._state["tables"], **entries},
            "marks": {**self._state["marks"], **(marks or {})},
        }
        self._log.publish_text(f"{version:010d}.json", json.dumps(state))
        self._state, self._staged = state, {}
        logger.info("commit %d in %s: %s", version, self.path, ", ".join(entries))

    def publish(
        self, table: str, df: DataFrame, **other_writes: TableWrite
    ) -> DataFrame:
        """Overwrite a Parquet table, commit it with any independent writes, and read it back."""
        self.commit(**{table: replace(df)}, **other_writes)
        return self.read(table)

    def _write(self, table: str, write: TableWrite) -> dict:
        commit_id = f"{self._state['number'] + 1:010d}-{uuid.uuid4().hex[:8]}"
        layout, folder = write.layout, f"{table}/{_COMMIT}={commit_id}"
        if write.is_report:
            folder = f"{_SUPERSEDED}/{table}-{commit_id}"
        writer = write.rows.write.format(layout.format).options(**layout.options)
        writer.partitionBy(*layout.partition_by).save(f"{self.path}/{folder}")

        keep_existing = write.keeps_earlier and table in self
        existing, added = (
            self._state["tables"][table]["folders"] if keep_existing else []
        ), [folder]
        if write.replaced_parts is not None:
            existing = [
                path
                for path in existing
                if _parse_partition_value(path) not in write.replaced_parts
            ]
            names = Folder(self.spark, f"{self.path}/{folder}").names()
            added = [f"{folder}/{name}" for name in names if "=" in name]
        return {
            "schema": write.rows.schema.jsonValue(),
            "format": layout.format,
            "options": dict(layout.options),
            "folders": existing + added,
        }

    def _put_in_place(self, table: str, staging_dir: str) -> str:
        root = Folder(self.spark, self.path)
        if table in root.names():
            root.move(table, f"{staging_dir}-predecessor")
        root.move(staging_dir, table)
        return table

    def _scan(
        self, table: str, entry: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        folders = [
            folder
            for folder in entry["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        schema = StructType.fromJson(entry["schema"])
        reader = (
            self.spark.read.format(entry["format"])
            .options(**entry["options"])
            .schema(schema)
        )
        df = reader.load(
            [f"{self.path}/{folder}" for folder in folders],
            basePath=f"{self.path}/{table}",
        )
        return df.select(*[f"`{name}`" for name in schema.names])


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
