"""Parallel WARC reader that splits archives into byte ranges and verifies every record boundary.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as
a nested archive. Each task therefore reports every candidate in its range with the offset of its
successor. The real records are the candidates reachable through these links from the start of the
file. Pointer jumping finds them in O(log n) iterations for a file with n ranges.

Archives can be stored on any filesystem that both Spark and Arrow support.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statline.llm import warc_records
from statline.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    InvalidRecordError,
    Record,
)
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize, materialize_with_metrics
from statline.shipping import ship_package

RANGE_BYTES = 8 << 20

_RANGES_PER_TASK = 16
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class _ByteRange(NamedTuple):
    path: str
    size: int
    start: int
    stop: int

    @property
    def compressed(self) -> bool:
        return self.path.endswith(".gz")

    def open(self) -> BinaryIO:
        filesystem, path = FileSystem.from_uri(self.path)
        return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


def read_warc(
    spark: SparkSession,
    input_dir: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Recursively read the records of all `.warc` and `.warc.gz` files in `input_dir`.

    Returns `path`, `offset`, `record_type`, `record_id`, `target_uri`, all `headers` with lowercase
    names, `http_head` if the block has one, and `payload`. The result is empty if there are no
    archives. A corrupt or truncated record fails the read if `strict` is set; otherwise the rest
    of that file is skipped.
    """
    ranges, max_ranges_per_file, num_partitions = _plan_byte_ranges(
        spark, input_dir, range_bytes
    )
    candidates = materialize(
        find_boundary_candidates(ranges.repartition(num_partitions))
    )
    entry_offsets = _resolve_entry_offsets(
        ranges, candidates, max_ranges_per_file
    ).select(
        "path", "offset", (col("offset") - col("offset") % range_bytes).alias("start")
    )
    aligned_ranges = ranges.join(entry_offsets, ["path", "start"]).select(
        "path", "size", col("offset").alias("start"), "stop"
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in _iter_ranges(batches):
            yield from _batch_rows(_read_range_records(byte_range, strict))

    return aligned_ranges.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def find_boundary_candidates(ranges: DataFrame) -> DataFrame:
    """Find every `offset` in the ranges where a well-formed record starts, with its `successor`.

    `exit` is the first offset past the range in the successor chain, or null if the chain breaks
    within the range.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in _iter_ranges(batches):
            successors, exits = dict(_iter_record_links(byte_range)), {}
            for offset, successor in reversed(successors.items()):
                exits[offset] = (
                    successor if successor >= byte_range.stop else exits.get(successor)
                )
            columns = [
                list(exits),
                [successors[offset] for offset in exits],
                list(exits.values()),
            ]
            yield pa.record_batch(
                [[byte_range.path] * len(exits), *columns], _CANDIDATE_SCHEMA
            )

    ship_package(ranges.sparkSession)
    return ranges.mapInArrow(scan_partition, from_arrow_schema(_CANDIDATE_SCHEMA))


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the response a revisit refers to, or null.

    `records` is scanned twice, so it should be materialized.
    """
    responses = (
        records.where("record_type = 'response'")
        .groupBy(col("record_id").alias("_referred"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_id = try_element_at("headers", lit("warc-refers-to"))
    revisits = records.where(is_revisit).withColumn("_referred", referenced_id)
    resolved = skew_aware_join(revisits, responses, ["_referred"], "left").drop(
        "_referred"
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _plan_byte_ranges(
    spark: SparkSession, input_dir: str, range_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the archives' byte ranges, the maximum ranges per file, and a partition count."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    size = col("length")
    starts = explode(sequence(lit(0), size - 1, lit(range_bytes)))
    ranges, metrics = materialize_with_metrics(
        files.where(size > 0)
        .select(
            col("_metadata.file_path").alias("path"),
            size.alias("size"),
            starts.alias("start"),
        )
        .withColumn("stop", least(col("start") + range_bytes, col("size"))),
        count=count("*"),
        last_start=F.max("start"),
    )
    min_partitions = min(metrics["count"], 2 * spark.sparkContext.defaultParallelism)
    num_partitions = max(1, min_partitions, metrics["count"] // _RANGES_PER_TASK)
    return ranges, (metrics["last_start"] or 0) // range_bytes + 1, num_partitions


def _resolve_entry_offsets(
    ranges: DataFrame, candidates: DataFrame, max_ranges_per_file: int
) -> DataFrame:
    """Return each range's first offset that is reachable from the start of its file."""
    join_keys = ["path", "offset"]
    reachable = ranges.where("start = 0").select("path", col("start").alias("offset"))
    exits = candidates.where(col("exit").isNotNull()).select(*join_keys, "exit")
    entry_candidates = (
        exits.select("path", col("exit").alias("offset")).union(reachable).distinct()
    )
    jumps = exits.join(entry_candidates, join_keys, "left_semi")
    # After n iterations, each jump spans 2 ** n entries and all closer entries are in `reachable`.
    for _ in range((max_ranges_per_file - 1).bit_length()):
        jumps = materialize(jumps)
        new_offsets = reachable.join(jumps, join_keys).select(
            "path", col("exit").alias("offset")
        )
        reachable = materialize(reachable.union(new_offsets))
        next_jumps = jumps.toDF("path", "exit", "beyond")
        jumps = jumps.join(next_jumps, ["path", "exit"]).select(
            *join_keys, col("beyond").alias("exit")
        )
    return reachable


def _iter_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[_ByteRange]:
    return (_ByteRange(**row) for batch in batches for row in batch.to_pylist())


def _iter_record_links(byte_range: _ByteRange) -> Iterator[tuple[int, int]]:
    magic = GZIP_MAGIC if byte_range.compressed else PLAIN_MAGIC
    with byte_range.open() as file:
        file.seek(byte_range.start)
        data = file.read(byte_range.stop - byte_range.start + len(magic) - 1)
        for match in re.finditer(re.escape(magic), data):
            offset = byte_range.start + match.start()
            try:
                yield offset, warc_records.find_next_record_offset(
                    file, offset, byte_range.size, byte_range.compressed
                )
            except InvalidRecordError:
                continue


def _read_range_records(byte_range: _ByteRange, strict: bool) -> Iterator[dict]:
    with byte_range.open() as file:
        file.seek(byte_range.start)
        while (offset := file.tell()) < byte_range.stop:
            try:
                records = warc_records.read_records(
                    file, byte_range.size, byte_range.compressed
                )
            except InvalidRecordError as error:
                if strict:
                    raise InvalidRecordError(
                        f"{byte_range.path} is damaged at byte {offset}: {error}"
                    ) from error
                return
            yield from (
                _record_to_row(byte_range.path, offset, record) for record in records
            )


def _record_to_row(path: str, offset: int, record: Record) -> dict:
    header_values = [
        record.headers.get(f"warc-{name}")
        for name in ("type", "record-id", "target-uri")
    ]
    values = [path, offset, *header_values, record.headers, *record.head_and_payload()]
    return dict(zip(_RECORD_SCHEMA.names, values, strict=True))


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of bounded size, regardless of the payloads' compression ratio."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"]) + 1024
        if batch_bytes >= RANGE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
