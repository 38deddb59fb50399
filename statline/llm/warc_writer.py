"""WARC writer that deduplicates page payloads using revisit records."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, make_valid_utf8, sha1, struct, unhex

from statline.llm.columns import sanitize_text
from statline.llm.warc_records import encode_record
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize
from statline.shipping import ship_package

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    output_dir: str,
    compress: bool = True,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to new archives in `output_dir`.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least `min_revisit_bytes`, the one with the largest id is written as a response, as are exact
    duplicates of that row; the rest become revisit records. The id is stored in the `WARC-Page-ID`
    header, and the header for a null id or URL is omitted. Returns the `name`, `records` and
    `bytes` of each archive.

    `output_dir` must be an absolute path or a URI. Each archive is written to a temporary file and
    renamed once complete. A retried task overwrites its own archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4().hex
    suffix = ".warc.gz" if compress else ".warc"
    filesystem, root = FileSystem.from_uri(output_dir)
    filesystem.create_dir(root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        records = (
            _encode_page_record(page, date, compress) for page in _iter_pages(batches)
        )
        for archive_index, first_record in enumerate(records):
            name = f"{run_id}-{task.partitionId():06d}-{archive_index:03d}{suffix}"
            temp_path = f"{root}/.{name}.{task.taskAttemptId()}.open"
            count = 0
            size = 0
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as archive:
                for record in chain([first_record], records):
                    count, size = count + 1, size + archive.write(record)
                    if size >= archive_bytes:
                        break
            filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"name": [name], "records": [count], "bytes": [size]})

    ship_package(pages.sparkSession)
    pages_with_originals = _with_originals(pages, min_revisit_bytes)
    return materialize(
        pages_with_originals.mapInArrow(
            write_partition, "name string, records bigint, bytes bigint"
        )
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, digest and `original`, the page storing a shared payload.

    Duplicates are found by shuffling digests rather than payloads. If there are few, Spark
    broadcasts them and the payloads go from the scan to the archives without a shuffle.
    """
    payloads = pages.select(
        struct("page_id", make_valid_utf8("url").alias("url")).alias("page"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    originals = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    return skew_aware_join(payloads, materialize(originals), ["digest"], "left")


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _encode_page_record(row: dict, date: str, compress: bool) -> bytes:
    page = row["page"]
    original = row["original"]
    digest = row["digest"]
    is_revisit = original is not None and original != page
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(row["payload"])
    if not is_revisit:
        return encode_record(headers, http_head + row["payload"], compress)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_head, compress)


def _record_id(page: dict, digest: bytes, date: str) -> str:
    """Build a deterministic id, so any task can reference a response before it is written."""
    name = repr((page["page_id"], page["url"], digest.hex(), date))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
