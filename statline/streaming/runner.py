"""Run streaming queries that write to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from statline.operators.reuse import cached
from statline.sources.keyed import upsert
from statline.sources.store import Store, append

# Commits one micro-batch's writes, passed as keyword arguments by table name.
CommitFn = Callable[..., None]
# Processes a micro-batch and commits the resulting writes.
BatchHandler = Callable[[DataFrame, CommitFn], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files and exits. With `every`, such as "1 minute",
    it polls for new files until stopped. `files_per_batch` limits the size of a micro-batch.
    """

    files_per_batch: int | None = 1_000
    every: str | None = None


AVAILABLE_NOW = Pace()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. It uses batch timestamps, which are stable across restarts.
    """
    return (
        df.withColumn("_batch_at", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_at") == F.max("_batch_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_stream(
    stream_df: DataFrame, store: Store, handler: BatchHandler, config: Pace
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream_df` to `handler`.

    The checkpoint is kept in the store, and each commit records its batch ID. Spark replays an
    interrupted batch; if that batch was already committed, the tables are left unchanged.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.marks.get("batch_id", -1)
        if batch_id > last_committed_id:
            handler(batch_df, partial(store.commit, {"batch_id": batch_id}))
        elif batch_id == last_committed_id:
            # Force evaluation: Spark updates the query's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {store.path} is older than its tables"
            )

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_stream(
    stream_df: DataFrame, store: Store, handler: BatchHandler, config: Pace
) -> None:
    """Start a streaming query and wait for it to terminate."""
    await_streams(start_stream(stream_df, store, handler, config))


def make_upsert_handler(store: Store, table: str, keys: Sequence[str]) -> BatchHandler:
    """Build a handler that upserts aggregates into a keyed table, writing only changed buckets."""

    def upsert_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        with cached(batch_df):
            commit(**{table: upsert(store, table, batch_df, keys)})

    return upsert_batch


def append_to(table: str) -> BatchHandler:
    """Build a handler that appends each micro-batch to a table."""
    return lambda batch_df, commit: commit(**{table: append(batch_df)})
