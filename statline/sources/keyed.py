"""Keyed tables whose upsert cost scales with the buckets that a batch affects.

Each table is partitioned by a hash bucket of its leading key, usually the account. An update reads
and rewrites only the buckets that contain its keys, leaving the other partitions unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from statline.operators.lookups import skew_aware_join
from statline.operators.partitioning import bucket_for_key, repartition_for_write
from statline.sources.folders import Folder
from statline.sources.store import Store, TableWrite, replace_parts

BUCKET = "key_bucket"

# Initial bucket count and target size. Rebucket once a typical bucket reaches twice this size.
FIRST_BUCKETS = 4
BUCKET_BYTES = 128 << 20

_BUCKETS_MEASURED = 3

# At this average number of keys per bucket, only about 1 in 20,000 buckets receives no keys.
_KEYS_TO_FILL_A_BUCKET = 10


class KeyedSlice:
    """The stored rows whose keys match `scope`.

    `scope` holds distinct values of the table's leading key columns, and matching is null-safe. It
    is read more than once, so it should be cached or materialized.

    `spread` is the approximate cardinality of the leading key in `scope`. If it far exceeds the
    bucket count, all buckets are read instead of scanning `scope` for partition pruning. It is
    only a performance hint and does not affect results.
    """

    def __init__(
        self,
        store: Store,
        table: str,
        scope: DataFrame,
        like: DataFrame | str,
        spread: int = 0,
    ):
        self._store = store
        self._table = table
        self._keys = scope.columns
        self._parts = store.parts(table)
        self._count = next(
            (int(part.rpartition("-")[2]) for part in self._parts), FIRST_BUCKETS
        )
        self._touched = set(self._parts)
        if self._parts and spread < _KEYS_TO_FILL_A_BUCKET * self._count:
            buckets = scope.select(self._bucket(self._count)).distinct()
            self._touched = {bucket for (bucket,) in buckets.collect()}
        self._scope = scope.select(struct("*").alias("_key"))
        self._nearby = store.read(table, like, self._touched)
        if table in store:
            self._nearby = self._nearby.filter(col(BUCKET).isin(*self._touched)).drop(
                BUCKET
            )

    @property
    def rows(self) -> DataFrame:
        """The rows currently stored in this slice."""
        return self._sifted(self._nearby, "left_semi")

    def overlaid(self, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the slice with `updates` upserted on `keys`, without writing to the table."""
        existing = self.rows
        join_condition = [existing[key].eqNullSafe(updates[key]) for key in keys]
        return existing.join(updates, join_condition, "left_anti").unionByName(updates)

    def replaced_by(self, df: DataFrame) -> TableWrite:
        """Build a write that replaces the slice with `df`, whose keys must all be in `scope`."""
        count = self._fitting_count()
        partitions = self._touched
        existing = self._nearby
        if count > self._count:
            partitions = self._parts
            existing = read_keyed(self._store, self._table)
        unchanged = self._sifted(existing, "left_anti").withColumn(
            BUCKET, self._bucket(count)
        )
        changed = repartition_for_write(
            df.withColumn(BUCKET, self._bucket(count)), BUCKET
        )
        return replace_parts(
            changed.unionByName(unchanged) if partitions else changed,
            BUCKET,
            partitions,
        )

    def _bucket(self, count: int) -> Column:
        return bucket_for_key(col(self._keys[0]), lit(count))

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        keyed = df.withColumn("_key", struct(*self._keys))
        return skew_aware_join(keyed, self._scope, ["_key"], how).drop("_key")

    def _fitting_count(self) -> int:
        """Compute the target bucket count from the smallest of a few sampled buckets.

        The minimum is used because adding buckets would not shrink one skewed by a hot key.
        """
        sample_paths = list(self._parts.values())[:_BUCKETS_MEASURED]
        sizes = [Folder(self._store.spark, path).state(".")[1] for path in sample_paths]
        has_full_sample = len(sizes) == _BUCKETS_MEASURED
        return (
            self._count * max(1, min(sizes) // BUCKET_BYTES)
            if has_full_sample
            else self._count
        )


def read_keyed(
    store: Store, table: str, like: DataFrame | str | None = None
) -> DataFrame:
    """Read all rows of a keyed table, dropping the bucket column."""
    return store.read(table, like).drop(BUCKET)


def upsert(store: Store, table: str, df: DataFrame, keys: Sequence[str]) -> TableWrite:
    """Build a write that upserts `df` into `table`.

    `df` must have one row per key and should be cached or materialized.
    """
    return KeyedSlice(store, table, df.select(*keys), df).replaced_by(df)


def merge(
    store: Store,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> TableWrite:
    """Like `upsert`, but use `combine` to merge existing and new rows into one row per key."""
    existing = KeyedSlice(store, table, df.select(*keys), df)
    return existing.replaced_by(
        combine(existing.rows.unionByName(df)) if table in store else df
    )
