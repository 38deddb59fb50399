"""Build a Spark session with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot change after Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of every column makes plans 25% slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let repeated plans reuse generated code across iterations and batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "500",
}

# Defaults that the cluster config or the caller can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default batch of 4,096 rows would take gigabytes when each row holds a whole document.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The streaming queries never expire state, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "statline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit.

    Results do not depend on these settings; any session may be passed to the jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    config = {**STARTUP_SETTINGS, **(settings or {})}
    spark = builder.config(map=config).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in config and not spark.sparkContext.getConf().contains(name):
            spark.conf.set(name, value)
    return spark
