"""Spark session setup for the CLI.

The library itself works with any session: it restores any SQL config it changes, and its results
do not depend on the session's time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configs that cannot be changed after the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing call sites adds overhead to building every Column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries rerun their plans every micro-batch and together exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_PARALLELISM_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# Use RocksDB on a cluster, where streaming state grows too large for the executor heap.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL configs within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def build_session(
    app_name: str = "groundswell", master: str | None = None
) -> SparkSession:
    """Build a session with the Spark UI disabled, preserving SQL configs set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_CONFIG)
    spark = (builder.master(master) if master else builder).getOrCreate()

    local_defaults = dict.fromkeys(
        _PARALLELISM_CONFIG_KEYS, spark.sparkContext.defaultParallelism
    )
    defaults = _DEFAULTS | (local_defaults if is_local(spark) else _CLUSTER_DEFAULTS)
    submitted_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, str(value))
    return spark
