"""Spark session configuration for CLI jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Static settings that cannot change after application startup.
_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression dominates the time to build a mart's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set in the cluster configuration.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HR data compresses 10x in Parquet; account for that in broadcast join size estimates.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Listing a table's monthly partitions sequentially is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Tasks hold sketches for a few thousand groups; the default falls back to sort-based aggregation at 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Streaming state is never evicted, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the tuned defaults, applying ``settings`` as overrides."""
    conf = SparkConf().setAppName("rosterlake")
    conf.setAll(list({**_APPLICATION_SETTINGS, **(settings or {})}.items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in _SQL_DEFAULTS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
