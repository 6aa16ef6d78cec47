"""Spark session setup: required configuration and performance tuning defaults."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# By default, Spark rejects well-formed JSON with duplicate keys. When enabled, the last value is kept.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Settings that can be changed at runtime. They affect performance only, never results.
TUNING_DEFAULTS = {
    # One network can hold a third of all rows, so splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts compress to about a byte per row, so even a few megabytes should be spread across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let each task write its period partitions concurrently instead of sorting by period first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Spark would launch one listing task per partition folder, and task startup costs far more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Settings that must be applied before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams and backfills repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("railtally").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys and apply any `TUNING_DEFAULTS` that are not already set."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    for name, value in TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
