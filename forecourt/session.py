"""Spark session builder with defaults tuned for this workload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only when a new session is created.
STARTUP_SETTINGS = {
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse the codegen cache across refreshes, including those in a streaming query's own session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot station key, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Price files compress so well that even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Without this, one duplicate JSON key makes the whole document unparseable. It is the only setting
# that affects results, so it is also applied to any other session that opens a warehouse.
FEED_DEFAULTS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session, applying defaults for configs not set by the cluster or ``settings``."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("forecourt").config(map=startup_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    return apply_defaults(spark, {**SQL_DEFAULTS, **FEED_DEFAULTS})


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Apply ``defaults`` to the session without overriding configs that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
