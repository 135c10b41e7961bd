"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SQL_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches are copied off-heap several times, so wide rows need small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every AQE stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Content is partitioned by target; concurrent writers avoid a sort on the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Avoid sorting content: use a shuffled hash join if every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single flow generates more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the library relies on to an existing session."""
    for name, value in REQUIRED_SQL_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Each must already be set or have a default."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Cluster and resource settings are left to the launcher."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return configure(
        SparkSession.builder.appName("stowline").config(map=options).getOrCreate()
    )
