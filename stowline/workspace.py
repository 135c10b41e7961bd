"""Scratch space in the cluster's shared checkpoint directory.

Reused intermediate results are materialized there as Parquet. A materialized table survives
executor loss, truncates lineage, and gives Spark accurate size statistics for join planning.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from stowline.errors import SettingsError
from stowline.hadoop import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default Parquet checks the page size only every 100 rows or more, and keeps copies of values
# for dictionaries and statistics. With multi-megabyte values this exhausts the heap.
_CONTENT_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary#content": "false",
    "parquet.column.statistics.enabled#content": "false",
    # Readers may decompress a whole row group at once. Snappy compresses by at most about 20x.
    "parquet.block.size": str(2 * 1024**2),
    "compression": "snappy",
}

T = TypeVar("T")

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="stowline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in the shared scratch space, without creating the folder."""
    path = f"{_get_scratch_root(spark)}/stowline-{label}-{uuid.uuid4().hex}"
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    DataFrames built inside the block may depend on them, so write or collect results first.
    """
    paths: list[str] = []
    token = _scoped_folders.set(paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in paths:
            Folder(spark, path).remove()


def run_in_background(spark: SparkSession, func: Callable[[], T]) -> Future[T]:
    """Run ``func`` in a background thread with the caller's job group and scratch scope."""
    task = inheritable_thread_target(spark)(func)
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(copy_context().run, task)
    pool.shutdown(wait=False)
    return future


def build_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that keeps Parquet pages and row groups small even with large ``content``."""
    return (
        rows.write.options(**_CONTENT_OPTIONS)
        if "content" in rows.columns
        else rows.write
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    build_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols), label), observation.get
