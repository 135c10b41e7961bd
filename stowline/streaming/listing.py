"""Continuously list file changes using a per-folder high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators import high_water
from stowline.operators.events import get_file_changes
from stowline.sinks.outputs import Batch, Table
from stowline.sinks.state import StateTable, collect_buckets
from stowline.streaming.job import StreamJob

EMITTED = Table("emitted", high_water.EMITTED_EVENT_SCHEMA, bucket_by=["parentoid"])


class FolderWatcher(StreamJob):
    """Emits file changes from a stream in arrival order, using the ``high_water`` rule.

    Any process given the same output can resume without emitting duplicates. The state is
    bucketed by folder, and a micro-batch reads only the buckets of its own folders.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._emitted = StateTable(self.output, EMITTED, high_water.frontier)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        changes_df = get_file_changes(batch_df)
        counts_df = changes_df.groupBy("parentoid").count()
        buckets, max_count = counts_df.agg(
            collect_buckets("parentoid"), F.max("count")
        ).first()
        needs_slicing = (max_count or 0) > high_water.EVENTS_PER_SLICE
        emit = high_water.emit if needs_slicing else high_water.emit_uncut
        self._emitted.add(batch, emit(changes_df, self._emitted.rows(buckets)))

    def result(self) -> DataFrame:
        """Return all emitted events."""
        return self.output.read(EMITTED).drop("batch")
