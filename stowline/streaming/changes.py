"""Streaming jobs over the store's event log: a file change feed and live per-folder totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from stowline.functions.sizes import size_or_zero
from stowline.functions.times import nanos_to_timestamp, utc_hour
from stowline.operators.events import get_file_changes, is_valid
from stowline.plans.catalog import Catalog
from stowline.sinks.outputs import Batch, Table
from stowline.sinks.routing import QUARANTINE
from stowline.sinks.state import KeyedTable
from stowline.streaming.job import ALLOWED_LATENESS, StreamJob, watermark_delay

_CHANGE_SCHEMA = "oid string, time_ns bigint, event_hour timestamp, event_id bigint"
CHANGES = Table("changes", _CHANGE_SCHEMA)
LATE_CHANGES = Table("late_changes", _CHANGE_SCHEMA)
TOTALS = Table(
    "totals",
    "parentoid string, files bigint, total_bytes bigint",
    bucket_by=["parentoid"],
)


class ChangeFeed(StreamJob):
    """Emits deduplicated file changes that arrive within the allowed lateness.

    Late changes go to a side table. The input stream must be in arrival order.
    """

    def __init__(
        self, spark: SparkSession, output: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, output)
        self._lateness = lateness

    def prepare(self, *streams: DataFrame) -> DataFrame:
        # Deduplication state must be kept until no duplicate can be accepted. With only a
        # write-time watermark, one event from a fast clock could evict all state, so the late
        # branch adds an arrival-time watermark and Spark uses the minimum of the two.
        (events_df,) = streams
        written_at = nanos_to_timestamp("time_ns")
        changes_df = get_file_changes(events_df).select(
            "oid", "time_ns", "event_id", "arrived_at"
        )
        is_on_time = col("arrived_at") <= written_at + self._lateness
        delay = watermark_delay(self._lateness)
        on_time_df = (
            changes_df.filter(is_on_time)
            .withColumns(
                {"arrived_at": written_at, "late_event": lit(None).cast("bigint")}
            )
            .withWatermark("arrived_at", delay)
        )
        late_df = (
            changes_df.withWatermark("arrived_at", delay)
            .filter(~is_on_time)
            .withColumn("late_event", col("event_id"))
        )
        dedup_keys = ["oid", "time_ns", "late_event", "arrived_at"]
        return on_time_df.unionByName(late_df).dropDuplicates(dedup_keys)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        table_name = when(isnull("late_event"), CHANGES.name).otherwise(
            LATE_CHANGES.name
        )
        changes_df = batch_df.withColumn(
            "event_hour", utc_hour(nanos_to_timestamp("time_ns"))
        )
        batch.distribute(changes_df, table_name, [CHANGES, LATE_CHANGES])

    def result(self) -> DataFrame:
        """Return the accepted changes, one row per object and write time."""
        return self.output.read(CHANGES).drop("batch")


def _folder_delta(version: Column, sign: int) -> Column:
    """Return an object version's contribution to its folder totals; sign -1 retracts it."""
    delta = struct(
        version["parentoid"].alias("parentoid"),
        lit(sign).cast("bigint").alias("files"),
        (size_or_zero(version["size"]) * sign).alias("total_bytes"),
    )
    return when(version["live"] & ~version["is_folder"], delta)


class FolderTotals(StreamJob):
    """Maintains a catalog and per-folder file and byte counts, regardless of arrival order.

    A change retracts the object's previous version from the totals and adds the new one, so a
    micro-batch writes only the affected objects and folders, and reads only their buckets.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.catalog = Catalog(self.output)
        self._totals = KeyedTable(self.output, TOTALS, ["parentoid"])

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.write(QUARANTINE, batch_df.filter(~is_valid()).distinct())
        changed_df = self.catalog.merge_in(batch, batch_df)
        current_version = struct("parentoid", "size", "live", "is_folder")
        deltas = array(
            _folder_delta(current_version, 1), _folder_delta(col("previous"), -1)
        )
        deltas_df = changed_df.select(inline(array_compact(deltas)))
        totals_df = (
            deltas_df.unionByName(self._totals.matching(deltas_df).drop("batch"))
            .groupBy("parentoid")
            .agg(
                F.sum("files").alias("files"), F.sum("total_bytes").alias("total_bytes")
            )
        )
        self._totals.write(batch, totals_df)

    def result(self) -> DataFrame:
        """Return the totals for each folder that contains a live file."""
        return self._totals.current().filter(col("files") > 0).drop("batch")
