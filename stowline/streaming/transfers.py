"""Monitor a running migration from its log of send attempts, read in log order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stowline.errors import SettingsError
from stowline.functions.outcomes import is_http_success
from stowline.functions.times import utc_hour
from stowline.sinks.outputs import Batch, JobOutput, Table
from stowline.sinks.state import KeyedTable
from stowline.streaming.job import ALLOWED_LATENESS, StreamJob, watermark_delay
from stowline.workspace import materialize, materialize_with_metrics

HOURLY_STATS = Table(
    "hours",
    """target string, hour_start timestamp, attempts bigint, failures bigint,
    delivered_bytes bigint, slowest_ms bigint, failure_rate double""",
)
DELIVERY_OUTCOMES = Table(
    "verdicts",
    "file_id bigint, target string, attempts bigint, on_time boolean, delivered_at timestamp",
)
# Listings and attempts share one schema. Listings have a null attempt id.
PENDING_DELIVERIES = Table(
    "undecided",
    """file_id bigint, happened_at timestamp, seen_at timestamp, attempt_id bigint, target string,
    delivered boolean""",
)

_HOUR_KEY = ["target", "hour_start"]


def _drop_late_attempts(attempts_df: DataFrame, lateness: timedelta) -> DataFrame:
    return attempts_df.filter(col("logged_at") <= col("attempted_at") + lateness)


class ThroughputAggregator(StreamJob):
    """Aggregates attempts, failures and delivered bytes per target and UTC hour.

    Attempts logged beyond the allowed lateness are dropped. Duplicate rows share the same log
    timestamp, so the deduplication state expires as the log advances.
    """

    def __init__(
        self, spark: SparkSession, output: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, output)
        self._lateness = lateness
        self._hours = KeyedTable(self.output, HOURLY_STATS, _HOUR_KEY)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (attempts_df,) = streams
        return (
            _drop_late_attempts(attempts_df, self._lateness)
            .withWatermark("logged_at", watermark_delay(self._lateness))
            .dropDuplicates(["attempt_id", "logged_at"])
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_success = is_http_success(col("status_code"))
        deltas_df = batch_df.groupBy(
            "target", utc_hour("attempted_at").alias("hour_start")
        ).agg(
            count("*").alias("attempts"),
            count_if(~is_success).alias("failures"),
            F.sum(coalesce(when(is_success, col("bytes_sent")), lit(0))).alias(
                "delivered_bytes"
            ),
            F.max("duration_ms").alias("slowest_ms"),
        )
        deltas_df = materialize(deltas_df, "hours")
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("attempts", "failures", "delivered_bytes")
        )
        hourly_df = (
            self._hours.current(deltas_df)
            .select(*deltas_df.columns)
            .unionByName(deltas_df)
            .groupBy(*_HOUR_KEY)
            .agg(*sum_exprs, F.max("slowest_ms").alias("slowest_ms"))
            .withColumn("failure_rate", col("failures") / col("attempts"))
        )
        self._hours.write(batch, hourly_df)

    def result(self) -> DataFrame:
        """Return the metrics for every hour with attempts, including the current partial hour."""
        return self._hours.current().drop("batch")


class DeliveryDeadlineMonitor(StreamJob):
    """Reports whether each listed file was delivered to each target within a time limit.

    Takes two streams: files in listing order, and attempts. An outcome is written once, when both
    streams have advanced past any event that could change it, so either may run ahead. Only rows
    at or after that watermark are kept in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        targets: Sequence[str],
        time_limit: timedelta = timedelta(hours=1),
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output)
        self._targets = list(targets)
        self._limit = time_limit
        self._lateness = lateness
        self._closing = JobOutput(spark, f"{self.output.path}/closing")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if self._closing.batches():
            raise SettingsError(f"{self.output.path} has been closed")
        return super().start(*streams, every=every)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        files_df, attempts_df = streams
        listings_df = files_df.selectExpr(
            "file_id", "listed_at as happened_at", "listed_at as seen_at"
        )
        attempt_events_df = _drop_late_attempts(attempts_df, self._lateness).select(
            "file_id",
            col("attempted_at").alias("happened_at"),
            col("logged_at").alias("seen_at"),
            "attempt_id",
            "target",
            is_http_success(col("status_code")).alias("delivered"),
        )
        return listings_df.unionByName(attempt_events_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_listing = isnull("attempt_id")
        seen_us = unix_micros("seen_at")
        events_df, max_seen_us = materialize_with_metrics(
            self.output.read_last(PENDING_DELIVERIES).unionByName(batch_df).distinct(),
            "undecided",
            files=F.max(when(is_listing, seen_us)),
            attempts=F.max(when(~is_listing, seen_us)),
        )
        is_final = lit(False)
        if None not in max_seen_us.values():
            latest = {
                stream: timestamp_micros(lit(micros))
                for stream, micros in max_seen_us.items()
            }
            watermark = least(
                latest["files"], latest["attempts"] - (self._limit + self._lateness)
            )
            is_final = col("happened_at") < watermark
        # Each stream's latest row is never final, so the state also tracks both streams' progress.
        batch.write(PENDING_DELIVERIES, events_df.filter(~is_final))
        batch.write(DELIVERY_OUTCOMES, self._verdicts(events_df, is_final))

    def close(self) -> None:
        """Finalize the pending files once both streams have ended. The job cannot be resumed."""
        if not self._closing.batches():
            pending_df = self.output.read_last(PENDING_DELIVERIES)
            self._closing.append(
                (DELIVERY_OUTCOMES, self._verdicts(pending_df, lit(True)))
            )

    def result(self) -> DataFrame:
        """Return all delivery outcomes written so far."""
        return (
            self.output.read(DELIVERY_OUTCOMES)
            .unionByName(self._closing.read(DELIVERY_OUTCOMES))
            .drop("batch")
        )

    def _verdicts(self, events_df: DataFrame, is_final: Column) -> DataFrame:
        listings_df = events_df.filter(isnull("attempt_id") & is_final).select(
            "file_id",
            col("happened_at").alias("listed_at"),
            explode(lit(self._targets)).alias("target"),
        )
        attempts_df = events_df.filter(isnotnull("attempt_id"))
        is_on_time = col("happened_at").between(
            col("listed_at"), col("listed_at") + self._limit
        )
        combined_df = (
            attempts_df.join(listings_df, ["file_id", "target"])
            .filter(is_on_time)
            .unionByName(listings_df, allowMissingColumns=True)
        )
        delivered_at = F.min(when(col("delivered"), col("happened_at")))
        return combined_df.groupBy("file_id", "target").agg(
            count("attempt_id").alias("attempts"),
            delivered_at.isNotNull().alias("on_time"),
            delivered_at.alias("delivered_at"),
        )
