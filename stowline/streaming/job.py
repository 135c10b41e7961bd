"""Base class for streaming jobs that write each micro-batch to a job output exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowline.session import sql_settings
from stowline.sinks.outputs import Batch, StreamOutput

ALLOWED_LATENESS = timedelta(hours=1)

_SKIP_EMPTY_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def watermark_delay(lateness: timedelta) -> str:
    """Return a delay just over ``lateness``, since Spark drops rows exactly on the watermark."""
    return f"{int(lateness.total_seconds()) + 1} seconds"


class StreamJob(ABC):
    """A streaming job that writes each micro-batch as one output batch.

    A micro-batch's results and the job's state are committed with a single rename. If Spark replays
    a micro-batch after a failure, it is either skipped as already committed or rerun from the same
    starting state. State is stored in tables, so that it is joined and aggregated in parallel and
    no key's state has to fit in a single row.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = StreamOutput(spark, output)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. By default, return the single input unchanged."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch and write its results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, it stops once it has caught up."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # Skip no-data micro-batches: no job writes anything when only the watermark advances.
        with sql_settings(self.output.spark, _SKIP_EMPTY_BATCH_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.output.path}/_checkpoint"
            ).start()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch unless it has already been committed."""
        if batch_id in self.output.batches():
            # Spark commits the state of its own operators only when their rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.output.batch(batch_id) as batch:
            self.process(batch_df, batch)
