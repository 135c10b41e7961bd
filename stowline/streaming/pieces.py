"""Streaming jobs that reassemble split files and detect stalled piece sets.

Both jobs take a stream of staged files in arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    timestamp_micros,
    unix_micros,
    when,
)

from stowline.operators.ranges import with_content
from stowline.operators.skew import first_per_key
from stowline.operators.staging import (
    FILE_KEY,
    SET_KEY,
    deduplicate_deliveries,
    classify_piece_sets,
    get_piece_deliveries,
)
from stowline.plans.pieces import reassemble_sets, with_reassembly_status
from stowline.sinks.outputs import Batch, Table
from stowline.sinks.routing import AUDIT
from stowline.sinks.segments import BLOCKS
from stowline.sinks.state import StateTable, WrittenKeys, collect_buckets
from stowline.streaming.job import StreamJob
from stowline.workspace import materialize, materialize_with_metrics

_SET_KEY_SCHEMA = "base_dir string, path string"
_PIECE_SCHEMA = f"""{_SET_KEY_SCHEMA}, filename string, entry_id bigint, arrived_at timestamp, totalparts int,
    damaged boolean"""
_PIECE_COLUMNS = (*FILE_KEY, "entry_id", "arrived_at", "totalparts", "damaged")
_SET_STATUS_SCHEMA = (
    f"{_SET_KEY_SCHEMA}, deadline timestamp, status string, present bigint"
)

BUFFERED_CONTENT = Table("held_content", "entry_id bigint, content binary")
# Spark writes timestamps in a format without statistics, so timeouts filter on ``arrived_us``.
PENDING_PIECES = Table(
    "waiting_pieces",
    f"{_PIECE_SCHEMA}, length int, held_in int, arrived_us bigint",
    bucket_by=SET_KEY,
)
CLOSED_SETS = Table("closed_sets", _SET_KEY_SCHEMA, bucket_by=SET_KEY)
CLOCK = Table("clock", "now_us bigint")
JOINED = Table(
    "joined",
    f"""{_SET_KEY_SCHEMA}, pieces bigint, size bigint, sha256 string, completed_at timestamp, location string,
    renamed boolean, blocks {BLOCKS}""",
)
EXPIRED = Table(
    AUDIT.name, f"{_SET_STATUS_SCHEMA}, expected bigint, missing bigint, damaged bigint"
)
OPEN_PIECES = Table("open_pieces", _PIECE_SCHEMA)
ALERTS = Table("alerts", _SET_STATUS_SCHEMA)
ON_TIME_SETS = Table("in_time", _SET_STATUS_SCHEMA)


class PieceJoiner(StreamJob):
    """Reassembles each split file into the ``files`` folder of the micro-batch that completes it.

    The state stores no content. A pending piece is written once, to the ``held_content`` table of
    the batch it arrived in, and the state references that batch. A micro-batch reads only the
    buckets of the affected sets.

    By default there is no timeout. With ``patience``, a set that is still incomplete that long
    after its first piece expires to the audit table, and its later pieces are ignored. Any arrival
    advances the clock, so neither behavior depends on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, output: str, patience: timedelta | None = None
    ) -> None:
        super().__init__(spark, output)
        self._patience = patience
        self._closed = StateTable(self.output, CLOSED_SETS, DataFrame.distinct)
        self._waiting = StateTable(self.output, PENDING_PIECES, self._still_open)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        now, timed_out_df = self._advance_clock(batch_df, batch)
        incoming_df = get_piece_deliveries(batch_df).withColumns(
            {"held_in": lit(batch.number), "arrived_us": unix_micros("arrived_at")}
        )
        pieces_df = self._open_pieces(
            incoming_df.select(*timed_out_df.columns).union(timed_out_df)
        )
        sets_df = with_reassembly_status(classify_piece_sets(pieces_df))
        sets_df = materialize(
            sets_df.withColumn("deadline", self._deadline(col("started_at"))), "sets"
        )
        is_complete = col("status") == "complete"
        closed_df = sets_df.filter(is_complete | (col("deadline") < now))
        self._closed.add(batch, closed_df.select(*SET_KEY))
        if self._patience is not None:
            batch.write(EXPIRED, closed_df.filter(~is_complete))

        pending_df = pieces_df.filter(col("held_in") == batch.number).join(
            closed_df, SET_KEY, "left_anti"
        )
        self._waiting.add(batch, pending_df)
        batch.write(
            BUFFERED_CONTENT,
            with_content(pending_df.select("entry_id"), batch_df, "entry_id"),
        )
        self._join(batch, sets_df.filter(is_complete), pieces_df, batch_df)

    def result(self) -> DataFrame:
        """Return one row per reassembled file, with the ``batch`` that contains it."""
        return self.output.read(JOINED)

    def waiting(self) -> DataFrame:
        """Return the pieces of open sets. Only their ``held_in`` batches need to retain content."""
        return self._still_open(self._waiting.rows()).drop("batch")

    def _deadline(self, first_arrival: Column) -> Column:
        if self._patience is None:
            return lit(None).cast("timestamp")
        return first_arrival + self._patience

    def _still_open(
        self, pieces_df: DataFrame, buckets: list[int] | None = None
    ) -> DataFrame:
        return pieces_df.join(self._closed.rows(buckets), SET_KEY, "left_anti")

    def _advance_clock(
        self, batch_df: DataFrame, batch: Batch
    ) -> tuple[Column, DataFrame]:
        """Advance the clock; return its time and the pieces that timed out since the last batch."""
        if self._patience is None:
            return lit(None), self._waiting.rows([]).drop("batch")
        previous_clock_df = self.output.read_last(CLOCK)
        times_df = previous_clock_df.union(batch_df.select(unix_micros("arrived_at")))
        clock_df = batch.stage(CLOCK, times_df.agg(F.max("now_us").alias("now_us")))
        (previous_us,), (now_us,) = (
            previous_clock_df.first() or [None],
            clock_df.first(),
        )
        previous, now = (lit(micros).cast("bigint") for micros in (previous_us, now_us))
        timeout_us = self._patience // timedelta(microseconds=1)
        is_timed_out = col("arrived_us").between(
            previous - timeout_us, now - timeout_us
        )
        return timestamp_micros(now), self._waiting.rows().filter(is_timed_out).drop(
            "batch"
        )

    def _open_pieces(self, pieces_df: DataFrame) -> DataFrame:
        """Return all on-time first deliveries for the open sets that the given pieces belong to."""
        pieces_df, metrics = materialize_with_metrics(
            pieces_df, "arrived", buckets=collect_buckets(*SET_KEY)
        )
        stored_df = self._waiting.rows(metrics["buckets"]).join(
            pieces_df, SET_KEY, "left_semi"
        )
        open_df = self._still_open(
            pieces_df.unionByName(stored_df.drop("batch")), metrics["buckets"]
        )
        deduped_df = first_per_key(
            open_df, FILE_KEY, ["held_in", "arrived_at", "entry_id"]
        )
        started_at = F.min("arrived_at").over(Window.partitionBy(*SET_KEY))
        flagged_df = deduped_df.withColumn(
            "is_late", col("arrived_at") > self._deadline(started_at)
        )
        on_time_df = flagged_df.filter(~col("is_late").eqNullSafe(True))
        return materialize(on_time_df.drop("is_late"), "pieces")

    def _join(
        self,
        batch: Batch,
        complete_df: DataFrame,
        pieces_df: DataFrame,
        batch_df: DataFrame,
    ) -> None:
        """Reassemble complete sets, reading content only from batches that contain their pieces."""
        batch_id_rows = (
            pieces_df.join(complete_df, SET_KEY, "left_semi")
            .select("held_in")
            .distinct()
            .collect()
        )
        buffered_df = self.output.read(
            BUFFERED_CONTENT, [n for (n,) in batch_id_rows if n != batch.number]
        )
        content_df = buffered_df.drop("batch").union(
            batch_df.select("entry_id", "content")
        )
        reassembled_df = reassemble_sets(
            complete_df, pieces_df, content_df, f"{batch.path}/files"
        )
        # The batch folder is new, so a write error means a storage failure and must fail the batch.
        size = coalesce("size", raise_error(col("error")))
        batch.write(JOINED, reassembled_df.withColumn("size", size).drop("error"))


class StallMonitor(StreamJob):
    """Emits one alert for each set that is still incomplete ``patience`` after its first piece.

    Any arrival advances the clock, so a set is reported even if it receives no more pieces. Pieces
    are retained only until their set's deadline; after that, only the set's key is kept.
    """

    def __init__(
        self, spark: SparkSession, output: str, patience: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, output)
        self._patience = patience
        self._judged = WrittenKeys(self.output, [ALERTS, ON_TIME_SETS], _SET_KEY_SCHEMA)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self._judged.snapshot_if_due(batch)
        incoming_df = get_piece_deliveries(batch_df).select(*_PIECE_COLUMNS)
        deduped_df = deduplicate_deliveries(
            incoming_df.unionByName(self.output.read_last(OPEN_PIECES))
        )
        deadline = (
            F.min("arrived_at").over(Window.partitionBy(*SET_KEY)) + self._patience
        )
        now = batch_df.select(F.max("arrived_at")).scalar()
        pieces_df = materialize(
            self._judged.exclude(deduped_df)
            .withColumn("deadline", deadline)
            .filter(col("arrived_at") <= col("deadline"))
            .withColumn("due", col("deadline") < now),
            "pieces",
        )
        is_due = col("due").eqNullSafe(True)
        batch.write(OPEN_PIECES, pieces_df.filter(~is_due).select(*_PIECE_COLUMNS))
        statuses_df = classify_piece_sets(pieces_df.filter(is_due)).select(
            *SET_KEY,
            (col("started_at") + self._patience).alias("deadline"),
            "status",
            "present",
        )
        table_name = when(col("status") == "complete", ON_TIME_SETS.name).otherwise(
            ALERTS.name
        )
        batch.distribute(statuses_df, table_name, [ALERTS, ON_TIME_SETS])

    def result(self) -> DataFrame:
        """Return all emitted alerts."""
        return self.output.read(ALERTS).drop("batch")
