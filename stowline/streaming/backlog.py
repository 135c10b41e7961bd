"""Upload a backlog with backpressure, keeping the bytes in flight within a budget.

The stream carries only the file listing. Each micro-batch appends its files to a durable *queue*
that records each file's cumulative piece and byte offsets. Content is uploaded in separate batches:
starting at a stored *cursor*, a batch takes as many consecutive pieces as fit the budget. This is a
range filter on the queue and may start or end mid-file. Each batch is committed together with the
new cursor before the next one starts, and the stream blocks in the meantime.

    <output>/batch=1/...           upload tables and the cursor
    <output>/backlog/batch=0/...   the queue and the quarantine table of rejected files
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from stowline.errors import SettingsError
from stowline.functions.sizes import parse_size
from stowline.operators.folders import with_destinations
from stowline.operators.ranges import piece_count
from stowline.operators.skew import RunningTotal, slice_long, with_running_totals
from stowline.plans.upload import REQUESTS, UploadBatch, Uploader, UploadSettings
from stowline.sinks.outputs import Batch, JobOutput, StreamOutput, Table
from stowline.sinks.routing import AUDIT, QUARANTINE
from stowline.sinks.state import WrittenKeys
from stowline.sources.tables import Store
from stowline.sources.uploads import UploadSource
from stowline.streaming.job import StreamJob
from stowline.targets import Targets
from stowline.workspace import materialize, materialize_with_metrics

QUEUE = Table("queue")
CURSOR = Table("cursor", "pieces bigint, bytes bigint, queued_in int")

_SENT_REQUESTS = Table(
    REQUESTS.name,
    "source_id bigint, target string, piece bigint, store_path string, size bigint, sha256 string",
)
_SORT_COLUMNS = ["listed_at", "source_id", "target"]


@dataclass(frozen=True)
class Budget:
    """Per-batch limits: a size (as a string or in bytes) and an optional piece count."""

    size: str | int = "5GB"
    pieces: int | None = None

    @property
    def bytes(self) -> int:
        """The size limit in bytes."""
        return parse_size(self.size)


def backlog_bytes(store: Store, settings: UploadSettings, listing_df: DataFrame) -> int:
    """Return the total bytes to upload for a measured listing, to help choose a budget."""
    targets = Targets.load(store.targets, settings.targets)
    files_df = with_destinations(listing_df.distinct(), store.users, targets)
    accepted_df = files_df.withColumnRenamed("measured_length", "content_length")
    accepted_df = accepted_df.filter(settings.refusal().isNull())
    return accepted_df.agg(F.sum("content_length")).first()[0] or 0


class _Cursor(NamedTuple):
    """A queue position: its piece and byte offsets, and the micro-batch that contains it."""

    pieces: int = 0
    bytes: int = 0
    queued_in: int = 0

    @classmethod
    def last_in(cls, output: JobOutput) -> _Cursor:
        return cls(*output.read_last(CURSOR).first() or ())

    def write(self, output: JobOutput, batch: Batch) -> None:
        row = struct(*map(lit, self)).cast(f"struct<{CURSOR.schema}>")
        batch.write(CURSOR, output.spark.range(0, 1, 1, 1).select(inline(array(row))))


class BudgetedUpload(StreamJob):
    """Uploads each file in a stream of listed files once, in listing order.

    The stream has the columns of an ``UploadSource``'s files, plus ``listed_at`` and the actual
    size in ``measured_length``. ``source`` takes a predicate on ``listed_at`` and returns the
    source of the matching files, so that a batch does not scan the content of all other files.
    """

    def __init__(
        self,
        store: Store,
        settings: UploadSettings,
        source: Callable[[Column], UploadSource],
        budget: Budget | None = None,
    ) -> None:
        self._budget = budget or Budget()
        self._source = source
        self._piece_bytes = settings.splitting.piece_bytes
        if self._piece_bytes > self._budget.bytes or self._most_pieces < 1:
            raise SettingsError("the budget must hold at least one piece")
        super().__init__(store.spark, f"{settings.output}/backlog")
        upload_output = StreamOutput(store.spark, settings.output, first_number=1)
        self._uploader = Uploader(store, settings, upload_output)
        self._known = WrittenKeys(self.output, [QUEUE, QUARANTINE], "source_id bigint")
        file_key_schema = "source_id bigint, target string"
        self._failed = WrittenKeys(self._uploader.output, [AUDIT], file_key_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enqueue a micro-batch and upload all full batches before accepting the next one."""
        super().apply(batch_df, batch_id)
        self._drain(wait_for_more=True)

    def finish(self) -> None:
        """Flush the queue, including the final partial batch."""
        self._drain(wait_for_more=False)

    def send_all(self, listing_df: DataFrame) -> None:
        """Upload a static listing instead of a stream. Calling it again resumes the upload."""
        self.apply(listing_df, len(self.output.batches()))
        self.finish()

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self._known.snapshot_if_due(batch)
        length = col("measured_length")
        tail = _Cursor.last_in(self.output)
        files_df = self._uploader.address(self._known.exclude(batch_df.distinct()))
        files_df = files_df.withColumn("content_length", length)
        rejection_reason = self._uploader.settings.refusal()
        files_df = files_df.withColumn("outcome", rejection_reason).drop(
            "content_length"
        )
        files_df = materialize(files_df, "listed")
        batch.write(QUARANTINE, files_df.filter(isnotnull("outcome")))

        is_split = length > self._piece_bytes
        num_pieces = when(
            is_split, piece_count(length, self._piece_bytes) + 1
        ).otherwise(1)
        accepted_df = files_df.filter(isnull("outcome")).withColumns(
            {"line": lit(0), "pieces": num_pieces}
        )
        totals = {
            "pieces_through": RunningTotal(col("pieces")),
            "bytes_through": RunningTotal(length),
        }
        totals_df = with_running_totals(
            slice_long(accepted_df, "line", _SORT_COLUMNS),
            "line",
            _SORT_COLUMNS,
            **totals,
        )
        queued_df = totals_df.select(
            *files_df.columns,
            (col("pieces_through") + tail.pieces - col("pieces")).alias(
                "pieces_before"
            ),
            (col("pieces_through") + tail.pieces).alias("pieces_through"),
            (col("bytes_through") + tail.bytes - length).alias("bytes_before"),
        )
        queued_df = batch.stage(QUEUE, queued_df)
        end_offsets = queued_df.agg(
            F.max("pieces_through"), F.max(col("bytes_before") + length)
        ).first()
        (tail if end_offsets[0] is None else _Cursor(*end_offsets, batch.number)).write(
            self.output, batch
        )

    def result(self) -> DataFrame:
        """Return each uploaded file or piece with its 1-based upload ``batch`` number."""
        return self._uploader.output.read(_SENT_REQUESTS).withColumn(
            "batch", col("batch").cast("bigint")
        )

    @property
    def _most_pieces(self) -> int:
        return 2**62 if self._budget.pieces is None else self._budget.pieces

    def _drain(self, wait_for_more: bool) -> None:
        tail = _Cursor.last_in(self.output)
        cursor = _Cursor.last_in(self._uploader.output)
        while num_pending := tail.pieces - cursor.pieces:
            is_full = (
                tail.bytes - cursor.bytes > self._budget.bytes
                or num_pending >= self._most_pieces
            )
            if wait_for_more and not is_full:
                return
            cursor = self._send(cursor)

    def _admitted(self, cursor: _Cursor) -> DataFrame:
        """Return the next batch's files, with the ``first_piece`` and ``last_piece`` to upload."""
        batch_ids = [
            batch_id
            for batch_id in self.output.batches(QUEUE)
            if batch_id >= cursor.queued_in
        ]
        byte_limit = cursor.bytes + self._budget.bytes
        piece_limit = cursor.pieces + self._most_pieces
        start_offset = col("pieces_before")
        end_offset = col("pieces_through")
        in_range = (end_offset > cursor.pieces) & (col("bytes_before") <= byte_limit)
        bytes_left = byte_limit - col("bytes_before")
        full_pieces = call_function("div", bytes_left, lit(self._piece_bytes))
        max_pieces = when(
            col("measured_length") <= bytes_left, end_offset - start_offset
        ).otherwise(full_pieces)
        piece_range = {
            "first_piece": greatest(cursor.pieces - start_offset, lit(0)) + 1,
            "last_piece": least(max_pieces, piece_limit - start_offset),
        }
        files_df = (
            self.output.read(QUEUE, batch_ids).filter(in_range).withColumns(piece_range)
        )
        return files_df.filter(col("first_piece") <= col("last_piece"))

    def _send(self, cursor: _Cursor) -> _Cursor:
        """Upload the next batch. A failed file's remaining pieces and terminator are skipped."""
        uploader = self._uploader
        output = self._uploader.output
        batch_id = max(output.batches(), default=0) + 1
        with output.batch(batch_id, uploader.settings.retry_limit) as batch:
            consumed_bytes = least(
                col("last_piece") * self._piece_bytes, "measured_length"
            )
            files_df, metrics = materialize_with_metrics(
                self._admitted(cursor),
                "admitted",
                pieces=F.max(col("pieces_before") + col("last_piece")),
                bytes=F.max(col("bytes_before") + consumed_bytes),
                queued_in=F.max("batch"),
                since=F.min(unix_micros("listed_at")),
                until=F.max(unix_micros("listed_at")),
            )
            time_range = (
                timestamp_micros(lit(metrics.pop(bound)))
                for bound in ("since", "until")
            )
            source = self._source(col("listed_at").between(*time_range))
            files_df = self._failed.exclude(files_df.drop("batch"))
            self._failed.snapshot_if_due(batch)
            uploader.write(
                batch, UploadBatch(source, files_df, lit(None), lot=output.path)
            )
            next_cursor = _Cursor(**metrics)
            next_cursor.write(output, batch)
        return next_cursor
