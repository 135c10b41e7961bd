"""Backfill a streaming job by replaying historical tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    percentile_approx,
    size,
    to_json,
    unix_micros,
)

from stowline.errors import SettingsError
from stowline.functions.sizes import byte_count
from stowline.hadoop import Folder
from stowline.operators.skew import RunningTotal, slice_long, with_running_totals
from stowline.streaming.job import StreamJob
from stowline.workspace import scratch_folder, build_writer

MIN_SLICES = 3
SLICE_BYTES = 5 * 1000**3

_SCALAR_BYTES = 8


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate row size, using byte length for strings and binary, JSON length for nested types."""

    def column_size(name: str, dtype: str) -> Column:
        if dtype in ("string", "binary") or "<" in dtype:
            return coalesce(byte_count(to_json(name) if "<" in dtype else name), lit(0))
        return lit(_SCALAR_BYTES)

    return sum(column_size(name, dtype) for name, dtype in rows.dtypes)


def _assign_slices_by_bytes(
    rows: DataFrame, arrival_col: str, step_bytes: int
) -> DataFrame:
    """Add a ``slice`` column: the row's starting byte offset, integer-divided by ``step_bytes``."""
    sort_cols = [arrival_col, rows.columns[0]]
    row_size = _row_bytes(rows)
    sliced_df = slice_long(rows.withColumn("_line", lit(0)), "_line", sort_cols)
    totals_df = with_running_totals(
        sliced_df, "_line", sort_cols, _through=RunningTotal(row_size)
    )
    slice_id = call_function("div", col("_through") - row_size, lit(step_bytes))
    return totals_df.select(*rows.columns, slice_id.alias("slice"))


class Feed:
    """A historical table, partitioned by arrival time into slices that can be released to a stream.

    No slice exceeds ``max_bytes``. A larger table is split by cumulative size, with ties in arrival
    time broken by the first column, which is the row id. A smaller table is split into the given
    number of ``slices``, with roughly equal row counts.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_col: str,
        slices: int = MIN_SLICES,
        max_bytes: int = SLICE_BYTES,
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        folder = scratch_folder(self._spark, "feed")
        self._waiting = f"{folder}/waiting"
        self._released = f"{folder}/released"

        arrival_us = unix_micros(arrival_col)
        row_size = _row_bytes(rows)
        probabilities = [i / slices for i in range(1, slices + 1)]
        quantiles = percentile_approx(arrival_us, probabilities, 300 * slices)
        upper_bounds, total_bytes, max_row_bytes = rows.select(
            quantiles, F.sum(row_size), F.max(row_size)
        ).first()
        if (total_bytes or 0) <= max_bytes:
            split_points = lit((upper_bounds or [])[:-1]).cast("array<bigint>")
            sliced_df = rows.withColumn(
                "slice", size(F.filter(split_points, lambda bound: arrival_us > bound))
            )
        elif max_row_bytes <= max_bytes:
            # Leave headroom: the last row in a step overruns it by less than the largest row size.
            sliced_df = _assign_slices_by_bytes(
                rows, arrival_col, max_bytes - max_row_bytes + 1
            )
        else:
            raise SettingsError(
                f"a row of {max_row_bytes} bytes fits no slice of {max_bytes}"
            )
        build_writer(sliced_df).parquet(self._waiting, partitionBy="slice")

        partition_dirs = Folder(self._spark, self._waiting).find("slice=*")
        self._slices = sorted(
            partition_dirs, key=lambda name: int(name.removeprefix("slice="))
        )
        Folder(self._spark, self._released).create()

    def stream(self) -> DataFrame:
        """Return the released slices as a stream with the table's schema."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._released)

    def release(self) -> bool:
        """Make the next slice visible to the stream. Return False if none remain."""
        if not self._slices:
            return False
        name = self._slices.pop(0)
        Folder(self._spark, f"{self._waiting}/{name}").rename(
            f"{self._released}/{name}"
        )
        return True


def replay(job: StreamJob, feeds: Sequence[Feed]) -> None:
    """Run a job over its feeds, stopping after each slice and resuming from the checkpoint."""
    streams = [feed.stream() for feed in feeds]
    while sum(feed.release() for feed in feeds):
        job.start(*streams).awaitTermination()
