"""Splittable reader for JSON array files of any size, producing one row per element.

Each file is split into *segments* at fixed offsets. Element boundaries depend only on quotes and
brackets, so a first pass computes each segment's quote count and depth change, and running sums
give the parser state at the start of each segment. A second pass extracts the elements that start
in each segment. Parsing is left to Spark, and the first element that is not valid JSON marks the
position of the file's syntax error.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when
from pyspark.sql.pandas.types import from_arrow_schema

from stowline.filesystem import FileTree
from stowline.functions.outcomes import format_error
from stowline.hadoop import Folder
from stowline.sources.ranges import to_record_batches
from stowline.tasks import map_rows, repartition_by_bytes
from stowline.workspace import materialize

SEGMENT_BYTES = 64 * 1024**2
# Spark's limit for one parsed JSON value. A longer element is reported, but not read.
MAX_ELEMENT_BYTES = 128 * 1024**2

# Error codes reported at a file offset. All except TOO_LONG make the rest of the file unusable.
TOO_LONG = "too_long"
NO_ARRAY = "no_array"
BAD_SYNTAX = "bad_syntax"
CUT_OFF = "cut_off"

_READ_BYTES = 1024**2
_WHITESPACE = b" \t\n\r"
_QUOTE, _COMMA = b'",'
_DEPTH_DELTA = np.zeros(256, np.int8)
_DEPTH_DELTA[list(b"[{")], _DEPTH_DELTA[list(b"]}")] = 1, -1
_IS_DELIMITER = np.isin(np.arange(256), list(b'"[]{},'))

_ELEMENT_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "segment": pa.int64(),
        "index": pa.int64(),
        "offset": pa.int64(),
        "content": pa.binary(),
        "problem": pa.string(),
    }
)


class _Boundary(NamedTuple):
    """A top-level array delimiter, or the end of a nested element (``depth`` returns to 1)."""

    offset: int
    sign: str
    depth: int


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether ``offset`` is preceded by an odd number of backslashes."""
    backslashes = 0
    while size := min(offset - backslashes, 4096):
        stripped = file.read_at(size, offset - backslashes - size).rstrip(b"\\")
        backslashes += size - len(stripped)
        if stripped:
            break
    return backslashes % 2 == 1


def _scan_delimiters(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the offsets, bytes and quote parity of each block's quotes, brackets and commas."""
    is_escaped = _is_escaped(file, start)
    quote_count = 0
    for offset in range(start, end, _READ_BYTES):
        block = file.read_at(min(_READ_BYTES, end - offset), offset)
        block = b" " + block[1:] if is_escaped else block
        block = block.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
        is_escaped = block.endswith(b"\\")
        data = np.frombuffer(block, np.uint8)
        positions = np.flatnonzero(_IS_DELIMITER[data])
        running_counts = quote_count + np.cumsum(data[positions] == _QUOTE)
        quote_count = running_counts[-1] if len(running_counts) else quote_count
        yield offset + positions, data[positions], running_counts % 2 == 1


def _summarize_segment(file: pa.NativeFile, start: int, end: int) -> dict:
    """Return a segment's quote count, and its depth change if it starts outside or in a string."""
    totals = np.zeros(3, np.int64)
    for _, tokens, is_odd in _scan_delimiters(file, start, end):
        deltas = _DEPTH_DELTA[tokens]
        totals += (tokens == _QUOTE).sum(), deltas[~is_odd].sum(), deltas[is_odd].sum()
    return dict(
        zip(("quotes", "if_outside", "if_inside"), totals.tolist(), strict=True)
    )


def _marks(
    file: pa.NativeFile, start: int, end: int, in_string: bool, depth: int
) -> Iterator[_Boundary]:
    """Yield boundaries from ``start`` on, with ``^`` and ``$`` marking the file's start and end.

    A segment with no boundary yields nothing: it lies inside an element read by an earlier segment.
    """
    has_boundary = start == 0
    if has_boundary:
        yield _Boundary(-1, "^", 0)
    for scan_start, scan_end in ((start, end), (end, file.size())):
        quote_parity = False
        for offsets, tokens, is_odd in _scan_delimiters(file, scan_start, scan_end):
            quote_parity = is_odd[-1] if len(tokens) else quote_parity
            offsets = offsets[is_odd == in_string]
            tokens = tokens[is_odd == in_string]
            deltas = _DEPTH_DELTA[tokens]
            depths = depth + np.cumsum(deltas, dtype=np.int64)
            depth += int(deltas.sum())
            is_boundary = (depths <= 1) & (tokens != _QUOTE)
            has_boundary |= is_boundary.any()
            chars = tokens[is_boundary].tobytes().decode()
            boundary_fields = (
                offsets[is_boundary].tolist(),
                chars,
                depths[is_boundary].tolist(),
            )
            yield from map(_Boundary, *boundary_fields)
        if not has_boundary:
            return
        in_string ^= bool(quote_parity)
    yield _Boundary(file.size(), "$", 0)


class _BufferedRangeReader:
    """Serves byte ranges requested in ascending order from a large read-ahead buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._start, self._data = file, 0, b""

    def read(self, start: int, end: int) -> bytes:
        if start < self._start or end > self._start + len(self._data):
            size = min(max(end - start, _READ_BYTES), self._file.size() - start)
            self._start, self._data = start, self._file.read_at(size, start)
        return self._data[start - self._start : end - self._start]

    def is_blank(self, start: int, end: int) -> bool:
        offsets = range(start, end, _READ_BYTES)
        blocks = (
            self.read(offset, min(offset + _READ_BYTES, end)) for offset in offsets
        )
        return not any(block.strip(_WHITESPACE) for block in blocks)


def _extract_element(
    text: _BufferedRangeReader,
    left: _Boundary,
    nested_end: int | None,
    right: _Boundary,
) -> Iterator[dict]:
    """Yield the element between two top-level delimiters, and any errors found there."""
    start, end = left.offset + 1, right.offset
    if left.depth < 1 or left.sign == "{":
        if left.sign + right.sign not in ("^[", "]$") or not text.is_blank(start, end):
            yield {
                "offset": start,
                "problem": NO_ARRAY if left.sign == "^" else BAD_SYNTAX,
            }
        return
    value_end = end if nested_end is None else nested_end
    is_valid = right.sign in ",]" and text.is_blank(value_end, end)
    if nested_end is None and text.is_blank(start, end):
        is_valid = left.sign + right.sign == "[]"
    elif value_end - start > MAX_ELEMENT_BYTES:
        yield {"offset": start, "problem": TOO_LONG}
    else:
        yield {
            "offset": start,
            "content": text.read(start, value_end).strip(_WHITESPACE),
        }
    if not is_valid:
        is_truncated = right.sign == "$" and text.is_blank(value_end, end)
        yield {"offset": value_end, "problem": CUT_OFF if is_truncated else BAD_SYNTAX}


def _iter_elements(
    file: pa.NativeFile, start: int, end: int, in_string: bool, depth: int
) -> Iterator[dict]:
    """Yield the element and any errors following each top-level delimiter in a segment."""
    reader = _BufferedRangeReader(file)
    previous = None
    nested_end = None
    for boundary in _marks(file, start, end, in_string, depth):
        if boundary.depth == 1 and boundary.sign in "]}":
            nested_end = nested_end or boundary.offset + 1
            continue
        if previous is not None:
            yield from _extract_element(reader, previous, nested_end, boundary)
        if boundary.offset >= end:
            return
        previous, nested_end = boundary, None


def _drop_subsequent_errors(elements: Iterator[dict]) -> Iterator[dict]:
    """Drop fatal errors after the first, so a non-JSON file does not yield one row per comma."""
    error_count = 0
    for element in elements:
        is_fatal = element.get("problem", TOO_LONG) != TOO_LONG
        error_count += is_fatal
        if not is_fatal or error_count == 1:
            yield element


def _read_segment(tree: FileTree, segment: dict) -> Iterator[dict]:
    segment_key = {"location": segment["location"], "segment": segment["start"]}
    index = 0
    try:
        with tree.files.open_input_file(tree.path(segment["location"])) as file:
            if file.size() != segment["size"]:
                raise OSError("the file has changed since it was listed")
            bounds_and_state = map(segment.get, ("start", "end", "in_string", "depth"))
            for element in _drop_subsequent_errors(
                _iter_elements(file, *bounds_and_state)
            ):
                index += 1
                yield segment_key | {"index": index} | element
    except OSError as error:
        yield segment_key | {
            "index": index + 1,
            "offset": segment["start"],
            "problem": format_error(error),
        }


def _plan_segments(files: DataFrame, root: str, segment_bytes: int) -> DataFrame:
    """Return each segment with its initial parser state. Only multi-segment files are scanned."""

    def summarize_partition(segments: Iterator[dict]) -> Iterator[dict]:
        tree = FileTree(root)
        for segment in segments:
            with tree.files.open_input_file(tree.path(segment["location"])) as file:
                yield segment | _summarize_segment(
                    file, segment["start"], segment["end"]
                )

    size = col("size")
    offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(segment_bytes))
    segments_df = files.select("location", size, explode(offsets).alias("start"))
    segments_df = segments_df.withColumn(
        "end", least(col("start") + segment_bytes, size)
    )
    non_final_df = segments_df.where(col("end") < size)
    non_final_df = repartition_by_bytes(
        non_final_df, lit(segment_bytes), "location", "start"
    )
    schema = "location string, end bigint, quotes bigint, if_outside bigint, if_inside bigint"
    window = Window.partitionBy("location").orderBy("end")
    starts_in_string = (F.sum("quotes").over(window) - col("quotes")) % 2 == 1
    states_df = (
        map_rows(non_final_df, summarize_partition, schema)
        .withColumn(
            "step",
            when(starts_in_string, col("if_inside")).otherwise(col("if_outside")),
        )
        .select(
            "location",
            col("end").alias("start"),
            (F.sum("quotes").over(window) % 2 == 1).alias("in_string"),
            F.sum("step").over(window).alias("depth"),
        )
    )
    joined_df = segments_df.join(states_df, ["location", "start"], "left")
    return materialize(joined_df.fillna({"in_string": False, "depth": 0}), "segments")


def read_array_elements(
    files: DataFrame, root: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Read each array element of ``files`` (``location``, ``size``) as raw bytes in ``content``.

    A row without content reports a ``problem`` at its byte ``offset``. Element order is given by
    ``segment``, then ``index``. Elements after a file's first error may be split incorrectly.
    """
    url = Folder(files.sparkSession, root).url

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(url)
        segments = (segment for batch in batches for segment in batch.to_pylist())
        return to_record_batches(
            (row for segment in segments for row in _read_segment(tree, segment)),
            _ELEMENT_SCHEMA,
        )

    segments_df = _plan_segments(files, url, segment_bytes)
    partitioned_df = repartition_by_bytes(
        segments_df, col("end") - col("start"), "location", "start"
    )
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_ELEMENT_SCHEMA))
