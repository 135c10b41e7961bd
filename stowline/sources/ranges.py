"""Read independent byte ranges of any length from files.

A row cannot hold 2 GiB, so large content is split across multiple rows, called *blocks*. ``block``
is the zero-based block index, or null for single-row content. The last row also carries metadata
for the whole content: ``bytes``, ``sha256``, and the leading bytes as ``head``.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from stowline.filesystem import FileTree
from stowline.functions.outcomes import format_error
from stowline.functions.sizes import byte_count
from stowline.hadoop import Folder
from stowline.operators.ranges import NO_RANGE, piece_count
from stowline.operators.skew import repartition_and_sort
from stowline.tasks import map_rows, repartition_by_bytes

BLOCK_BYTES = 8 * 1024**2
_HEAD_BYTES = 16

# The ``error`` value for a file that is missing or has an unexpected size or modification time.
CHANGED = "changed"

_RANGE_COLUMNS = ("location", "range_start", "range_length", "expected_size")
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "content": pa.binary(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "head": pa.binary(),
        "error": pa.string(),
    }
)


def iter_block_rows(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield a block row for each chunk, hashing the content incrementally."""
    chunks = iter(chunks)
    chunk = next(chunks, b"")
    digest = hashlib.sha256(chunk)
    size = len(chunk)
    head = chunk[:_HEAD_BYTES]
    index = 0
    for next_chunk in chunks:
        yield {"block": index, "content": chunk}
        chunk = next_chunk
        size = size + len(next_chunk)
        index = index + 1
        digest.update(chunk)
    metadata = {"bytes": size, "sha256": digest.hexdigest(), "head": head}
    yield {"block": index or None, "content": chunk} | metadata


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of bounded ``content`` size."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row.get("content") or b"") + 1024
        if buffer_bytes >= 2 * BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def range_blocks(
    tree: FileTree, location: str, start: int, length: int, expected_size: int | None
) -> Iterator[bytes]:
    """Yield a byte range block by block. Raise ``FileNotFoundError`` on a file size mismatch."""
    with tree.files.open_input_file(tree.path(location)) as file:
        if expected_size not in (None, file.size()):
            raise FileNotFoundError(location)
        end = min(start + length, file.size())
        for offset in range(start, end, BLOCK_BYTES):
            read_size = min(BLOCK_BYTES, end - offset)
            content = file.read_at(read_size, offset)
            if len(content) < read_size:
                raise FileNotFoundError(location)
            yield content


def _blocks_of_range(tree: FileTree, row: dict) -> Iterator[dict]:
    if row["range_start"] is None:
        yield row
        return
    chunks = (
        ()
        if row["range_start"] == NO_RANGE
        else range_blocks(tree, *map(row.get, _RANGE_COLUMNS))
    )
    try:
        for block in iter_block_rows(chunks):
            yield row | block
        expected_us = row.get("expected_us")
        if expected_us is not None and not tree.was_modified_at(
            row["location"], expected_us
        ):
            yield row | {"error": CHANGED}
    except FileNotFoundError:
        yield row | {"error": CHANGED}
    except OSError as error:
        yield row | {"error": format_error(error)}


def _build_block_schema(rows: DataFrame) -> StructType:
    return StructType(
        [*rows.drop(*_BLOCK_SCHEMA.names).schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )


def _repartition_ranges(plan: DataFrame) -> DataFrame:
    return repartition_by_bytes(plan, col("range_length"), "location", "range_start")


def read_blocks(
    plan: DataFrame,
    root: str,
    block_reader: Callable[[FileTree, dict], Iterable[dict]],
    required_columns: Collection[str] | None = None,
) -> DataFrame:
    """Read each planned range into block rows with ``block_reader``, in tasks of bounded size.

    The reader receives ``required_columns`` (all columns by default). The others stay in Arrow,
    since converting them to Python values and back takes longer than reading a small file.
    """
    url = Folder(plan.sparkSession, root).url
    schema = _build_block_schema(plan)
    arrow_schema = to_arrow_schema(schema)
    input_columns = [
        name
        for name in plan.columns
        if required_columns is None or name in (*required_columns, *_BLOCK_SCHEMA.names)
    ]
    passthrough_columns = [
        name
        for name in plan.columns
        if name not in (*input_columns, *_BLOCK_SCHEMA.names)
    ]
    output_fields = [
        field for field in arrow_schema if field.name not in passthrough_columns
    ]
    indexed_schema = pa.schema([*output_fields, ("_row", pa.int32())])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(url)
        for batch in batches:
            ranges = batch.select(input_columns).append_column(
                "_row", pa.array(range(len(batch)))
            )
            blocks = (
                block for row in ranges.to_pylist() for block in block_reader(tree, row)
            )
            for block_batch in to_record_batches(blocks, indexed_schema):
                columns = [
                    (
                        batch[name].take(block_batch["_row"])
                        if name in passthrough_columns
                        else block_batch[name]
                    )
                    for name in arrow_schema.names
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return _repartition_ranges(plan).mapInArrow(read_partition, schema)


def read_ranges(
    plan: DataFrame,
    root: str,
    expected_size: Column | None = None,
    expected_us: Column | None = None,
) -> DataFrame:
    """Read planned ranges (``location``, ``range_start``, ``range_length``) as block rows.

    Only the requested bytes are read; terminators and rows without a range read nothing. A file
    that is shorter than planned yields fewer bytes. If a file is unreadable, does not match
    ``expected_size``, or has a modification time other than ``expected_us`` after the read, the
    range ends with a row that has only an ``error``. The plan is repartitioned by byte size, so the
    ranges of one large file are read in parallel.
    """
    expected = {"expected_size": expected_size, "expected_us": expected_us}
    ranges_df = plan.withColumns(
        {name: lit(expected[name]).cast("bigint") for name in expected}
    )
    return read_blocks(
        ranges_df, root, _blocks_of_range, (*_RANGE_COLUMNS, *expected)
    ).drop(*expected)


def block_lengths(plan: DataFrame) -> DataFrame:
    """Compute the ``block`` and ``length`` of each ``read_ranges`` row without reading any file."""
    length = col("range_length")
    index = col("block")
    last_index = piece_count(greatest(length, lit(1)), BLOCK_BYTES) - 1
    blocks_df = plan.withColumn("block", explode(sequence(lit(0), last_index)))
    block_length = least(length - index * BLOCK_BYTES, lit(BLOCK_BYTES))
    return blocks_df.withColumns(
        {"length": block_length, "block": when(last_index > 0, index.cast("int"))}
    )


def range_digests(plan: DataFrame, root: str) -> DataFrame:
    """Like ``read_ranges``, but adds only each range's ``size``, ``sha256`` and ``error``."""
    url = Folder(plan.sparkSession, root).url

    def compute_digests(ranges: Iterator[dict]) -> Iterator[dict]:
        tree = FileTree(url)
        for row in ranges:
            (last_block,) = deque(_blocks_of_range(tree, row), maxlen=1)
            yield last_block | {"size": last_block.get("bytes"), "content": None}

    digest_schema = StructType.fromDDL("size bigint, sha256 string, error string")
    return map_rows(
        _repartition_ranges(plan),
        compute_digests,
        StructType([*plan.schema, *digest_schema]),
    )


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Read whole files (``location``, ``size``) as block rows. Files of null size are not read."""
    full_range = {
        "range_start": when(isnotnull("size"), 0),
        "range_length": col("size"),
    }
    return read_ranges(files.withColumns(full_range), root).drop(*full_range)


def describe_content(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add block metadata columns for each key's ``content``. The input may omit ``block``."""
    if "block" in rows.columns:
        return _describe_blocks(rows, key)
    return rows.withColumns(
        {
            "block": lit(None).cast("int"),
            "bytes": byte_count("content"),
            "sha256": sha2("content", 256),
            "head": substring("content", 1, _HEAD_BYTES),
            "error": lit(None).cast("string"),
        }
    )


def content_digests(rows: DataFrame, key: str) -> DataFrame:
    """Return ``bytes`` and ``sha256`` for each key. Only multi-block content is shuffled."""
    if "block" not in rows.columns:
        return describe_content(rows, [key]).select(key, "bytes", "sha256")
    is_block = isnotnull("block")
    multi_block_df = _describe_blocks(rows.where(is_block), [key]).where(
        isnotnull("sha256")
    )
    single_row_df = content_digests(rows.where(~is_block).drop("block"), key)
    return single_row_df.union(multi_block_df.select(*single_row_df.columns))


def _describe_blocks(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    schema = _build_block_schema(rows)
    arrow_schema = to_arrow_schema(schema)

    def add_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_rows = (row for batch in batches for row in batch.to_pylist())
        for _, blocks in groupby(partition_rows, itemgetter(*key)):
            first_block = next(blocks)
            if first_block["content"] is None:
                yield first_block
                continue
            chunks = (row["content"] for row in chain([first_block], blocks))
            yield from (first_block | block for block in iter_block_rows(chunks))

    sorted_df = repartition_and_sort(rows, key, ["block"])
    return sorted_df.mapInArrow(
        lambda batches: to_record_batches(add_metadata(batches), arrow_schema), schema
    )
