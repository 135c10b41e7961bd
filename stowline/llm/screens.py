"""Sketches that filter out most unique hashes, so that only candidate duplicates are shuffled.

A hash maps to one *block*, and to one cell in each row of that block. Each task pre-aggregates its
hashes and emits only the nonzero cells, so a frequent hash costs no more than a rare one. Cells
are merged in fixed-size *shards*. The number of blocks scales with the table, which keeps the
false positive rate at about 1% at any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    getbit,
    least,
    shiftright,
    shiftrightunsigned,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stowline.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 1024**2

# The low bits of a hash select its cells, ten bits per row. The remaining bits select its block.
_ROWS, _COLUMN_BITS = 3, 10
_COLUMNS = 2**_COLUMN_BITS
_BLOCK_CELLS = _ROWS * _COLUMNS
_HASHES_PER_BLOCK = _COLUMNS // 4
_SHARD_BLOCKS = 1024
_HASHES_PER_PART = 2**19

_BITMAP_SCHEMA = pa.schema({"_block": pa.int64(), "_words": pa.list_(pa.int64())})


class Sketch(Protocol):
    """A duplicate-detection sketch over the cells of one shard."""

    def __init__(self, cells: int) -> None: ...

    def merge(self, cells: np.ndarray, hits: np.ndarray) -> None:
        """Merge in the hit counts for ``cells``, which must be distinct."""

    def repeated(self) -> np.ndarray:
        """Return a mask of the cells that may contain a duplicate hash."""


class BloomPair:
    """Two Bloom filters, for the hashes seen at least once and at least twice."""

    def __init__(self, cells: int) -> None:
        self._once = np.zeros(cells, bool)
        self._twice = np.zeros(cells, bool)

    def merge(self, cells: np.ndarray, hits: np.ndarray) -> None:
        self._twice[cells] |= self._once[cells] | (hits > 1)
        self._once[cells] = True

    def repeated(self) -> np.ndarray:
        return self._twice


class CountMin:
    """A count-min sketch. The minimum of a hash's counters never underestimates its true count."""

    def __init__(self, cells: int) -> None:
        self._counters = np.zeros(cells, np.int64)

    def merge(self, cells: np.ndarray, hits: np.ndarray) -> None:
        self._counters[cells] += hits

    def repeated(self) -> np.ndarray:
        return self._counters > 1


@dataclass(frozen=True)
class BitmapFilter:
    """A sketch reduced to a bitmap table, with one row per block and one bit per cell."""

    table: DataFrame
    blocks: int
    is_broadcast: bool

    def mark(self, rows: DataFrame, hash_col: str, name: str) -> DataFrame:
        """Add the flag ``name``, false if ``hash_col`` was definitely counted at most once.

        Uses a broadcast join if ``is_broadcast``. Otherwise ``rows`` is shuffled, so keep it narrow.
        """
        hash_value = col(hash_col)
        block_id = shiftrightunsigned(hash_value, _ROWS * _COLUMN_BITS) % self.blocks

        def get_bit(row: int) -> Column:
            column = (
                shiftright(hash_value, row * _COLUMN_BITS)
                .bitwiseAND(_COLUMNS - 1)
                .cast("int")
            )
            cell = row * _COLUMNS + column
            return getbit(get("_words", shiftright(cell, 6)), cell % 64)

        bitmap = self.table.hint("broadcast" if self.is_broadcast else "merge")
        joined = rows.join(bitmap, block_id == col("_block"), "left")
        return joined.select(
            *rows.columns, (least(*map(get_bit, range(_ROWS))) == 1).alias(name)
        )


def _buffer_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's hashes in chunks of about ``_HASHES_PER_PART``."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy())
        count += len(batch)
        if count >= _HASHES_PER_PART:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _build_partial_sketch(hashes: np.ndarray, num_blocks: int) -> pa.RecordBatch:
    """Return each shard's nonzero cells and their hit counts, capped at 255."""
    block = (hashes.view(np.uint64) >> _ROWS * _COLUMN_BITS).astype(
        np.int64
    ) % num_blocks
    rows = np.arange(_ROWS)[:, None]
    columns = (hashes >> rows * _COLUMN_BITS) % _COLUMNS
    cell_ids, hits = np.unique(
        block * _BLOCK_CELLS + rows * _COLUMNS + columns, return_counts=True
    )
    cell_shards, cells = np.divmod(cell_ids, _SHARD_BLOCKS * _BLOCK_CELLS)
    shards, starts = np.unique(cell_shards, return_index=True)
    offsets = np.append(starts, len(cell_ids)).astype(np.int32)
    return pa.record_batch(
        {
            "shard": shards,
            "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
            "hits": pa.ListArray.from_arrays(
                offsets, np.minimum(hits, 255).astype(np.int16)
            ),
        }
    )


def build_bitmap_filter(
    hashes: DataFrame,
    count: int,
    kind: type[Sketch],
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> BitmapFilter:
    """Build a bitmap filter from a single column of about ``count`` non-null 64-bit hashes.

    The filter uses 1.5 bytes per hash, and is broadcast only if it fits in ``max_broadcast`` bytes.
    """
    num_blocks = count // _HASHES_PER_BLOCK + 1

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_partial_sketch(chunk, num_blocks)
            for chunk in _buffer_hashes(batches)
        )

    def merge_shard(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_block = key[0].as_py() * _SHARD_BLOCKS
        block_ids = np.arange(first_block, min(first_block + _SHARD_BLOCKS, num_blocks))
        sketch = kind(len(block_ids) * _BLOCK_CELLS)
        for batch in batches:
            cells, inverse = np.unique(
                batch["cells"].flatten().to_numpy(), return_inverse=True
            )
            sketch.merge(
                cells, np.bincount(inverse, batch["hits"].flatten()).astype(np.int64)
            )
        words = np.packbits(sketch.repeated(), bitorder="little").view("<i8")
        offsets = np.arange(0, len(words) + 1, _BLOCK_CELLS // 64, np.int32)
        yield pa.record_batch(
            [block_ids, pa.ListArray.from_arrays(offsets, words)], _BITMAP_SCHEMA.names
        )

    partials = hashes.mapInArrow(
        count_cells, "shard bigint, cells array<int>, hits array<smallint>"
    )
    bitmap = partials.groupBy("shard").applyInArrow(
        merge_shard, from_arrow_schema(_BITMAP_SCHEMA)
    )
    return BitmapFilter(
        materialize(bitmap, "screen"),
        num_blocks,
        num_blocks * _BLOCK_CELLS // 8 <= max_broadcast,
    )
