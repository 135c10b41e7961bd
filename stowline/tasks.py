"""Helpers for running per-row file operations on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.filesystem import FileTree
from stowline.functions.outcomes import format_error

BYTES_PER_TASK = 256 * 1024**2
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 16 * 1024
_ROWS_PER_BATCH = 10_000


def repartition_by_bytes(df: DataFrame, size_col: Column, *key: str) -> DataFrame:
    """Hash-partition by ``key``, scaling the partition count to the total bytes in ``size_col``."""
    (total_bytes,) = df.select(F.sum(size_col + _OPEN_COST_BYTES)).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, (total_bytes or 0) // BYTES_PER_TASK), *key)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition via ``mapInArrow``, passing rows as dicts.

    Intended for narrow rows, where per-row file system I/O outweighs the conversion overhead.
    """
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter(func(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


def try_each_row(
    df: DataFrame, root: str, action: Callable[..., dict | None], *result_cols: str
) -> DataFrame:
    """Call ``action(tree, **row)`` for each row and add its results as string columns.

    An ``OSError`` is recorded in the ``error`` column instead of failing the job.
    """

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        tree = FileTree(root)
        for row in rows:
            try:
                yield row | (action(tree, **row) or {})
            except OSError as error:
                yield row | {"error": format_error(error)}

    added_cols = {name: lit("") for name in (*result_cols, "error")}
    return map_rows(df, process_partition, df.withColumns(added_cols).schema)


def for_each_row(df: DataFrame, root: str, action: Callable[..., None]) -> None:
    """Eagerly call ``action(tree, **row)`` for each row.

    The action must be idempotent. Any error fails the job.
    """

    def process_partition(rows: Iterator[dict]) -> list[dict]:
        tree = FileTree(root)
        for row in rows:
            action(tree, **row)
        return []

    map_rows(df, process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
