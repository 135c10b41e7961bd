"""Streaming SHA-256 for sequences that are too long to fit in one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from stowline.operators.skew import repartition_and_sort

_DIGESTS_PER_BATCH = 10_000


def concat_in_chunks(df: DataFrame, key: Sequence[str], separator: str) -> DataFrame:
    """Concatenate each key's ``text`` in ``position`` order into fewer rows with the same columns.

    Sorting is distributed across all tasks, so the task that hashes a hot key does little else.
    """
    key = list(key)

    def concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(key, use_threads=False)
            chunks = groups.aggregate([("position", "min"), ("text", "list")])
            texts = pc.binary_join(chunks["text_list"], separator)
            chunk_keys = chunks.select(key).append_column(
                "position", chunks["position_min"]
            )
            yield from chunk_keys.append_column("text", texts).to_batches()

    df = df.select(*key, "position", "text")
    sorted_df = df.repartitionByRange(*key, "position").sortWithinPartitions(
        *key, "position"
    )
    return sorted_df.mapInArrow(concat_batches, df.schema.toNullable())


def sha256_by_key(df: DataFrame, key: Sequence[str], separator: str) -> DataFrame:
    """Compute the ``sha256`` of each key's ``text`` values, concatenated in ``position`` order.

    SHA-256 cannot be parallelised, so each key's rows stream through one task, a batch at a time.
    """
    schema = df.select(*key, lit("").alias("sha256")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group_rows in groupby(rows, itemgetter(*key)):
            first_row = next(group_rows)
            digest = hashlib.sha256(first_row.pop("text"))
            for row in group_rows:
                digest.update(separator_bytes + row["text"])
            yield first_row | {"sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_rows = iter_digests(batches)
        while batch_rows := list(islice(digest_rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_df = repartition_and_sort(df, key, ["position"]).select(
        *key, col("text").cast("binary")
    )
    return sorted_df.mapInArrow(hash_partition, schema)
