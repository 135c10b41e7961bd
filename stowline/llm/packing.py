"""Pack tokenized documents into as few fixed-capacity sequences as possible.

Documents are tokenized and chunked once. ``pack_plan`` turns the histogram of chunk lengths into
groups of sequences with the same layout, and each chunk is assigned a slot by its rank among chunks
of the same length. Token ids are not shuffled until sequences are assembled.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from stowline.llm.pack_plan import Pack, plan_packs
from stowline.llm.relational import integer_divide, with_shuffled_prefix_sum
from stowline.llm.tables import select_texts
from stowline.llm.tokens import Encoder, Vocabulary, ids_to_binary
from stowline.llm.words import concat_ranges, split_batches
from stowline.workspace import materialize

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "sequences",
    "first_sequence",
    "first_offset",
]


@dataclass(frozen=True)
class Packing:
    """Document chunks (``pieces``) and their sequence assignments (``placement``).

    Both have ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids_crc32`` (over little-endian 32-bit ids). ``pieces`` adds the ``ids``, as little-endian
    integers of the vocabulary's ``id_bytes``. ``placement`` adds ``sequence_id`` and ``offset``.
    """

    pieces: DataFrame
    placement: DataFrame

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id`` with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
        join_keys = ["doc_id", "piece", "length", "ids_crc32"]
        placed_chunks = self.placement.join(
            self.pieces.select(*join_keys, "ids").dropDuplicates(join_keys), join_keys
        )
        parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
        return (
            placed_chunks.groupBy("sequence_id")
            .agg(parts.alias("parts"))
            .select(
                "sequence_id",
                aggregate(
                    "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
                ).alias("ids"),
                col("parts.doc_id").alias("doc_ids"),
                col("parts.length").alias("lengths"),
            )
        )


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each row, splitting those over ``capacity`` into full chunks and any remainder."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches):
            ids, doc_offsets = encoder.encode(batch["text"])
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(
                np.repeat(doc_offsets[:-1], chunk_counts) + chunk_indices * capacity,
                len(ids),
            )
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(chunk_offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids_crc32": pa.array(checksums, pa.int64()),
                    "ids": ids_to_binary(ids, chunk_offsets, vocabulary.id_bytes),
                }
            )

    return select_texts(docs).mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def _build_slots(spark: SparkSession, packs: list[Pack]) -> DataFrame:
    """Build a lookup table that assigns each pack part a range of ranks among chunks of its length.

    The table is broadcast. Its size depends only on the capacity: a few thousand rows at 2,048.
    """
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pack in packs:
        offset = 0
        for length, occurrences in pack.parts:
            end_rank = next_rank[length] + occurrences * pack.count
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    pack.count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length], offset = end_rank, offset + occurrences * length
        first_sequence += pack.count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    depth: int = 4,
    seed: int = 0,
) -> Packing:
    """Pack all rows into sequences of at most ``capacity`` tokens, contiguously from offset 0.

    An empty text encodes to just the end token. Duplicate rows, such as a document sampled twice by
    a data mix, are each packed. ``seed`` determines the assignment order of equal-length chunks.
    ``depth`` caps the chunks in a fitted pattern; leftover chunks may add more to a sequence.
    """
    chunks = materialize(chunk_documents(docs, vocabulary, capacity), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    slots = _build_slots(docs.sparkSession, plan_packs(histogram, depth))

    chunk_metadata = chunks.drop("ids")
    shuffle_key = xxhash64(lit(seed), "doc_id", "piece")
    ranked = with_shuffled_prefix_sum(
        chunk_metadata,
        "rank",
        lit(1),
        ["length"],
        shuffle_key,
        "doc_id",
        "piece",
        "ids_crc32",
    )
    slot_index = col("rank") - col("first_rank")
    relative_offset = integer_divide(slot_index, col("sequences")) * col("length")
    placement = (
        ranked.join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select(
            *chunk_metadata.columns,
            (col("first_sequence") + slot_index % col("sequences")).alias(
                "sequence_id"
            ),
            (col("first_offset") + relative_offset).alias("offset"),
        )
    )
    return Packing(chunks, placement)
