"""Line-level deduplication across documents, for boilerplate such as menus, footers and licences.

A line's *key* is the line trimmed of ASCII whitespace, with A-Z lowercased. The hashes of all keys
go into two Bloom filters, one for keys seen once and one for keys seen twice. A line that is not in
the second filter is unique and is not shuffled. Only the remaining candidates are shuffled, to
compare their full keys and find the first document that contains each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    octet_length,
    replace,
    sort_array,
    transform,
    xxhash64,
)

from stowline.llm.relational import split_by, with_group_aggregates
from stowline.llm.screens import MAX_BROADCAST_BYTES, BloomPair, build_bitmap_filter
from stowline.llm.tables import select_texts
from stowline.llm.words import lengths_to_offsets, hash_strings
from stowline.workspace import materialize, materialize_with_metrics

MIN_KEY_LENGTH = 10

_WHITE_SPACE = " \t\n\v\f\r"
# The text hash distinguishes rows with the same id but different texts, keeping their lines apart.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_KEYS_SCHEMA = (
    "doc_id bigint, text_hash bigint, key string, hash bigint, lines array<int>"
)


def _normalize_lines(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim(lines, _WHITE_SPACE))


def _extract_batch_keys(batch: pa.RecordBatch, min_length: int) -> pa.Table:
    """Return each text's distinct keys of at least ``min_length``, with hashes and line numbers."""
    lines = pc.split_pattern(batch["text"], "\n")
    row_indices = pc.list_parent_indices(lines).to_numpy()
    keys = _normalize_lines(lines.flatten())
    line_numbers = (
        np.arange(len(keys), dtype=np.int32) - lines.offsets.to_numpy()[row_indices]
    )
    table = pa.table({"owner": row_indices, "key": keys, "line": line_numbers})
    table = table.filter(pc.greater_equal(pc.utf8_length(keys), min_length))
    table = table.group_by(["owner", "key"], use_threads=False).aggregate(
        [("line", "list")]
    )
    hashes = hash_strings(table["key"]).view(np.int64)
    doc_columns = {name: batch[name].take(table["owner"]) for name in _DOCUMENT_KEY}
    return pa.table(
        doc_columns | {"key": table["key"], "hash": hashes, "lines": table["line_list"]}
    )


def _extract_line_keys(texts: DataFrame, min_length: int) -> DataFrame:
    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extract_batch_keys(batch, min_length).to_batches()

    return texts.mapInArrow(extract_keys, _LINE_KEYS_SCHEMA)


def _flat_line_indices(lines: pa.ListArray, numbers: pa.ListArray) -> np.ndarray:
    """Convert per-text line numbers to indices into the flattened array of lines."""
    starts = lines.offsets.to_numpy()[pc.list_parent_indices(numbers).to_numpy()]
    return starts + numbers.flatten().to_numpy()


def _get_line_keys(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    keys = _normalize_lines(lines.flatten().take(_flat_line_indices(lines, numbers)))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(numbers.value_lengths().to_numpy()), keys
    )


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[_flat_line_indices(lines, numbers)] = False
    offsets = lengths_to_offsets(keep_mask)[lines.offsets.to_numpy()]
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines.flatten().filter(keep_mask)), "\n"
    )


def find_candidate_duplicates(
    texts: DataFrame, min_length: int, max_broadcast: int
) -> DataFrame:
    """Return ``key`` and ``lines`` for each text's possible duplicates, with few false positives.

    If the filter is too large to broadcast, only the hashes are shuffled to it, and the keys of
    the candidates are then recomputed from their documents.
    """
    keys = _extract_line_keys(texts, min_length)
    hashes, metrics = materialize_with_metrics(
        keys.drop("key"), "line-hashes", keys=count("*")
    )
    bloom_filter = build_bitmap_filter(
        hashes.select("hash"), metrics["keys"], BloomPair, max_broadcast
    )
    if bloom_filter.is_broadcast:
        return (
            bloom_filter.mark(keys, "hash", "suspect")
            .filter("suspect")
            .drop("hash", "suspect")
        )
    candidates = bloom_filter.mark(hashes, "hash", "suspect").filter("suspect")
    candidate_lines = candidates.groupBy(*_DOCUMENT_KEY).agg(
        collect_set("lines").alias("lines")
    )
    first_lines = transform("lines", lambda numbers: numbers[0])
    key = arrow_udf(_get_line_keys, "array<string>")("text", first_lines)
    keyed = texts.join(candidate_lines, _DOCUMENT_KEY).withColumn("key", key)
    return keyed.select(*_DOCUMENT_KEY, inline(arrays_zip("key", "lines")))


def _line_count(text_col: str) -> Column:
    return (
        octet_length(text_col) - octet_length(replace(text_col, lit("\n"))) + 1
    ).cast("bigint")


def drop_duplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``dropped`` line numbers.

    A key of at least ``min_length`` characters is kept only in the smallest ``doc_id`` containing
    it, where all occurrences are kept. Lines are split on ``\\n`` and numbered from 0, and retained
    lines are unchanged. A null or empty text is one empty line, and a text with all lines dropped
    becomes empty. Rows that share an id count as one document and are not deduplicated against
    each other; each gets its own output row.
    """
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    candidates = materialize(
        find_candidate_duplicates(texts, min_length, max_broadcast), "suspect-lines"
    )
    with_first_doc = with_group_aggregates(
        candidates, ["key"], "doc_id", first=F.min("doc_id")
    )
    line_numbers = sort_array(flatten(collect_set("lines"))).alias("dropped")
    dropped_lines = (
        with_first_doc.filter(col("doc_id") > col("first"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(line_numbers)
    )
    dropped_lines = materialize(dropped_lines, "dropped-lines")

    empty_array = array().cast("array<int>")
    with_line_counts = texts.withColumn("n_lines", _line_count("text"))
    affected, unaffected = split_by(with_line_counts, dropped_lines, "doc_id")
    cleaned = (
        affected.join(dropped_lines.hint("merge"), _DOCUMENT_KEY, "left")
        .withColumn("dropped", coalesce("dropped", empty_array))
        .withColumn("text", arrow_udf(_remove_lines, "string")("text", "dropped"))
    )
    return cleaned.unionByName(unaffected.withColumn("dropped", empty_array)).drop(
        "text_hash"
    )
