"""Tests for token records: round trips, the on-disk format and indexed reads."""

from __future__ import annotations

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from stowline.errors import SettingsError
from stowline.llm import queries
from stowline.llm.token_records import TokenRecords
from tests.llm.corpus import documents
from tests.support import collect_tuples


def expected_records(rows, tokenize):
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        token_ids = np.array([*tokenize(text), 1], "<u4")
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


def test_round_trip_query_matches_tokenizer_output(spark, sample_dir, ids_of):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    records = expected_records(zip(table["doc_id"], table["text"]), ids_of)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in records
    ]
    assert (
        sorted(collect_tuples(queries.token_record_round_trip(spark, sample_dir)))
        == expected
    )


def test_edge_case_rows_round_trip_in_ordered_and_shuffled_reads(
    spark, output, vocabulary, ids_of
):
    rows = [
        (2**62 + 1, None),
        (2**62, ""),
        (-4, "long text " * 100_000),
        *[(5, "twice")] * 2,
    ]
    rows += [(number, f"Größe {number} 😀") for number in range(10, 40)]
    docs_df = documents(
        spark, [{"doc_id": n, "text": text} for n, text in [*rows, (None, "no id")]]
    )
    records = TokenRecords(spark, output)
    records.write(docs_df, vocabulary, shards=5)

    expected = list(expected_records(rows, ids_of))
    assert sorted(collect_tuples(records.read())) == expected
    shuffled, same_seed, other_seed = (
        list(map(tuple, records.read_shuffled(seed).collect())) for seed in (1, 1, 2)
    )
    assert sorted(shuffled) == expected
    assert shuffled == same_seed != other_seed
    with pytest.raises(SettingsError, match="already holds"):
        records.write(docs_df, vocabulary)


def test_record_framing_and_corruption_detection(spark, output, vocabulary, ids_of):
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32)

    records = TokenRecords(spark, output)
    records.write(documents(spark, ["hello"]), vocabulary, shards=1)
    payload = struct.pack("<qHH", 0, *ids_of("hello"), 1)
    length = struct.pack("<Q", 12)
    shard_path = Path(output, "00000.records")
    frame = shard_path.read_bytes()
    assert frame == length + masked_crc(length) + payload + masked_crc(payload)

    # Deliberately corrupt the record: alter the length, alter a token ID, or truncate it.
    for corrupted in (
        b"\xff" + frame[1:],
        frame[:20] + b"\xff" + frame[21:],
        frame[:-1],
    ):
        shard_path.write_bytes(corrupted)
        with pytest.raises(Exception, match="fails a checksum"):
            records.read().collect()


def test_interrupted_write_can_be_restarted(spark, output, vocabulary, ids_of):
    # Simulate stale files left by failed tasks from an earlier run with more shards.
    Path(output).mkdir()
    for name in (
        "00000.records",
        "00001.index",
        "00007.records",
        "00007.index",
        ".0f.part",
    ):
        Path(output, name).write_bytes(b"left over" * 1000)
    texts = [f"document {number}" for number in range(20)]
    records = TokenRecords(spark, output)
    records.write(documents(spark, texts), vocabulary, shards=2)

    expected = list(expected_records(enumerate(texts), ids_of))
    assert sorted(collect_tuples(records.read())) == expected
    assert sorted(collect_tuples(records.read_shuffled(seed=0))) == expected


def test_shard_count_scales_with_size_and_can_exceed_open_shard_limit(
    spark, output, vocabulary, monkeypatch
):
    monkeypatch.setattr("stowline.llm.token_records.TEXT_BYTES_PER_SHARD", 100)
    monkeypatch.setattr("stowline.llm.token_records._OPEN_SHARDS", 3)
    records = TokenRecords(spark, output)
    records.write(
        documents(spark, [f"text {number:05}" for number in range(200)]), vocabulary
    )
    assert records.manifest().count() == 20
    assert collect_tuples(records.read_shuffled(seed=0)) == collect_tuples(
        records.read()
    )


def test_empty_input_writes_empty_dataset(spark, output, vocabulary):
    records = TokenRecords(spark, output)
    records.write(documents(spark, []), vocabulary)
    assert records.read().count() == records.index().count() == 0
