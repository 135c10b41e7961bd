"""Tests for job outputs, state tables and scratch storage."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import format_string, raise_error, repeat

from stowline.errors import SettingsError
from stowline.hadoop import Folder
from stowline.sinks.outputs import JobOutput, StreamOutput, Table
from stowline.sinks.state import KeyedTable, StateTable, WrittenKeys
from stowline.workspace import (
    run_in_background,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tests.support import make_df, rows_scanned, collect_tuples

NUMBERS = Table("numbers", "id bigint")
PAIRS = Table("pairs", "key string, value int")


def test_batch_commit_is_atomic(spark, output):
    job_output = JobOutput(spark, output)
    assert job_output.read(NUMBERS).count() == 0
    job_output.append((NUMBERS, spark.range(2)))
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="made-up failure"):
        job_output.append((NUMBERS, spark.range(5)), (PAIRS, failing_df))

    assert collect_tuples(job_output.read(NUMBERS)) == [(0, 0), (1, 0)]
    assert not any(Path(output, "_drafts").iterdir())


def test_committed_batch_cannot_be_overwritten(spark, output):
    job_output = JobOutput(spark, output)
    job_output.append((NUMBERS, spark.range(1)))
    with pytest.raises(FileExistsError), job_output.batch(0) as batch:
        batch.write(NUMBERS, spark.range(9))
    assert job_output.read(NUMBERS).count() == 1


@pytest.mark.parametrize("outages", [2, 3])
def test_only_failed_write_is_retried_up_to_retry_limit(
    spark, output, monkeypatch, outages
):
    original_save = DataFrameWriter.save
    attempted_tables = []

    def flaky_save(writer, path):
        attempted_tables.append(path.rpartition("=")[2])
        original_save(writer, path)
        if 1 < len(attempted_tables) <= 1 + outages:
            original_save(writer, "made-up-scheme://outage")

    monkeypatch.setattr(DataFrameWriter, "save", flaky_save)
    job_output = JobOutput(spark, output)
    with suppress(Py4JJavaError), job_output.batch(retries=2) as batch:
        batch.stage(PAIRS, make_df(spark, PAIRS.schema, []))
        batch.stage(NUMBERS, spark.range(4))
    assert attempted_tables == ["pairs", "numbers", "numbers", "numbers"]
    assert job_output.read(NUMBERS).count() == (4 if outages == 2 else 0)


def test_stream_output_discovers_batches_incrementally(spark, output, monkeypatch):
    JobOutput(spark, output).append((NUMBERS, spark.range(1)))
    stream_output = StreamOutput(spark, output)
    assert stream_output.batches(NUMBERS) == [0]
    JobOutput(spark, output).append((PAIRS, make_df(spark, PAIRS.schema, [])))
    JobOutput(spark, output).append((NUMBERS, spark.range(1)))

    original_find, patterns = Folder.find, []
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, glob: patterns.append(glob) or original_find(folder, glob),
    )
    assert (stream_output.batches(), stream_output.batches(NUMBERS)) == (
        [0, 1, 2],
        [0, 2],
    )
    assert not any(pattern.startswith("batch=*") for pattern in patterns)


def test_row_group_size_is_bounded_for_large_content(spark, output):
    content_col = repeat(format_string("%02d", "id"), 16 * 1024**2).cast("binary")
    pieces_df = spark.range(24, numPartitions=1).withColumn("content", content_col)
    JobOutput(spark, output).append((Table("pieces"), pieces_df))

    (footer,) = map(pq.read_metadata, Path(output).rglob("*.parquet"))
    uncompressed_sizes = [
        footer.row_group(n).total_byte_size for n in range(footer.num_row_groups)
    ]
    assert max(uncompressed_sizes) < 400 * 1024**2 < sum(uncompressed_sizes)


def test_upserts_write_only_changes_and_reads_start_from_latest_snapshot(spark, output):
    job_output = JobOutput(spark, output)
    table = KeyedTable(job_output, PAIRS, ["key"])
    table.snapshot_every = 3
    for value, key in enumerate("abacc"):
        with job_output.batch() as batch:
            table.write(batch, make_df(spark, PAIRS.schema, [(key, value)]))

    assert collect_tuples(table.current(), "key", "value") == [
        ("a", 2),
        ("b", 1),
        ("c", 4),
    ]
    assert collect_tuples(table.rows(), "batch") == [(2,), (2,), (3,), (4,)]
    assert collect_tuples(
        table.current(make_df(spark, "key string", [("b",)])), "value"
    ) == [(1,)]


def test_written_keys_lookup_avoids_full_scan(spark, output, monkeypatch):
    monkeypatch.setattr(StateTable, "snapshot_every", 2)
    job_output = JobOutput(spark, output)
    written_keys = WrittenKeys(job_output, [NUMBERS], NUMBERS.schema)
    for start, end in [(0, 30_000), (20_000, 60_000), (60_000, 60_010)]:
        with job_output.batch() as batch:
            written_keys.snapshot_if_due(batch)
            batch.write(NUMBERS, spark.range(start, end))

    rows = [("extra", key) for key in (25_000, 60_005, 70_000, None)]
    incoming_df = make_df(spark, "note string, id int", rows)
    assert collect_tuples(written_keys.exclude(incoming_df), "id") == [
        (70_000,),
        (None,),
    ]
    assert collect_tuples(written_keys.among(incoming_df)) == [(25_000,), (60_005,)]
    assert 0 < rows_scanned(written_keys.among(incoming_df), "table=numbers") < 8100


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def create_scratch_table():
        first_file = materialize(spark.range(1), "test").inputFiles()[0]
        return Path(first_file.removeprefix("file://")).parent

    unscoped_path = create_scratch_table()
    with scratch_scope(spark):
        scoped_path = run_in_background(spark, create_scratch_table).result()
        assert scoped_path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert scoped_path.exists()
    assert unscoped_path.exists()
    assert not scoped_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
