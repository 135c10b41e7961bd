"""Tests for file I/O: file trees, byte ranges, downloads and piece reassembly."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql.functions import col, upper

from stowline import filesystem
from stowline.operators.ranges import SplitSettings, plan_ranges
from stowline.plans import pieces
from stowline.plans.save import save_work_units
from stowline.sinks.outputs import JobOutput
from stowline.sinks.routing import AUDIT, QUARANTINE
from stowline.sources import ranges
from stowline.sources.ranges import BLOCK_BYTES, read_ranges
from stowline.sources.tables import BUCKET_OBJECTS, STAGED_FILES
from tests.builders import (
    at,
    read_tree,
    sha256,
    source_files,
    make_work_units,
    write_tree,
)
from tests.support import make_df, collect_tuples


def test_ranges_are_planned_from_listed_sizes_and_read_individually(spark, tmp_path):
    root = write_tree(
        tmp_path, {"long": b"0123456789abc and more", "short": b"abc", "cut": b"12"}
    )
    listing = [("long", 13), ("short", 3), ("cut", 5), ("gone", 1)]
    plan_df = plan_ranges(
        make_df(spark, "location string, size bigint", listing), col("size"), 4
    )
    columns = "location", "piece_name", "range_start", "range_length", "content"
    assert collect_tuples(read_ranges(plan_df, root), *columns) == [
        ("cut", "filepart_aaa", 0, 4, b"12"),
        ("cut", "filepart_aab", 4, 1, b""),
        ("cut", "filepart_zzz", -1, -1, b""),
        ("gone", None, 0, 1, None),
        ("long", "filepart_aaa", 0, 4, b"0123"),
        ("long", "filepart_aab", 4, 4, b"4567"),
        ("long", "filepart_aac", 8, 4, b"89ab"),
        ("long", "filepart_aad", 12, 1, b"c"),
        ("long", "filepart_zzz", -1, -1, b""),
        ("short", None, 0, 3, b"abc"),
    ]


def test_passthrough_columns_are_preserved_without_python_conversion(
    spark, tmp_path, monkeypatch
):
    original_read = ranges._blocks_of_range

    def spy_read(tree, row):
        assert "tags" not in row
        return original_read(tree, row)

    monkeypatch.setattr(ranges, "_blocks_of_range", spy_read)
    sizes = {"long": 2 * BLOCK_BYTES + 1, "a": 1, "b": 0}
    root = write_tree(tmp_path, {name: bytes(size) for name, size in sizes.items()})
    listing = [(name, size, [name]) for name, size in (sizes | {"gone": 1}).items()]
    files_df = make_df(
        spark, "location string, size bigint, tags array<string>", listing
    )
    assert collect_tuples(
        ranges.read_files(files_df, root), "tags", "block", "bytes", "error"
    ) == [
        (["a"], None, 1, None),
        (["b"], None, 0, None),
        (["gone"], None, None, "changed"),
        (["long"], 0, None, None),
        (["long"], 1, None, None),
        (["long"], 2, sizes["long"], None),
    ]


def test_failed_object_store_write_preserves_existing_object(tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "_OBJECT_STORES", ("local",))
    tree = filesystem.FileTree(f"file:{write_tree(tmp_path, {'key': b'old'})}")
    with pytest.raises(OSError, match="made-up"), tree.create("key") as stream:
        stream.write(b"half")
        raise OSError("made-up outage")
    assert read_tree(tmp_path) == {"key": b"old"}


def test_objects_that_cannot_be_planned_are_quarantined(spark, output):
    lengths = ["17574", "17575", "20000", "many"]
    rows = [
        {"object_id": n, "bucket": "b", "length": length}
        for n, length in enumerate(lengths)
    ]
    plan_df = pieces.plan_fetches(
        make_df(spark, BUCKET_OBJECTS, rows), output, SplitSettings("1B", "20KB")
    )
    assert collect_tuples(plan_df.filter("piece > 17573"), "bucket", "piece_name") == [
        ("b", "filepart_zzx"),
        ("b", "filepart_zzz"),
    ]
    quarantined = collect_tuples(
        JobOutput(spark, output).read(QUARANTINE), "object_id", "reason"
    )
    assert quarantined == [(1, "too_many_pieces"), (2, "too_large"), (3, "bad_length")]


def test_split_passes_through_small_files_and_quarantines_oversized_files(
    spark, output
):
    files_df = source_files(
        spark, *({"filename": "f", "content": b"x" * size} for size in (4, 8, 10))
    )
    pieces_df = pieces.split_files(files_df, output, SplitSettings("4B", "10B"))
    assert collect_tuples(pieces_df, "piece", "content") == [
        (1, b"xxxx"),
        (2, b"xxxx"),
        (3, b""),
    ]
    job_output = JobOutput(spark, output)
    assert collect_tuples(job_output.read(pieces.UNSPLIT), "file_id", "content") == [
        (0, b"xxxx")
    ]
    assert collect_tuples(job_output.read(QUARANTINE), "file_id", "reason") == [
        (2, "too_large")
    ]


def test_complete_piece_sets_are_reassembled_and_incomplete_sets_are_held(
    spark, output
):
    deliveries = [
        ("a/whole", "aab", b"cd"),
        ("a/whole", "zzz", b""),
        ("a/whole", "aaa", b"ab"),
        ("a/whole", "aaa", b"resent"),
        ("a/whole", "aac", b"surplus"),
        ("a/gap", "aab", b"cd"),
        ("a/gap", "zzz", b""),
    ]
    defaults = {"base_dir": "/disk", "totalparts": 3, "arrived_at": at(0)}
    rows = [
        defaults
        | {
            "entry_id": n,
            "path": path,
            "filename": f"filepart_{suffix}",
            "content": content,
        }
        for n, (path, suffix, content) in enumerate(deliveries)
    ]
    (reassembled,) = pieces.reassemble_pieces(
        make_df(spark, STAGED_FILES, rows), output
    ).collect()
    assert (reassembled.joined_path, reassembled.filename, reassembled.sha256) == (
        "/a/",
        "whole",
        sha256(b"abcd"),
    )
    assert read_tree(f"{output}/files") == {"disk/a/whole": b"abcd"}
    job_output = JobOutput(spark, output)
    assert collect_tuples(job_output.read(QUARANTINE), "path", "status") == [
        ("a/gap", "missing")
    ]
    assert collect_tuples(job_output.read(pieces.HELD_PIECES), "entry_id") == [
        (5,),
        (6,),
    ]


def test_save_does_not_overwrite_files_from_previous_runs(spark, output):
    existing_file = {"path": "a", "filename": "f"}
    initial_df = make_work_units(
        spark, existing_file, {"path": "a/..", "filename": "f"}, content=b"first"
    )
    save_work_units(initial_df, output)
    new_df = make_work_units(spark, existing_file, {"filename": "g"}, content=b"second")
    result_df = save_work_units(
        initial_df.union(new_df.withColumn("uuid", upper("uuid"))), output
    )

    expected = [("U0", "exists"), ("U1", "saved"), ("u0", "saved"), ("u1", "unsafe")]
    assert collect_tuples(result_df, "uuid", "outcome") == expected
    assert read_tree(f"{output}/files") == {"a/f": b"first", "g": b"second"}


def test_save_resolves_path_conflicts_across_runs_and_quarantines_failed_writes(
    spark, tmp_path, output
):
    def save(*filenames):
        units_df = make_work_units(
            spark, *({"filename": name} for name in filenames), content=b"x"
        )
        return save_work_units(
            units_df.withColumn("uuid", col("attributes")[0].value), output
        )

    save("a", "b/c")
    (tmp_path / "output/files/foreign").mkdir()
    expected = [("a/b", "saved"), ("b", "saved"), ("foreign", "write_failed")]
    assert collect_tuples(save("a/b", "b", "foreign"), "uuid", "outcome") == expected
    assert len(read_tree(f"{output}/files")) == 4
    job_output = JobOutput(spark, output)
    assert collect_tuples(job_output.read(AUDIT), "uuid") == [("a/b",), ("b",)]
    assert collect_tuples(
        job_output.read(QUARANTINE).filter("error is not null"), "uuid"
    ) == [("foreign",)]
