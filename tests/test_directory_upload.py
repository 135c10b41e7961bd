"""Tests for scheduled uploads of a real directory and snapshot-based change detection."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from stowline.errors import SettingsError
from stowline.operators.ranges import SplitSettings
from stowline.plans.directory_upload import UNPROCESSED_CHANGES, DirectoryUpload
from stowline.plans.upload import UploadSettings
from stowline.sinks.outputs import JobOutput
from stowline.sinks.snapshot import SEEN_FILES, ListingSnapshot
from stowline.sinks.state import StateTable
from stowline.sinks.store import CATALOG, CONTENT
from stowline.sources import ranges
from stowline.workspace import materialize
from tests.builders import (
    ROOT,
    file_event,
    folder_event,
    sha256,
    make_store,
    write_tree,
)
from tests.support import make_df, rows_scanned, rows_written, collect_tuples


@pytest.fixture
def reads(tmp_path, monkeypatch):
    """Provide a function that returns the files read by tasks since its previous call.

    Write a file's location to ``tmp_path / "broken"`` to make reads of that file fail.
    """
    read_log = tmp_path / "reads"
    failure_marker = tmp_path / "broken"
    original_range_blocks = ranges.range_blocks

    def range_blocks_spy(tree, location, *byte_range):
        with read_log.open("a") as file:
            print(location, file=file)
        if failure_marker.exists() and failure_marker.read_text() == location:
            raise OSError("made-up outage")
        yield from original_range_blocks(tree, location, *byte_range)

    def drain_read_log():
        locations = read_log.read_text().split()
        read_log.write_text("")
        return set(locations)

    read_log.touch()
    monkeypatch.setattr(ranges, "range_blocks", range_blocks_spy)
    return drain_read_log


def run_upload(store, root, output):
    settings = UploadSettings(["local"], output, retry_limit=0)
    job = DirectoryUpload(store.spark, root, "cn=ann", settings)
    return {row.path: row for row in job.run(store).collect()}


def get_change_types(changes):
    return {path: row.change for path, row in changes.items()}


def test_incremental_runs_read_and_write_only_changed_files(
    spark, tmp_path, output, reads
):
    files = {
        name: name.encode()
        for name in ("a/still", "a/edit", "b/touch", "b/gone", "known")
    }
    root = write_tree(tmp_path / "share", files)
    events = [folder_event("home", ROOT, "ann"), folder_event("in", "home", "in")]
    events += [
        file_event("theirs", "in", "known", sha256plain=sha256(b"known").upper())
    ]
    store = make_store(spark, events)
    first_run = run_upload(store, root, output)
    assert (
        get_change_types(first_run)
        == dict.fromkeys(files, "created") | {"known": "same"}
        and reads()
    )

    mtime_ns = os.stat(f"{root}/a/edit").st_mtime_ns
    updates = {
        "a/edit": b"A/EDIT",
        "b/touch": b"b/touch",
        "a/c/old": b"",
        "known": b"k",
    }
    write_tree(Path(root), updates)
    os.utime(f"{root}/a/edit", ns=(mtime_ns, mtime_ns))
    os.utime(f"{root}/a/c/old", (0, 0))
    os.remove(f"{root}/b/gone")
    second_run = run_upload(store, root, output)
    assert get_change_types(second_run) == {
        "a/edit": "updated",
        "known": "updated",
        "b/touch": "same",
        "a/c/old": "created",
        "b/gone": "removed",
    }
    assert reads() == second_run.keys() - {"b/gone"}
    assert (second_run["a/edit"].oid, second_run["known"].oid) == (
        first_run["a/edit"].oid,
        "theirs",
    )
    assert second_run["b/gone"].sha256 == sha256(b"b/gone")

    assert not run_upload(store, root, output) and not reads()
    job_output = JobOutput(spark, output)
    incremental_df = job_output.read(CATALOG).filter("batch > 1")
    expected_actions = {"c": "C", "old": "C", "edit": "U", "known": "U"}
    assert collect_tuples(incremental_df, "name", "action") == sorted(
        expected_actions.items()
    )
    assert collect_tuples(job_output.read(CONTENT, [2]), "content") == [
        (b"",),
        (b"A/EDIT",),
        (b"k",),
    ]
    assert collect_tuples(job_output.read(UNPROCESSED_CHANGES), "path", "change") == [
        ("b/gone", "removed")
    ]


def test_hash_tree_limits_scan_to_changed_folders(spark, output, monkeypatch):
    def make_listing(changed_id):
        fingerprint = xxhash64("id", col("id") == changed_id).alias("fingerprint")
        exprs = "concat(id % 900, '/') as path", "string(id) as filename", "id"
        return (
            spark.range(45_000)
            .selectExpr(*exprs)
            .select("path", "filename", fingerprint)
        )

    monkeypatch.setattr(StateTable, "snapshot_every", 1)
    job_output = JobOutput(spark, output)
    snapshot = ListingSnapshot(job_output)
    metadata = {"oid": lit("o"), "size": lit(1).cast("bigint"), "sha256": lit("")}
    for changed_id in (-1, 5):
        with job_output.batch() as batch:
            snapshot.record(
                batch,
                snapshot.differences(make_listing(changed_id)).withColumns(metadata),
            )
    assert rows_scanned(snapshot.differences(make_listing(5)), "seen_files") == 0
    diff_df = snapshot.differences(make_listing(7))
    assert collect_tuples(diff_df, "filename") == [("5",), ("7",)]
    assert 0 < rows_scanned(diff_df, "seen_files") <= 4001


def test_change_in_large_folder_scans_only_affected_shard(spark, output):
    def make_listing(changed_id):
        fingerprint = xxhash64("id", col("id") == changed_id).alias("fingerprint")
        exprs = "'inbox/' as path", "string(id) as filename", "id"
        return (
            spark.range(200_000)
            .selectExpr(*exprs)
            .select("path", "filename", fingerprint)
        )

    job_output = JobOutput(spark, output)
    snapshot = ListingSnapshot(job_output)
    metadata = {"oid": lit("o"), "size": lit(1).cast("bigint"), "sha256": lit("")}
    with job_output.batch() as batch:
        snapshot.record(
            batch, snapshot.differences(make_listing(-1)).withColumns(metadata)
        )
    diff_df = snapshot.differences(make_listing(7))
    assert collect_tuples(diff_df, "filename", "reshelved") == [("7", False)]
    assert 0 < rows_scanned(diff_df, "seen_files") <= 3000


def test_snapshot_tracks_growing_and_shrinking_folders(spark, output, monkeypatch):
    monkeypatch.setattr("stowline.sinks.snapshot.FILES_PER_SHELF", 3)
    monkeypatch.setattr(StateTable, "snapshot_every", 3)
    rng, job_output, recorded = random.Random(0), JobOutput(spark, output), {}
    snapshot = ListingSnapshot(job_output)
    metadata = {"oid": lit("o"), "size": lit(1).cast("bigint"), "sha256": lit("")}
    for run, size in enumerate([3, 1, 30, 90, 3, 30]):
        keys = [(path, str(number)) for path in ("", "a/") for number in range(size)]
        current = {
            key: hash((key, rng.random() < 0.2)) for key in keys if rng.random() < 0.9
        }
        rows = [(*key, fingerprint) for key, fingerprint in current.items()]
        listing_df = make_df(
            spark, "path string, filename string, fingerprint bigint", rows
        )
        diff_df = materialize(snapshot.differences(listing_df), "differences")

        comparisons = [
            (*key, current.get(key), recorded.get(key)) for key in current | recorded
        ]
        changes_df = diff_df.filter("not reshelved")
        actual = collect_tuples(
            changes_df, "path", "filename", "fingerprint", "seen.fingerprint"
        )
        assert actual == sorted(
            (row for row in comparisons if row[2] != row[3]), key=repr
        )

        # Simulate a different filename failing in each run; those files keep their recorded state.
        with job_output.batch() as batch:
            snapshot.record(
                batch, diff_df.filter(f"filename != '{run}'").withColumns(metadata)
            )
        recorded = {
            (path, name): old if name == str(run) else new
            for path, name, new, old in comparisons
        }


def test_resharding_does_not_reread_unchanged_files(
    spark, tmp_path, output, reads, monkeypatch
):
    monkeypatch.setattr("stowline.sinks.snapshot.FILES_PER_SHELF", 2)
    root = write_tree(tmp_path / "share", {"in/a": b"1", "in/b": b"2"})
    store = make_store(spark)
    run_upload(store, root, output)
    reads()
    write_tree(tmp_path / "share", {"in/c": b"3"})
    assert get_change_types(run_upload(store, root, output)) == {"in/c": "created"}
    assert reads() == {"in/c"}
    resharded_df = (
        JobOutput(spark, output)
        .read_last(SEEN_FILES)
        .filter("not erased and shelf != path")
    )
    assert collect_tuples(resharded_df, "filename", "size") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_new_files_skip_comparison_and_retry_tracking(spark, tmp_path, output):
    files = {f"in/{number}": b"%d" % number for number in range(1000)}
    root = write_tree(tmp_path / "share", files)
    store = make_store(spark)
    changes = {}
    written_count = rows_written(
        spark, lambda: changes.update(run_upload(store, root, output))
    )
    assert {path: (row.change, row.sha256) for path, row in changes.items()} == {
        path: ("created", sha256(content)) for path, content in files.items()
    }
    # Five output tables and six scratch tables each contain one row per file.
    assert written_count < 11.5 * len(files)


def test_rejects_settings_incompatible_with_in_place_updates(spark, output):
    with pytest.raises(SettingsError):
        DirectoryUpload(
            spark, "/", "cn=ann", UploadSettings(["local"], output, SplitSettings())
        )
