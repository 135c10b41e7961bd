"""Tests for the data that uploads write, in addition to the rows they return."""

from __future__ import annotations

import json
import re
from dataclasses import replace

import pytest

from stowline.errors import SettingsError
from stowline.operators.listing import Directory, list_directory
from stowline.operators.permissions import with_permissions
from stowline.operators.ranges import SplitSettings
from stowline.plans.folders import FILE_FOLDERS, create_folders
from stowline.plans.sync import sync_files
from stowline.plans.upload import (
    UploadSettings,
    resume_upload,
    upload_files,
    upload_listed_ranges,
    upload_with_own_policies,
)
from stowline.queries.flows import upload_static_permissions
from stowline.queries.sql import with_definitions
from stowline.sinks.outputs import JobOutput
from stowline.sinks.routing import QUARANTINE
from stowline.sinks.store import CATALOG, CONTENT, with_writes
from stowline.sources.tables import BUCKET_OBJECTS, PRINCIPAL_MAP, SEND_ATTEMPTS
from tests.builders import (
    ROOT,
    at,
    file_event,
    folder_event,
    sha256,
    source_files,
    make_store,
)
from tests.support import run_sql, collect_tuples

HOME_FOLDER_EVENTS = [
    folder_event("home", ROOT, "ann"),
    folder_event("in", "home", "in"),
]


def get_contents_by_path(store, start_oid=ROOT):
    files = list_directory(store.events, Directory(start_oid)).join(store.blobs, "oid")
    return {row.relative_path + row.name: row.content for row in files.collect()}


def test_new_parent_ids_map_one_to_one_to_folder_paths(spark, awkward_dir):
    destinations = run_sql(
        with_definitions("FROM local_destinations"), awkward_dir
    ).to_pylist()
    paths_by_file_id = {
        destination["id"]: tuple(destination["folder_names"])
        for destination in destinations
    }
    uploaded = (
        upload_static_permissions(spark, awkward_dir)
        .filter("outcome = 'uploaded'")
        .collect()
    )
    assert all(row.existing_parentoid in (None, row.parentoid) for row in uploaded)

    new_parents = {
        (paths_by_file_id[row.file_id], row.parentoid)
        for row in uploaded
        if not row.existing_parentoid
    }
    paths, oids = map(set, zip(*new_parents, strict=True))
    assert len(paths) == len(oids) == len(new_parents)
    assert all(re.fullmatch("[a-zA-Z0-9]{16}", oid) for oid in oids)


@pytest.mark.parametrize("size", ["4g", "0", "-1", "8E"])
def test_rejects_invalid_piece_sizes(size):
    with pytest.raises(SettingsError):
        SplitSettings(piece_size=size)


def test_second_sync_skips_every_file(spark, output):
    future_ns = 2**62
    existing_events = [
        file_event("same", "in", "same", sha256plain=sha256(b"x").upper()),
        file_event("changed", "in", "changed", future_ns, sha256plain="0"),
        file_event("older", "in", "twins", 1, sha256plain="0"),
        file_event("newer", "in", "twins", 2, sha256plain="0"),
    ]
    store = make_store(
        spark,
        HOME_FOLDER_EVENTS + existing_events,
        {"changed": b"old", "newer": b"twin"},
    )
    file_specs = [{"filename": name} for name in ("same", "changed", "twins")]
    files = source_files(spark, *file_specs, {"path": "a", "filename": "new"})
    settings = UploadSettings(["local"], output)

    assert collect_tuples(
        sync_files(store, files, settings), "filename", "existing_oid", "decision"
    ) == [
        ("changed", "changed", "update"),
        ("new", None, "create"),
        ("same", "same", "skip"),
        ("twins", "older", "update"),
    ]
    assert (
        collect_tuples(sync_files(store, files, settings), "decision")
        == [("skip",)] * 4
    )
    job_output = JobOutput(spark, output)
    expected_actions = [("a", "C"), ("changed", "U"), ("new", "C"), ("twins", "U")]
    assert (
        collect_tuples(job_output.read(CATALOG), "name", "action") == expected_actions
    )
    assert job_output.read(CONTENT).count() == 3
    assert collect_tuples(with_writes(store, job_output).blobs, "content") == [
        (b"twin",),
        *[(b"x",)] * 3,
    ]


def test_folders_are_created_once_with_unique_ids(spark, awkward, output):
    files = awkward.source_files
    first_run = create_folders(awkward.store, files, ["local"], output).collect()
    oids_by_path = {tuple(row.prefix): row.oid for row in first_run}
    assert all(
        row.parentoid == oids_by_path.get(tuple(row.prefix[:-1]), row.start)
        for row in first_run
    )
    new_ids = [row.oid for row in first_run if row.created]
    assert len(set(new_ids)) == len(new_ids) > 0

    second_run = create_folders(awkward.store, files, ["local"], output).collect()
    assert not any(row.created for row in second_run)
    job_output = JobOutput(spark, output)
    assert collect_tuples(job_output.read(CATALOG), "oid") == sorted(
        (oid,) for oid in new_ids
    )
    assigned_df, quarantined_df = (
        job_output.read(table, [0]) for table in (FILE_FOLDERS, QUARANTINE)
    )
    processed_df = assigned_df.select("file_id").union(quarantined_df.select("file_id"))
    assert collect_tuples(processed_df) == collect_tuples(
        files.select("file_id").distinct()
    )


def test_folder_recreated_after_move_gets_new_id(spark, output):
    def create_missing_folders(events):
        files = source_files(spark, {"path": "a"})
        return create_folders(
            make_store(spark, events), files, ["local"], output
        ).filter("created")

    (original,) = create_missing_folders(HOME_FOLDER_EVENTS).collect()
    move_event = folder_event(original.oid, ROOT, "elsewhere", 2**62, action="U")
    (recreated,) = create_missing_folders([*HOME_FOLDER_EVENTS, move_event]).collect()
    assert recreated.prefix == original.prefix
    assert recreated.oid != original.oid


def test_strict_access_quarantines_files_under_read_only_folder(spark, output):
    store = make_store(
        spark,
        [*HOME_FOLDER_EVENTS, folder_event("closed", "in", "closed", policy=["R"])],
    )
    files = source_files(spark, {"path": "closed/below"}, {"path": "open"})
    folders = create_folders(store, files, ["local"], output, strict_access=True)
    assert collect_tuples(folders.filter("created"), "name") == [("open",)]
    quarantined_df = JobOutput(spark, output).read(QUARANTINE)
    assert collect_tuples(quarantined_df, "file_id", "reason") == [(0, "no_access")]
