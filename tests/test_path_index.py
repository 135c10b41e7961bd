"""Tests for the persisted path index: parity with a full rebuild, and update and lookup I/O."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from stowline.errors import SettingsError
from stowline.operators.listing import Directory, list_directory
from stowline.plans.upload import UploadSettings, upload_files
from stowline.sinks import path_index
from stowline.sinks.outputs import BUCKETS
from stowline.sinks.path_index import BY_ID, PathIndex, StoredPaths
from stowline.sinks.state import StateTable
from tests.builders import (
    ROOT,
    at,
    file_event,
    folder_event,
    make_event_log,
    source_files,
)
from tests.support import bytes_shuffled, make_df, rows_scanned, collect_tuples


def reference_index(events):
    """Compute the expected ``(path, resolves)`` for each oid by traversing from the root."""
    sorted_events = sorted(events, key=lambda e: (int(e["tstamp"], 16), e["event_id"]))
    latest_by_oid = {event["oid"]: event for event in sorted_events}
    children = defaultdict(list)
    for event in sorted(
        latest_by_oid.values(), key=lambda e: (int(e["tstamp"], 16), e["oid"])
    ):
        if event["action"] in "CU" and event["oid"] != ROOT:
            children[event["parentoid"]].append(event)
    entries, stack = {}, [(ROOT, "", True)]
    while stack:
        folder_oid, path, resolves = stack.pop()
        seen_folder_names = set()
        for child in children[folder_oid]:
            is_visible = child["isfile"] or child["name"] not in seen_folder_names
            entry = f"{path}/{child['name']}", resolves and is_visible
            entries[child["oid"]] = entry
            if not child["isfile"]:
                seen_folder_names.add(child["name"])
                stack.append((child["oid"], *entry))
    return entries


def collect_entries(index, *segments):
    return {
        row.oid: (row.path, row.resolves) for row in index.entries(segments).collect()
    }


def random_events(rng, first_id, count):
    """Yield random creates, moves, renames, deletes and file/folder type changes.

    Includes duplicate sibling names, cycles and late-arriving events.
    """
    for event_id in range(first_id, first_id + count):
        node_id = rng.randrange(70)
        make_event = (
            folder_event if (node_id < 40) != (rng.random() < 0.05) else file_event
        )
        nearby_oid = f"o{node_id - rng.randint(1, 4) if rng.random() < 0.9 else rng.randrange(40)}"
        default_parent_oid = nearby_oid if node_id < 40 else f"o{node_id % 40}"
        parent_oid = ROOT if node_id < 3 or rng.random() < 0.15 else default_parent_oid
        fields = {"event_id": event_id, "action": rng.choice("CCCCCCUUUUUUD")}
        name = rng.choice(["a", "b", "a/b", "%2F"])
        time_ns = event_id // 9 + rng.randrange(8)
        yield make_event(f"o{node_id}", parent_oid, name, time_ns, **fields)


@pytest.mark.parametrize(("seed", "walked_levels"), [(1, 32), (2, 1)])
def test_incremental_updates_match_full_rebuild(
    spark, output, monkeypatch, seed, walked_levels
):
    monkeypatch.setattr(path_index, "WALKED_LEVELS", walked_levels)
    monkeypatch.setattr(StateTable, "snapshot_every", 2)
    rng = random.Random(seed)
    history = []
    before = {}
    expected_changes = []
    for run, count in enumerate([150, 25, 8, 40], 1):
        events = [*random_events(rng, len(history), count)]
        index = PathIndex(spark, output, ROOT)
        index.update(make_event_log(spark, events + history[::7]), run)
        history += events
        after = reference_index(history)
        assert collect_entries(index) == after and len(after) > 15
        for oid in {*before, *after}:
            if before.get(oid) != after.get(oid):
                missing = None, None
                expected_changes.append(
                    (run, oid, *before.get(oid, missing), *after.get(oid, missing))
                )
        before = after
    for path in ("/", "a", "b"):
        directory, listing_columns = Directory(ROOT, path), (
            "oid",
            "relative_path",
            "time_ns",
        )
        logs = index.as_log(directory.names), make_event_log(spark, history)
        index_rows, log_rows = (
            collect_tuples(list_directory(log, directory), *listing_columns)
            for log in logs
        )
        assert index_rows == log_rows
    change_columns = (
        "run",
        "oid",
        "old_path",
        "old_resolves",
        "new_path",
        "new_resolves",
    )
    assert collect_tuples(index.changes(), *change_columns) == sorted(
        expected_changes, key=repr
    )


def test_move_rewrites_subtree_and_previously_shadowed_sibling(spark, output):
    events = [folder_event("ann", ROOT, "ann"), folder_event("old", "ann", "docs")]
    events += [folder_event("twin", "ann", "docs", 2), file_event("hid", "twin", "h")]
    events += [file_event("seen", "old", "s"), folder_event("slash", ROOT, "ann/docs")]
    events += [folder_event(f"u{n}", ROOT, f"user{n}") for n in range(500)]
    events += [file_event(f"f{n}", f"u{n % 500}", "f") for n in range(20_000)]
    index = PathIndex(spark, output, ROOT)
    index.update(make_event_log(spark, events))
    move_df = make_event_log(
        spark, [folder_event("old", "u1", "kept", 5, event_id=-1, action="U")]
    )
    for run in (2, 2, 3):
        index.update(move_df, run)

    assert collect_tuples(
        index.changes().filter("run > 1"), "run", "oid", "change", "inherited"
    ) == [
        (2, "hid", "flag", True),
        (2, "old", "moved", False),
        (2, "seen", "moved", True),
        (2, "twin", "flag", True),
    ]
    assert index.output.read(BY_ID, [2]).count() == 4
    assert collect_entries(index, "user1", "kept") == {"seen": ("/user1/kept/s", True)}
    assert rows_scanned(index.entries(["user7"])) <= 2000

    lookups = [(ROOT, names) for names in (["ann", "docs"], ["ann/docs"], [], None)]
    lookups.append(("elsewhere", ["ann"]))
    lookup_df = make_df(spark, "start string, names array<string>", lookups)
    resolved_df = StoredPaths([index]).resolve(lookup_df, col("names"), "oid")
    expected_oids = ["twin", "slash", ROOT, None, None]
    assert collect_tuples(resolved_df) == sorted(
        ((*row, oid) for row, oid in zip(lookups, expected_oids)), key=repr
    )


def test_failed_update_preserves_previous_index(spark, output, monkeypatch):
    index = PathIndex(spark, output, ROOT)
    index.update(make_event_log(spark, [file_event("f", ROOT, "a")]))
    original_store = PathIndex._store
    monkeypatch.setattr(
        PathIndex, "_store", lambda *args: original_store(*args) or 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        index.update(make_event_log(spark, [file_event("f", ROOT, "b", 2)]))
    assert (index.last_run, collect_entries(index)) == (1, {"f": ("/a", True)})
    with pytest.raises(SettingsError, match=ROOT):
        PathIndex(spark, output, "other").update(make_event_log(spark, []))


def test_lookup_across_most_buckets_does_not_shuffle_index(spark, output):
    names = [random.Random(n).randbytes(100).hex() for n in range(3000)]
    index = PathIndex(spark, output, ROOT)
    index.update(
        make_event_log(
            spark, [file_event(f"f{n}", ROOT, name) for n, name in enumerate(names)]
        )
    )
    lookup_df = make_df(
        spark, "parentoid string, name string", [(ROOT, name) for name in names[:100]]
    )
    children_df = index.children(lookup_df, range(BUCKETS))
    matches = []
    shuffle_bytes = bytes_shuffled(
        spark, lambda: matches.extend(collect_tuples(children_df, "oid"))
    )
    assert sorted(matches) == sorted((f"f{n}",) for n in range(100))
    assert shuffle_bytes < 3000 * 200 / 4


def test_lookup_in_large_folder_does_not_shuffle_siblings(spark, output):
    names = [random.Random(n).randbytes(100).hex() for n in range(3000)]
    index = PathIndex(spark, output, ROOT)
    index.update(
        make_event_log(
            spark, [file_event(f"f{n}", ROOT, name) for n, name in enumerate(names)]
        )
    )
    lookup_df = make_df(
        spark, "parentoid string, name string", [(ROOT, name) for name in names[:100]]
    )
    paths, matches = StoredPaths([index]), []
    shuffle_bytes = bytes_shuffled(
        spark,
        lambda: matches.extend(collect_tuples(paths.files_named(lookup_df), "oid")),
    )
    assert sorted(matches) == sorted((f"f{n}",) for n in range(100))
    assert shuffle_bytes < 3000 * 200 / 4
