"""Test queries on a small store against hand-computed results. The test user is fictional."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit

from stowline.functions.sizes import total_bytes
from stowline.queries.registry import all_queries
from tests.builders import LOCAL, ROOT, at, file_event, folder_event, nanos, sha256
from tests.support import collect_tuples, write_tables

MINUTES_PER_DAY = 24 * 60


def make_event_on_day(
    event_factory, day, oid, parent_oid, name, arrives=None, **overrides
):
    return event_factory(
        oid,
        parent_oid,
        name,
        nanos(day * MINUTES_PER_DAY),
        arrived_at=at((arrives or day) * MINUTES_PER_DAY),
        **overrides,
    )


# The weekly runs read events that arrived before days 7, 14 and 21; the final run reads all events.
EVENTS = [
    make_event_on_day(folder_event, 1, "home", ROOT, "ann"),
    make_event_on_day(folder_event, 1, "in", "home", "in"),
    make_event_on_day(folder_event, 1, "docs", "in", "docs"),
    make_event_on_day(folder_event, 1, "there", "far", "ann"),
    make_event_on_day(file_event, 2, "plan", "in", "draft", size=1, sha256plain="aa"),
    make_event_on_day(
        file_event, 16, "plan", "docs", "plan", size=20, sha256plain="bb", action="U"
    ),
    make_event_on_day(
        file_event, 5, "memo", "in", "memo", size=4, sha256plain=sha256(b"memo")
    ),
    make_event_on_day(
        file_event, 3, "late", "in", "late", arrives=10, size=300, sha256plain="cc"
    ),
    make_event_on_day(file_event, 9, "temp", "docs", "temp"),
    make_event_on_day(file_event, 18, "temp", "docs", "temp", action="D"),
    make_event_on_day(
        file_event, 1, "far-memo", "there", "memo", sha256plain=sha256(b"memo").upper()
    ),
    make_event_on_day(file_event, 1, "far-late", "there", "late", sha256plain="dd"),
    make_event_on_day(file_event, 1, "far-only", "there", "only"),
]
FILES = [
    {"path": "", "filename": "memo", "content": b"memo"},
    {"path": "x/../docs", "filename": "plan", "content": b"other"},
    {"path": "", "filename": "docs"},
    {"path": "docs", "filename": "temp"},
    {"path": None, "filename": "nowhere"},
]
OBJECTS = [
    {
        "object_key": "docs//a.csv",
        "last_modified": "1",
        "length": "3",
        "content": b"old",
    },
    {
        "object_key": "docs//a.csv",
        "last_modified": "2",
        "length": "1025",
        "content": b"n" * 1025,
    },
    {"object_key": "docs/", "length": "0", "content": b""},
    {"object_key": "cold", "length": "9"},
]
STAGED_FILES = [
    ("/srv/flow/temp", "a/done", "filepart_aaa", "1", True),
    ("/srv/flow/temp", "a/done", "filepart_zzz", "2", True),
    ("/srv/flow/temp", "b/half", "filepart_aaa", "1", True),
    ("/srv/flow/temp", "b/half", "filepart_zzz", "2", False),
    ("/srv/flow/temp", "c", "notes", None, True),
    ("/srv/flow/temporary", "d", "filepart_aaa", "1", True),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    listing_defaults = {"origin": "disk", "user_dn": "cn=ann", "listed_at": at(0)}
    remote_target = LOCAL | {
        "target": "remote",
        "namespace_oid": "far",
        "folder_prefix": "",
    }
    staged_columns = "base_dir", "path", "filename", "splitpart", "loaded"
    staged_rows = [dict(zip(staged_columns, row)) for row in STAGED_FILES]
    object_rows = [listing_defaults | {"bucket": "b"} | row for row in OBJECTS]
    data_dir = write_tables(
        tmp_path_factory.mktemp("tiny"),
        store_targets=[LOCAL, remote_target],
        store_users=[("cn=ann", [("email", ["ann"])])],
        store_events=[{"event_id": n} | event for n, event in enumerate(EVENTS)],
        source_files=[
            listing_defaults | {"file_id": n} | file for n, file in enumerate(FILES)
        ],
        bucket_objects=[{"object_id": n} | row for n, row in enumerate(object_rows)],
        staged_files=[
            {"entry_id": n, "arrived_at": at(0)} | row
            for n, row in enumerate(staged_rows)
        ],
    )
    return lambda query_name, *columns: collect_tuples(
        all_queries()[query_name](spark, data_dir), *columns
    )


def test_upload_bucket_objects_and_byte_ranges(answer):
    columns = "object_id", "store_path", "existing_parentoid", "size"
    assert answer("upload_bucket_objects", *columns) == [
        (1, "/ann/docs/a.csv", None, 1025),
        (1, "/ann/in/docs/a.csv", "docs", 1025),
        *[(3, None, None, None)] * 2,
    ]
    assert answer(
        "upload_bucket_by_ranges", "piece", "outcome", "range_start", "size"
    ) == [
        (0, "no_content", None, None),
        (1, "uploaded", 0, 1024),
        (2, "uploaded", 1024, 1),
        (3, "uploaded", -1, 0),
    ]


def test_lookup_and_audit_file_properties(answer):
    assert answer(
        "lookup_file_properties", "file_id", "lookup_path", "status_code", "oid"
    ) == [
        (0, "/ann/in/memo", 200, "memo"),
        (1, "/ann/in/docs/plan", 200, "plan"),
        (2, "/ann/in/docs", 200, "docs"),
        (3, "/ann/in/docs/temp", 404, None),
        (4, None, None, None),
    ]
    audit_rows = answer("audit_stored_properties", "file_id", "differences", "props")
    assert [row[:2] for row in audit_rows] == [(0, ""), (1, "size,hash"), (2, "kind")]
    assert (
        json.loads(audit_rows[0][2]) | {"arrived_at": at(5 * MINUTES_PER_DAY)}
        == EVENTS[6]
    )


def test_compare_instances(answer):
    assert answer("compare_instances", "path", "state") == [
        ("/docs/plan", "local_only"),
        ("/late", "different"),
        ("/memo", "same"),
        ("/only", "remote_only"),
    ]


def test_folder_usage_rollup(answer):
    columns = "oid", "direct_files", "total_files", "total_folders", "total_bytes"
    expected = [("docs", 1, 1, 0, 20), ("home", 0, 3, 2, 324), ("in", 2, 3, 1, 324)]
    assert answer("folder_usage_rollup", *columns) == expected


def test_version_history(answer):
    columns = "oid", "version", "to_ns", "renamed", "moved", "content_changed"
    assert [
        row[1:]
        for row in answer("object_version_history", *columns)
        if row[0] == "plan"
    ] == [
        (1, nanos(16 * MINUTES_PER_DAY), False, False, False),
        (2, None, True, True, True),
    ]


def test_point_in_time_and_incremental_listings(answer):
    assert answer("list_tree_at_time", "relative_path", "name") == [
        *(("/ann/in/", name) for name in ("draft", "late", "memo")),
        ("/ann/in/docs/", "temp"),
    ]
    expected_listed = [(1, "draft"), (1, "memo"), (2, "temp"), (3, "plan")]
    assert answer("list_tree_incrementally", "run", "filename") == expected_listed
    expected_missed = [("late", 2, nanos(5 * MINUTES_PER_DAY), "late")]
    assert (
        answer("listing_missed_files", "oid", "run", "mark_ns", "reason")
        == expected_missed
    )


def test_cleanup_of_loaded_parts_and_empty_folders(answer):
    expected_decisions = [
        "remove",
        "remove",
        "remove",
        "waiting",
        "not_a_piece",
        "outside",
    ]
    assert answer("remove_loaded_pieces", "entry_id", "decision") == list(
        enumerate(expected_decisions)
    )
    expected_pruned = [("/srv/flow/temp/a",), ("/srv/flow/temp/a/done",)]
    assert answer("prune_empty_folders", "folder") == expected_pruned


def test_total_bytes_raises_on_int64_overflow(spark):
    with pytest.raises(Exception, match="does not fit 64 bits"):
        spark.range(10).agg(total_bytes(lit(10**18))).collect()
