"""Test reports on small datasets against hand-computed results. All names are fictional."""

from __future__ import annotations

import json

import pytest

from stowline.queries.registry import all_queries
from tests.builders import ROOT, at, file_event, folder_event
from tests.support import collect_tuples, write_tables


def make_ownership_fields(owner, label):
    condition = {"f": "contains", "a": [{"v": "email"}, {"v": owner}]}
    policy = {
        "label": "own",
        "requirements": {"f": "if", "a": [condition, {"f": "yield-all"}]},
    }
    return {
        "objectpolicy": json.dumps(policy),
        "security": label and (label, "#fff", "#000"),
    }


def make_listing_row(path, owner, mode):
    permissions = {"file_owner": owner, "file_group": "staff", "file_permissions": mode}
    return {
        "origin": "disk",
        "listed_at": at(0),
        "user_dn": "cn=ann",
        "path": path,
    } | permissions


def make_attempt_row(
    file_id, target, minute, status_code, bytes_sent=None, duration_ms=None
):
    timestamps = {"attempted_at": at(minute), "logged_at": at(minute)}
    metrics = {
        "status_code": status_code,
        "bytes_sent": bytes_sent,
        "duration_ms": duration_ms,
    }
    return {"file_id": file_id, "target": target} | timestamps | metrics


def add_row_numbers(id_column, rows):
    return [{id_column: row_number} | row for row_number, row in enumerate(rows)]


EVENTS = [
    folder_event("old", ROOT, "docs", 1, **make_ownership_fields("ann", "OPEN")),
    folder_event("twin", ROOT, "docs", 2),
    folder_event("other", ROOT, "Docs", 3),
    file_event("like", "old", "a", **make_ownership_fields("ann", "OPEN")),
    file_event("bobs", "old", "b", **make_ownership_fields("bob", "OPEN")),
    file_event("bare", "old", "c", **make_ownership_fields("bob", None)),
    file_event("hidden", "twin", "d"),
    file_event("gone", "twin", "e", action="D"),
]
FILES = [
    make_listing_row("a", "ann", "rw-r-----"),
    make_listing_row("./a/", "bob", "rw----r--"),
    make_listing_row("a/b", "ann", "r--------"),
    make_listing_row("a/b", "ann", "no mode"),
]
ATTEMPTS = [
    make_attempt_row(0, "local", 1, 200, 1000, 300),
    make_attempt_row(0, "remote", 2, 503),
    make_attempt_row(0, "remote", 4, 201, 1000, 900),
    make_attempt_row(1, "local", 1, 200, 3000, 700),
    make_attempt_row(2, "remote", 1, 500, 9000, 1),
]
HEADERS = [
    ("Via", " one "),
    ("X-Id", " 7 "),
    ("VIA", ""),
    ("via", "two"),
    ("Lost", None),
]

EXPECTED = {
    "merge_reply_headers": [(0, "via", 3, "one, two"), (0, "x-id", 1, " 7 ")],
    "folder_permission_sets": [
        (
            "cn=ann",
            "/a/",
            2,
            "bob|group/_everyone|staff|user/ann",
            "bob|user/ann",
            1,
            False,
        ),
        ("cn=ann", "/a/b/", 1, "user/ann", "", 0, True),
    ],
    "policy_drift_from_folder": [
        ("old", "ann", "OPEN", 3, 2, 1, 2),
        ("twin", None, None, 1, 0, 0, 0),
    ],
    "duplicate_sibling_folders": [("twin", ROOT, "docs", "old", 2, 1)],
    "reconcile_target_deliveries": [
        (0, "both", 1, 2, 180_000_000),
        (1, "local_only", 1, 0, None),
        (2, "failed", 0, 1, None),
        (3, "never_sent", 0, 0, None),
    ],
    "learn_transfer_time": [
        pytest.approx(("local", 2, 100, 0.2, 1, 17_999_500)),
        ("remote", 1, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        store_events=add_row_numbers("event_id", EVENTS),
        source_files=add_row_numbers("file_id", FILES),
        send_attempts=add_row_numbers("attempt_id", ATTEMPTS) * 2,
        principal_map=[("ann", "user/ann")],
        policy_replies=[{"reply_id": 0, "headers": HEADERS}],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert collect_tuples(all_queries()[name](spark, folder)) == EXPECTED[name]
