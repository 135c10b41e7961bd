"""Tests for interval labeling and pointer jumping on deep, wide and cyclic hierarchies."""

from __future__ import annotations

import operator

import pytest

from stowline.operators.intervals import label_folders
from stowline.operators.tree import fold_ancestors
from stowline.plans.tree_snapshot import TreeSnapshot
from tests.builders import ROOT, file_event, folder_event, make_event_log
from tests.support import make_df, rows_scanned, collect_tuples


@pytest.mark.parametrize("height", [4, 5, 25])
def test_fold_ancestors_handles_any_depth_and_excludes_cycles(spark, height):
    chain_edges = [(f"n{n}", f"n{n - 1}", n) for n in range(1, height + 1)]
    cyclic_edges = [
        ("a", "b", 1),
        ("b", "a", 1),
        ("below", "a", 1),
        ("self", "self", 1),
    ]
    edges_df = make_df(
        spark, "oid string, up string, total int", chain_edges + cyclic_edges
    )
    expected = [(f"n{n}", "n0", n * (n + 1) // 2, n) for n in range(1, height + 1)]
    assert collect_tuples(fold_ancestors(edges_df, total=operator.add)) == sorted(
        expected, key=repr
    )


def test_label_folders_handles_deep_chain(spark):
    columns = "string(id) as oid", "string(id - 1) as parentoid", "'n' as name"
    chain_df = spark.range(1, 20_001).selectExpr(*columns)
    labeled_df = label_folders(chain_df, "0")
    assert (
        labeled_df.filter("first = int(oid) and depth = first and last = 20000").count()
        == 20_000
    )


def test_subtree_is_read_with_single_range_scan(spark, output):
    events = [folder_event(ROOT, "top3", "loop"), file_event("loose", ROOT, "f")]
    events += [folder_event(f"top{n}", ROOT, f"{n:02}") for n in range(40)]
    events += [folder_event(f"sub{n}", f"top{n}", "sub") for n in range(40)]
    events += [file_event(f"f{n}", f"sub{n % 40}", "f", size=2) for n in range(80_000)]
    snapshot = TreeSnapshot(spark, output)
    snapshot.take(
        make_event_log(spark, [*events, file_event("own", "top3", "f", size=-1)]), ROOT
    )

    folder_df = snapshot.folders().filter("oid = 'top3'")
    assert collect_tuples(folder_df, "first", "last", "total_files", "total_bytes") == [
        (7, 8, 2001, 4000)
    ]
    subtree_files_df = snapshot.files_below("top3")
    assert collect_tuples(subtree_files_df.groupBy("parentoid").count()) == [
        ("sub3", 2000),
        ("top3", 1),
    ]
    assert (
        rows_scanned(subtree_files_df) <= 20_000
        and snapshot.files_below("unknown").count() == 0
    )
