"""Tests for directory listings and the folder hierarchy, using hand-built trees."""

from __future__ import annotations

from dataclasses import replace

import pytest

from stowline.errors import SettingsError
from stowline.operators import tree
from stowline.operators.listing import (
    Directory,
    FileFilter,
    list_directory,
    get_next_page,
)
from stowline.plans.catalog import Catalog
from stowline.sinks.outputs import JobOutput
from tests.builders import ROOT, file_event, folder_event, make_event_log
from tests.support import make_df, collect_tuples

FOLDERS = "oid string, parentoid string, name string"


def make_full_tree(parent_oid, depth):
    """Yield events for a full binary folder tree of the given depth, with three files per folder."""
    for i, size in enumerate([2, 15, 48]):
        yield file_event(
            f"{parent_oid}.{i}", parent_oid, f"file{i}", i * 10**9, size=size
        )
    for name in ("keep", "skip") if depth else ():
        yield folder_event(f"{parent_oid}/{name}", parent_oid, name)
        yield from make_full_tree(f"{parent_oid}/{name}", depth - 1)


@pytest.mark.parametrize(
    ("directory", "file_filter", "count"),
    [
        (Directory(ROOT), FileFilter(), 45),
        (Directory(ROOT, recursive=False), FileFilter(), 3),
        (Directory(ROOT, "keep/skip"), FileFilter(), 9),
        (
            Directory(ROOT, "/keep/", recursive=False),
            FileFilter(min_size=15, max_size=48),
            1,
        ),
        (Directory(ROOT, "keep/absent"), FileFilter(), 0),
        (Directory(ROOT, path_pattern="keep/$"), FileFilter(), 12),
        (
            Directory(ROOT),
            FileFilter(name_pattern="e[01]", min_epoch_s=1, max_epoch_s=2),
            15,
        ),
    ],
)
def test_list_directory_applies_directory_and_file_filters(
    spark, directory, file_filter, count
):
    assert (
        list_directory(
            make_event_log(spark, make_full_tree(ROOT, 3)), directory, file_filter
        ).count()
        == count
    )


def test_pagination_cursor_must_be_valid_timestamp(spark):
    with pytest.raises(SettingsError):
        get_next_page(make_event_log(spark, []), "0x17", 20)


def test_integrity_check_handles_deep_trees_and_long_cycles(spark):
    chain = [(f"c{n}", f"c{n - 1}" if n > 1 else ROOT, "d") for n in range(1, 701)]
    cycle = [(f"r{n}", f"r{(n + 1) % 130}", "r") for n in range(130)]
    cycle_affected = [*cycle, ("under", "r7", "u"), ("self", "self", "s")]
    folders = [*chain, *cycle_affected, ("lost", "gone", "l"), ("sub", "lost", "s")]
    report_df = tree.check_tree_integrity(make_df(spark, FOLDERS, folders), [ROOT])
    results_by_oid = {row.oid: row[1:] for row in report_df.collect()}

    assert len(results_by_oid) == len(folders)
    assert all(
        results_by_oid[f"c{n}"] == ("rooted", ROOT, n, "/" + "d/" * n)
        for n in range(1, 701)
    )
    assert all(
        results_by_oid[oid] == ("cycle", None, None, None)
        for oid, _, _ in cycle_affected
    )
    assert results_by_oid["sub"] == ("orphan", "gone", 2, None)


def test_catalog_merge_ignores_stale_and_replayed_events(spark, output):
    catalog = Catalog(JobOutput(spark, output))
    catalog.merge(
        make_event_log(
            spark, [file_event("a", ROOT, "new", 5), file_event("b", ROOT, "b", 5)]
        )
    )
    updates_df = make_event_log(
        spark,
        [file_event("a", ROOT, "old", 4), file_event("b", ROOT, "b", 6, action="D")],
    )
    catalog.merge(updates_df)
    merged_rows = collect_tuples(catalog.objects())
    catalog.merge(updates_df)

    assert collect_tuples(catalog.objects()) == merged_rows
    assert collect_tuples(catalog.objects(), "name", "live") == [
        ("b", False),
        ("new", True),
    ]
