"""Tests for subtrees with nested roots and subtree totals, against a pure Python traversal."""

from __future__ import annotations

import random

import pytest

from stowline.operators import tree
from tests.support import make_df, collect_tuples

FOLDER_SCHEMA = "oid string, parentoid string, name string"
FILE_SCHEMA = "parentoid string, size bigint, time_ns bigint"


def make_cyclic_parent_map(rng):
    """Build a parent map with deep branches under a missing root, a 7-node cycle and a self-loop."""
    parents = {f"r{n}": f"r{(n + 1) % 7}" for n in range(7)} | {"self": "self"}
    for root in ("top", "r3", "self"):
        branch = [root]
        for index in range(70):
            parents[f"{root}.{index}"] = rng.choice(branch[-3:])
            branch.append(f"{root}.{index}")
    return parents


def get_ancestors(oid, parents):
    """Map each ancestor ID to the path segments from that ancestor down to the folder."""
    ancestors, segments = {}, []
    while oid in parents and parents[oid] not in ancestors:
        oid, segments = parents[oid], [oid.upper(), *segments]
        ancestors[oid] = segments
    return ancestors


def make_folders_df(spark, parents):
    return make_df(
        spark,
        FOLDER_SCHEMA,
        [(oid, parent_oid, oid.upper()) for oid, parent_oid in parents.items()],
    )


@pytest.mark.parametrize("nested", [0, 30])
def test_subtrees_include_all_descendants_of_each_start_folder(spark, nested):
    rng = random.Random(nested)
    parents = make_cyclic_parent_map(rng)
    start_oids = {"top", "unknown", *rng.sample(sorted(parents), nested)}
    start_oids |= {"r1", "r2", "r5", "self"} if nested else set()
    paths = [
        (start, oid, segments)
        for oid in parents
        for start, segments in get_ancestors(oid, parents).items()
        if start in start_oids
    ]
    expected_paths = [path for path in paths if path[0] != path[1]] + [
        (start, start, []) for start in start_oids
    ]
    expected_cycles = [
        (start, segments) for start, oid, segments in paths if start == oid
    ]

    actual = tree.subtrees(
        make_folders_df(spark, parents), make_df(spark, "start string", zip(start_oids))
    )
    assert collect_tuples(actual.paths) == sorted(expected_paths, key=repr)
    assert collect_tuples(actual.loops) == sorted(expected_cycles, key=repr)


@pytest.mark.parametrize("start", ["top", "r5", "unknown"])
def test_usage_aggregates_every_subtree(spark, start):
    rng = random.Random(1)
    parents = make_cyclic_parent_map(rng)
    files = [
        (rng.choice(sorted(parents)), rng.choice([None, -1, 5, 70]), n)
        for n in range(300)
    ]
    parents_without_start = {
        oid: parent_oid for oid, parent_oid in parents.items() if oid != start
    }
    ancestors = {
        oid: get_ancestors(oid, parents_without_start) for oid in parents_without_start
    }

    def compute_totals(oid):
        descendants = [
            other for other in parents_without_start if oid in ancestors[other]
        ]
        subtree_files = [file for file in files if file[0] in (oid, *descendants)]
        total_bytes = sum(max(size or 0, 0) for _, size, _ in subtree_files)
        latest_ns = max((time for *_, time in subtree_files), default=None)
        return (
            oid,
            sum(file[0] == oid for file in subtree_files),
            len(subtree_files),
            len(descendants),
            total_bytes,
            latest_ns,
        )

    expected = [
        compute_totals(oid) for oid in parents_without_start if start in ancestors[oid]
    ]
    actual = tree.usage(
        make_folders_df(spark, parents), make_df(spark, FILE_SCHEMA, files), start
    )
    assert collect_tuples(actual) == sorted(expected, key=repr)


def test_usage_of_deep_chain_avoids_transitive_closure(spark):
    # The transitive closure of this chain has five billion (folder, ancestor) pairs.
    ids = spark.range(1, 100_001)
    folder_chain = ids.selectExpr(
        "string(id) as oid", "string(id - 1) as parentoid", "'n' as name"
    )
    files = ids.selectExpr("string(id) as parentoid", "2L as size", "id as time_ns")
    has_expected_totals = (
        "total_folders = 100000 - int(oid) and total_bytes = 2 * (total_folders + 1)"
    )
    assert (
        tree.usage(folder_chain, files, "0")
        .filter(has_expected_totals)
        .filter("newest_ns = 100000")
        .count()
        == 100_000
    )
