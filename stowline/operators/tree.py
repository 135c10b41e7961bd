"""Folder tree traversal: ancestors, descendants and paths.

Parent links come from an unvalidated log, so they may dangle or form cycles, and depth is
unbounded. Only folders are traversed; files are attached afterwards with a single join. No row
holds all of its ancestors, so a chain of n folders costs about n ids in each of log n passes.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    transform,
    when,
)

from stowline.functions.outcomes import first_matching_label
from stowline.functions.paths import folder_path, empty_segments
from stowline.functions.sizes import size_or_zero
from stowline.operators.skew import first_per_key
from stowline.workspace import materialize, materialize_with_metrics

# Pointer jumps per materialized pass. Each pass covers five times the distance: 5, 25, 125 levels.
_JUMPS_PER_PASS = 4
_MAX_WALK_DEPTH = 12


def fold_ancestors(
    links: DataFrame, **combiners: Callable[[Column, Column], Column]
) -> DataFrame:
    """Follow links (``oid``, ``up``) until ``up`` is the root: the first id with no parent link.

    Each named column is folded along the path by its ``combiner(ancestor, descendant)``, and
    ``depth`` counts the links. Links in or below a cycle have no root and are dropped. This uses
    pointer jumping, so the number of passes is logarithmic in the depth, and each pass rewrites
    only the unresolved links.
    """
    combiners = {**combiners, "depth": operator.add}
    columns = ["oid", "up", "ended", *combiners]
    initial_state = {"depth": lit(1).cast("bigint"), "ended": lit(False)}
    unresolved = materialize(links, "links").withColumns(initial_state).select(*columns)
    is_resolved = col("ended")
    ancestor = col("upper")
    has_ancestor = isnotnull("upper")
    join_condition = (
        when(is_resolved, col("oid")).otherwise(col("up")) == ancestor["oid"]
    ) & ~is_resolved
    jump_columns = [
        col("oid"),
        nvl2(ancestor, ancestor["up"], "up"),
        ~has_ancestor | ancestor["ended"],
    ]
    for name, combiner in combiners.items():
        jump_columns.append(nvl2(ancestor, combiner(ancestor[name], col(name)), name))

    resolved: list[DataFrame] = []
    for pass_number in count(1):
        ancestors = reduce(DataFrame.union, resolved, unresolved).select(
            struct("*").alias("upper")
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = (
                unresolved.join(ancestors, join_condition, "left")
                .select(*jump_columns)
                .toDF(*columns)
            )
        # If no row resolved at the maximum depth this pass can resolve, the rest never will.
        resolved_at_max_depth = is_resolved & (
            col("depth") == (_JUMPS_PER_PASS + 1) ** pass_number - 1
        )
        should_continue = bool_or(resolved_at_max_depth) & bool_or(~is_resolved)
        pass_result, metrics = materialize_with_metrics(
            unresolved, "folded", goes_on=should_continue
        )
        resolved.append(pass_result.filter(is_resolved))
        unresolved = pass_result.filter(~is_resolved)
        if not metrics["goes_on"]:
            break
    return reduce(DataFrame.union, resolved).drop("ended")


def aggregate_subtrees(
    folders: DataFrame, height: int, /, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Aggregate the named columns over each folder (``oid``) and all of its descendants.

    ``folders`` and ``height`` are as returned by ``get_descendants``. Each aggregation must be
    applicable to its own partial results, like sum or max. Given each folder's total over its
    first n levels and its ancestor n levels up, one pass computes the same for 5n levels.
    """
    partial_totals = folders.select("oid", col("parentoid").alias("up"), *aggregations)
    # Folders without such an ancestor match nothing; key them by ``oid`` to avoid null-key skew.
    join_condition = (coalesce("up", "oid") == col("above")) & isnotnull("up")
    jump_columns = col("further").alias("up"), array_append(
        "heirs", col("above")
    ).alias("heirs")
    next_ancestor = F.max(when(col("heir") == col("oid"), col("up"))).alias("up")
    agg_columns = [
        agg_func(name).alias(name) for name, agg_func in aggregations.items()
    ]

    levels = 1
    while levels < height:
        jumps = partial_totals.selectExpr("oid as above", "up as further")
        traversed = partial_totals.withColumn("heirs", array("oid"))
        for _ in range(_JUMPS_PER_PASS):
            traversed = traversed.join(jumps, join_condition, "left").select(
                "oid", *jump_columns, *aggregations
            )
        contributions = traversed.withColumn("heir", explode("heirs")).dropna(
            subset="heir"
        )
        aggregated = contributions.groupBy("heir").agg(next_ancestor, *agg_columns)
        partial_totals = materialize(
            aggregated.withColumnRenamed("heir", "oid"), "subtrees"
        )
        levels *= _JUMPS_PER_PASS + 1
    return partial_totals.drop("up")


def get_descendants(folders: DataFrame, start: str | None) -> tuple[DataFrame, int]:
    """Return the folders (``oid``, ``parentoid``, ``name``) below ``start`` and their max depth.

    The start folder is excluded and is never revisited.
    """
    candidates = folders.filter(col("oid") != start).select("oid", "parentoid", "name")
    candidates = materialize(candidates, "folders")
    depths = fold_ancestors(candidates.selectExpr("oid", "parentoid as up")).filter(
        col("up") == start
    )
    descendants = candidates.join(depths.drop("up"), "oid")
    descendants, metrics = materialize_with_metrics(
        descendants, "below", depth=F.max("depth")
    )
    return descendants, metrics["depth"] or 0


def _resolve_ancestor_paths(folders: DataFrame) -> DataFrame:
    """Apply ``fold_ancestors`` to folders, collecting root-relative path segments in ``lower``."""
    links = folders.selectExpr("oid", "parentoid as up", "array(name) as lower")
    return fold_ancestors(links, lower=concat)


def paths_below(folders: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``starts`` (``oid``, ``names``) and their descendants, with paths in ``names``."""
    paths = _resolve_ancestor_paths(folders.join(starts, "oid", "left_anti"))
    descendants = paths.join(starts.withColumnRenamed("oid", "up"), "up")
    return starts.union(descendants.select("oid", concat("names", "lower")))


def create_start_df(spark: SparkSession, start: str) -> DataFrame:
    """Create a single-folder ``starts`` DataFrame for ``paths_below``."""
    return spark.range(0, 1, 1, 1).select(
        lit(start).alias("oid"), empty_segments().alias("names")
    )


def walk_subtree(
    folders: DataFrame,
    start: str,
    path_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute ``paths_below`` for a small subtree without traversing the rest of the store.

    Walks breadth-first from ``start`` into the folders whose ``names`` pass ``path_filter``. This
    takes one step per level, so unusually deep levels fall back to pointer jumping.
    """
    candidates = materialize(folders.filter(col("oid") != start), "folders")
    children = candidates.selectExpr("parentoid as oid", "oid as child", "name")
    level = create_start_df(candidates.sparkSession, start)
    levels = [level]
    for _ in range(_MAX_WALK_DEPTH):
        level = level.join(children, "oid").select(
            "child", array_append("names", col("name"))
        )
        level = level.toDF("oid", "names").filter(
            path_filter(col("names")) if path_filter else lit(True)
        )
        level, metrics = materialize_with_metrics(level, "level", folders=F.count("*"))
        if not metrics["folders"]:
            break
        levels.append(level)
    else:
        deep_paths = paths_below(candidates, levels.pop())
        path_prefixes = transform(
            "names", lambda _, index: F.slice("names", 1, index + 1)
        )
        levels.append(
            deep_paths.filter(forall(path_prefixes, path_filter))
            if path_filter
            else deep_paths
        )
    return reduce(DataFrame.union, levels)


class Subtrees(NamedTuple):
    """The subtrees of several start folders, which may be nested in one another.

    ``paths`` pairs each ``start`` with the ``oid`` and path (``names``) of itself and each
    descendant. ``loops`` holds the cycle path (``names``) of each ``start`` that is its own
    descendant.
    """

    paths: DataFrame
    loops: DataFrame


def _compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path (``way``) from each ``outer`` start to each reachable ``inner``."""
    paths, metrics = materialize_with_metrics(edges, "nesting", ways=F.count("*"))
    if not metrics["ways"]:
        # An explicitly empty table lets Spark optimize away downstream joins.
        return paths.limit(0)
    previous_metrics = None
    while metrics != previous_metrics:
        prefixes = paths.toDF("outer", "via", "upper")
        suffixes = paths.toDF("via", "inner", "lower")
        extended_paths = prefixes.join(suffixes, "via").select(
            "outer", "inner", concat("upper", "lower")
        )
        shortest_paths = first_per_key(
            paths.union(extended_paths), ["outer", "inner"], [array_size("way")]
        )
        previous_metrics = metrics
        paths, metrics = materialize_with_metrics(
            shortest_paths, "nesting", ways=F.count("*")
        )
    return paths


def subtrees(folders: DataFrame, starts: DataFrame) -> Subtrees:
    """Return the subtrees of any number of distinct ``start`` ids.

    A start need not be a known folder, and is never revisited. Each folder is resolved only to its
    nearest start; nesting is then computed among the starts alone. ``folders`` is read twice, so
    it should be materialized.
    """
    start_oids = starts.selectExpr("start as oid")
    ancestor_paths = _resolve_ancestor_paths(
        folders.join(start_oids, "oid", "left_anti")
    )
    nearest_paths = (
        ancestor_paths.selectExpr("up as start", "oid", "lower as names")
        .join(starts, "start", "left_semi")
        .union(starts.select("start", "start", empty_segments()))
    )
    start_folders = folders.join(start_oids, "oid", "left_semi").select(
        "oid", "parentoid", "name"
    )
    edges = start_folders.toDF("inner", "oid", "name").join(nearest_paths, "oid")
    edges = edges.select("start", "inner", array_append("names", col("name")))
    nesting = _compute_shortest_paths(edges.toDF("outer", "inner", "way"))

    is_cycle = col("outer") == col("inner")
    nested_paths = nearest_paths.withColumnRenamed("start", "inner").join(
        nesting.filter(~is_cycle), "inner"
    )
    return Subtrees(
        paths=nearest_paths.union(
            nested_paths.select("outer", "oid", concat("way", "names"))
        ),
        loops=nesting.filter(is_cycle).select("outer", "way").toDF("start", "names"),
    )


def list_files_in_folders(folders: DataFrame, files: DataFrame) -> DataFrame:
    """List the files in the folders from ``paths_below``, with ``relative_path`` and ``depth``."""
    parents = folders.select(
        col("oid").alias("parentoid"),
        folder_path("names").alias("relative_path"),
        array_size("names").cast("bigint").alias("depth"),
    )
    return files.join(parents, "parentoid")


def check_tree_integrity(folders: DataFrame, namespaces: Sequence[str]) -> DataFrame:
    """Classify folders as ``rooted`` in a namespace, ``orphan``, or in or below a ``cycle``."""
    nodes = materialize(folders.select("oid", "parentoid", "name"), "folders")
    is_namespace, is_rooted = (
        col(name).isin(list(namespaces)) for name in ("oid", "up")
    )
    roots = nodes.filter(is_namespace).select("oid", "oid", empty_segments(), lit(0))
    paths = _resolve_ancestor_paths(nodes.filter(~is_namespace)).union(roots)
    status = first_matching_label(
        {"cycle": isnull("depth"), "rooted": is_rooted}, "orphan"
    )
    return nodes.join(paths, "oid", "left").select(
        "oid",
        status.alias("status"),
        col("up").alias("top_oid"),
        "depth",
        when(is_rooted, folder_path("lower")).alias("path"),
    )


def usage(folders: DataFrame, files: DataFrame, start: str | None) -> DataFrame:
    """Compute recursive file, folder and byte totals for every folder under ``start``.

    Files are pre-aggregated per folder; only those totals are rolled up to the ancestors.
    """
    descendants, height = get_descendants(folders, start)
    file_totals = files.groupBy(col("parentoid").alias("oid")).agg(
        F.count("*").alias("files"),
        F.sum(size_or_zero("size")).alias("bytes"),
        F.max("time_ns").alias("newest_ns"),
    )
    direct_usage = descendants.select(
        "oid", "parentoid", lit(1).cast("bigint").alias("folders")
    )
    direct_usage = materialize(
        direct_usage.join(file_totals, "oid", "left").fillna(0, ["files", "bytes"]),
        "usage",
    )
    totals = aggregate_subtrees(
        direct_usage, height, files=F.sum, folders=F.sum, bytes=F.sum, newest_ns=F.max
    )
    return totals.join(
        direct_usage.selectExpr("oid", "files as direct_files"), "oid"
    ).selectExpr(
        "oid",
        "direct_files",
        "files as total_files",
        "folders - 1 as total_folders",
        "bytes as total_bytes",
        "newest_ns",
    )
