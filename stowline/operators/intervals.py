"""Interval labels that represent each folder's subtree as a contiguous range.

Folders are numbered in depth-first preorder, with siblings sorted by name and id. A folder's label
is its own number, ``first``, and the ``last`` number in its subtree. No traversal is run: each
number is derived from the subtree sizes of preceding siblings, summed over the ancestor chain.
Sizes and sums take a logarithmic number of passes, and no row holds more than one ancestor.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from stowline.functions.sizes import size_or_zero
from stowline.operators.skew import (
    RunningTotal,
    lookup_join,
    slice_long,
    with_running_totals,
)
from stowline.operators.tree import aggregate_subtrees, fold_ancestors, get_descendants
from stowline.workspace import materialize


def label_folders(folders: DataFrame, start: str | None) -> DataFrame:
    """Return folders (``oid``, ``parentoid``, ``name``) under ``start`` with ``depth`` and labels.

    Numbering begins at 1. The start folder is implicitly 0 and is never revisited.
    """
    descendants, height = get_descendants(folders, start)
    unit_counts = descendants.withColumn("folders", lit(1).cast("bigint"))
    with_sizes = materialize(
        descendants.join(aggregate_subtrees(unit_counts, height, folders=F.sum), "oid"),
        "sizes",
    )

    subtree_size = col("folders")
    sort_keys = ["name", "oid"]
    siblings = slice_long(with_sizes, "parentoid", sort_keys)
    cumulative_sizes = with_running_totals(
        siblings, "parentoid", sort_keys, through=RunningTotal(subtree_size)
    )
    edges = cumulative_sizes.selectExpr(
        "oid", "parentoid as up", "through - folders + 1 as first"
    )
    numbered = with_sizes.join(
        fold_ancestors(edges, first=operator.add).select("oid", "first"), "oid"
    )
    return numbered.withColumn("last", col("first") + subtree_size - 1).drop("folders")


def with_subtree_totals(labelled_folders: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``total_files`` and ``total_bytes`` for each folder's subtree, using two prefix sums."""
    direct_totals = files.groupBy(col("parentoid").alias("oid")).agg(
        count("*").alias("files"), F.sum(size_or_zero("size")).alias("bytes")
    )
    folder_usage = (
        lookup_join(labelled_folders, direct_totals, "oid")
        .fillna(0, ["files", "bytes"])
        .withColumn("walk", lit(0))
    )
    running_totals = {
        f"{name}_so_far": RunningTotal(col(name)) for name in ("files", "bytes")
    }
    sliced = slice_long(materialize(folder_usage, "usage"), "walk", ["first"])
    prefix_sums = materialize(
        with_running_totals(sliced, "walk", ["first"], **running_totals), "sums"
    )
    interval_ends = prefix_sums.select(
        col("first").alias("last"), struct(*running_totals).alias("end")
    )
    totals = (
        (col(f"end.{name}_so_far") - col(f"{name}_so_far") + col(name)).alias(
            f"total_{name}"
        )
        for name in ("files", "bytes")
    )
    return prefix_sums.join(interval_ends, "last").select(
        *labelled_folders.columns, *totals
    )
