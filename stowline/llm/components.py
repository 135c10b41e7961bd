"""Connected components, each labelled with its smallest node id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from stowline.operators.skew import lookup_join
from stowline.workspace import materialize


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Direct edges from the larger id to the smaller, then deduplicate and materialize them."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    edges = df.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    return materialize(edges, "links")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node except the smallest in each component.

    ``input_edges`` has two id columns. Each iteration redirects the edge from a node to its
    smallest neighbour to that neighbour's smallest (pointer jumping), and moves the node's other
    edges to its smallest neighbour. Chain lengths halve, the edge count never grows, and a node's
    neighbours are never collected into a single row.
    """
    node, parent, min_parent, grandparent = map(
        col, ("node", "parent", "least", "above")
    )
    edges = _orient_edges(input_edges.toDF("node", "parent"), node, parent, lit(True))
    while not edges.filter("moved").isEmpty():
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        joined = lookup_join(
            lookup_join(edges, min_parents, "node"),
            min_parents.toDF("parent", "above"),
            "parent",
        )
        edges = _orient_edges(
            joined,
            when(parent == min_parent, node).otherwise(min_parent),
            coalesce(grandparent, parent),
            (parent != min_parent) | grandparent.isNotNull(),
        )
    return edges.select("node", parent.alias("component"))


def with_component(df: DataFrame, components: DataFrame, id_column: str) -> DataFrame:
    """Add ``component`` from the output of ``connected_components``, defaulting to the row's id."""
    joined = df.join(components.toDF(id_column, "component"), id_column, "left")
    return joined.withColumn("component", coalesce("component", id_column))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute connected components within a task, for node indices below ``num_nodes``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
