"""Find near-duplicate embeddings by collision counting over sorted random projections.

On a Gaussian projection, the difference between unit vectors at distance ``d`` is normally
distributed with standard deviation ``d``. Each projection is therefore sorted, a window is centred
on each vector, and a pair collides when one lies in the other's window. Cosine similarity is
computed only for pairs that reach a collision threshold, calibrated to the target recall. See
Huang et al., "Query-aware locality-sensitive hashing".

A window covers a fixed fraction of all vectors, so counting over the whole table would be
quadratic. Vectors are therefore partitioned into *cells* (LSH buckets) by their signs on a few
additional projections, in as many independent *layouts* (hash tables) as the recall requires. An
oversized cell is split into chunks, and each pair of chunks, a *tile*, is a separate task. Tasks
return link counts and a spanning forest rather than all matching pairs.

Skew is handled up front. Identical vectors are deduplicated. The vectors within half the threshold
angle of a dense cluster's centre, a *ball*, are all linked by the triangle inequality, so their
mutual links are simply counted, and they are compared only with vectors outside their ball. Each
oversized cell is sampled separately, so dense clusters are found even when they make up a tiny
fraction of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, cos, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    xxhash64,
)

from stowline.llm.chance import binomial_lower_bound
from stowline.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from stowline.operators.skew import first_per_key, lookup_join, top_n_per_key
from stowline.workspace import materialize, materialize_with_metrics

# Number of vector elements multiplied per batch when verifying candidate pairs.
_VERIFY_BATCH_SIZE = 2**18

# Dense clusters are detected in a sample of this size per cell, and the largest become balls. Both
# limits affect only performance: vectors in any other cluster are still compared in tiles.
_CLUSTER_SAMPLE_SIZE = 1000
_MAX_BALLS = 2000
_NO_BALL = -1


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    ``recall`` is the probability of finding a pair exactly at ``min_cosine``; it is higher for
    closer pairs. ``window`` is the window half-width, as a multiple of such a pair's distance.
    ``cell_size`` is the mean number of vectors per cell, and cells above ``chunk_size`` are split.
    """

    min_cosine: float = 0.9
    recall: float = 0.995
    projections: int = 32
    window: float = 1.5
    cell_size: int = 512
    chunk_size: int = 1536
    seed: int = 0

    @property
    def _risk(self) -> float:
        """The false negative budget per stage: half for bucketing, half for collision counting."""
        return (1 - self.recall) / 2

    @property
    def least_collisions(self) -> int:
        """The minimum number of collisions for a candidate pair to be verified."""
        return binomial_lower_bound(
            self.projections, erf(self.window / sqrt(2)), self._risk
        )

    def layouts(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of layouts and of sign bits per cell id needed for ``num_vectors``."""
        num_bits = ceil(log2(max(1, num_vectors / self.cell_size)))
        miss_prob = 1 - (1 - acos(self.min_cosine) / pi) ** num_bits
        return ceil(log(self._risk) / log(miss_prob)) if miss_prob else 1, num_bits

    def directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        """Return Gaussian projection vectors as columns, seeded to be identical in every task."""
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled exactly so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and L2-normalised rows of the vectors of each distinct dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = _to_scaled_matrix(vectors.take(indices))
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_dense_clusters(sample: pa.Table, config: SearchConfig) -> pa.Table:
    """Return each dense cluster's centre and size, given rows of ``vector`` and ``weight``."""
    centres, sizes = [], []
    for indices, unit_vectors in _group_by_dimension(sample["vector"].combine_chunks()):
        adjacency = unit_vectors @ unit_vectors.T >= config.min_cosine
        weights = sample["weight"].to_numpy()[indices]
        density = adjacency @ weights
        while density.max() > config.cell_size:
            members = np.flatnonzero(adjacency[density.argmax()])
            centres.append(weights[members] @ unit_vectors[members])
            sizes.append(weights[members].sum())
            density -= adjacency[:, members] @ weights[members]
            density[members] = weights[members] = 0
    schema = pa.schema({"vector": pa.list_(pa.float64()), "weight": pa.float64()})
    return pa.table({"vector": centres, "weight": sizes}, schema)


def _find_cluster_centres(
    vectors_with_cells: DataFrame, config: SearchConfig
) -> list[np.ndarray]:
    """Return the centres of the largest dense clusters in the first layout's oversized cells."""
    cell_key = ["dimensions", "cell"]
    df = vectors_with_cells.selectExpr(
        "vec_id", "vector", "size(vector) as dimensions", "cells[0] as cell"
    )
    oversized_cells = (
        df.groupBy(*cell_key).count().filter(col("count") > config.chunk_size)
    )
    oversized_cells, metrics = materialize_with_metrics(
        oversized_cells, "crowded-cells", cells=F.count("*")
    )
    if not metrics["cells"]:
        return []

    def find_clusters(sample: pa.Table) -> pa.Table:
        return _find_dense_clusters(sample, config)

    weight = greatest(col("count") / _CLUSTER_SAMPLE_SIZE, lit(1.0))
    weighted = df.join(oversized_cells, cell_key).withColumn("weight", weight)
    samples = top_n_per_key(
        weighted, cell_key, [xxhash64("vec_id"), "vec_id"], _CLUSTER_SAMPLE_SIZE
    )
    partial_clusters = samples.groupBy(*cell_key).applyInArrow(
        find_clusters, "vector array<double>, weight double"
    )
    # A cluster can span several cells, so merge the partial clusters found in each.
    merged = find_clusters(
        partial_clusters.orderBy(desc("weight"), "vector").limit(_MAX_BALLS).toArrow()
    )
    return [
        centre
        for _, centres in _group_by_dimension(merged["vector"].combine_chunks())
        for centre in centres
    ]


def _placed(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Assign each vector its ``ball`` and ``cells`` (one per layout), and materialize them."""
    num_layouts, num_bits = config.layouts(vectors.count())

    @arrow_udf("array<bigint>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        cells = np.zeros((len(batch), num_layouts), np.int64)
        for indices, unit_vectors in _group_by_dimension(batch):
            sign_bits = (
                unit_vectors
                @ config.directions(0, unit_vectors.shape[1], num_layouts * num_bits)
                > 0
            )
            cells[indices] = sign_bits.reshape(len(indices), num_layouts, num_bits) @ (
                1 << np.arange(num_bits)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * num_layouts, cells.ravel()
        )

    vectors_with_cells = materialize(
        vectors.withColumn("cells", assign_cells("vector")), "celled-vectors"
    )
    centres = _find_cluster_centres(vectors_with_cells, config)
    if not centres:
        return vectors_with_cells.withColumn("ball", lit(_NO_BALL).cast("bigint"))
    ball_cosine = cos(acos(config.min_cosine) / 2) + 1e-9

    @arrow_udf("bigint")
    def assign_ball(batch: pa.Array) -> pa.Array:
        ball_ids = np.full(len(batch), _NO_BALL)
        for indices, unit_vectors in _group_by_dimension(batch):
            for ball_id, centre in enumerate(centres):
                if len(centre) == unit_vectors.shape[1]:
                    ball_ids[indices[unit_vectors @ centre >= ball_cosine]] = ball_id
        return pa.array(ball_ids)

    return materialize(
        vectors_with_cells.withColumn("ball", assign_ball("vector")), "placed-vectors"
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    """Count the projections (columns) on which each query-point pair lies within ``radius``."""
    counts = np.zeros((len(queries), len(points)), np.min_scalar_type(queries.shape[1]))
    rank_type = np.min_scalar_type(len(points))
    rank = np.empty(len(points), rank_type)
    for query_coords, point_coords in zip(queries.T, points.T):
        order = np.argsort(point_coords)
        rank[order] = np.arange(len(points))
        start = np.searchsorted(
            point_coords[order], query_coords - radius, "left"
        ).astype(rank_type)
        end = np.searchsorted(
            point_coords[order], query_coords + radius, "right"
        ).astype(rank_type)
        # Unsigned subtraction wraps for ranks before the window, so this checks both bounds.
        counts += (rank - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _link_tile(tile: pa.Table, config: SearchConfig) -> pa.Table:
    """Return each linked vector's ``links`` count and smallest reachable id within one tile."""
    tile = tile.sort_by("vec_id")
    ids, copies, chunks = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "chunk")
    )
    low_chunk = tile["low"][0].as_py()
    high_chunk = tile["high"][0].as_py()
    left = np.flatnonzero(chunks == low_chunk)
    right = np.flatnonzero(chunks == high_chunk)
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)

    projected = (
        vectors
        @ config.directions(1, vectors.shape[1], config.projections)
        / norms[:, None]
    )
    radius = config.window * sqrt(2 - 2 * config.min_cosine) + 1e-9
    is_candidate = (
        count_collisions(projected[left], projected[right], radius)
        >= config.least_collisions
    )
    src, dst = np.nonzero(
        np.triu(is_candidate, 1) if low_chunk == high_chunk else is_candidate
    )
    src, dst = left[src], right[dst]

    # To avoid double counting, keep a pair only in the first layout in which it shares a cell.
    earlier_cells = (
        tile["earlier"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    for cells in earlier_cells.T:
        in_different_cells = cells[src] != cells[dst]
        src, dst = src[in_different_cells], dst[in_different_cells]

    def iter_cosine_batches() -> Iterator[np.ndarray]:
        batch_size = max(1, _VERIFY_BATCH_SIZE // vectors.shape[1])
        for start in range(0, len(src), batch_size):
            a = src[start : start + batch_size]
            b = dst[start : start + batch_size]
            yield np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])

    is_match = (
        np.concatenate([np.empty(0), *iter_cosine_batches()]) >= config.min_cosine
    )
    src, dst = src[is_match], dst[is_match]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    root_ids = ids[local_connected_components(len(ids), src, dst)]
    has_links = link_counts > 0
    return pa.table(
        {
            "vec_id": ids[has_links],
            "reached": root_ids[has_links],
            "links": link_counts[has_links],
        }
    )


def _assign_tiles(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Replicate each vector once per layout and per chunk that it must be compared with.

    Within a cell, each ball is chunked separately, as are the vectors outside all balls.
    """
    cell_key = ["dimensions", "layout", "cell"]
    exploded = vectors.select(
        "*",
        size("vector").alias("dimensions"),
        posexplode("cells").alias("layout", "cell"),
    )
    num_chunks = F.ceil(F.count("*") / config.chunk_size).alias("chunks")
    groups = exploded.groupBy(*cell_key, "ball").agg(num_chunks)
    group_pairs = groups.join(
        groups.toDF(*cell_key, "other_ball", "other_chunks"), cell_key
    ).filter((col("ball") != col("other_ball")) | (col("ball") == _NO_BALL))
    chunk_id = shiftleft("ball", 32) + pmod(xxhash64("vec_id"), col("chunks"))
    other_offset = shiftleft("other_ball", 32)
    other_chunk_ids = sequence(other_offset, other_offset + col("other_chunks") - 1)
    return (
        exploded.join(materialize(group_pairs, "cell-meetings"), [*cell_key, "ball"])
        .withColumn("chunk", chunk_id)
        .withColumn("other", explode(other_chunk_ids))
        .select(
            *cell_key,
            least("chunk", "other").alias("low"),
            greatest("chunk", "other").alias("high"),
            F.slice("cells", 1, col("layout")).alias("earlier"),
            *("chunk", "vec_id", "copies", "vector"),
        )
    )


def _links_within_balls(vectors: DataFrame) -> DataFrame:
    members = vectors.filter(col("ball") != _NO_BALL)
    aggregates = F.min("vec_id").alias("reached"), F.sum("copies").alias("all")
    ball_stats = members.groupBy("ball").agg(*aggregates)
    link_count = (col("all") - col("copies")).alias("links")
    return lookup_join(members, ball_stats, "ball").select(
        "vec_id", "reached", link_count
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` by cosine similarity, in double precision.

    Pairs at or above ``min_cosine`` are linked. Vectors that are null, empty or zero, or contain
    a null, infinite or NaN element, are never linked, and neither are vectors of different
    dimensions. Identical valid vectors are always linked.

    Returns one row per id with ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept``. Rows that share an
    id are counted once.
    """
    df = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    df = first_per_key(df.dropna(subset="vec_id"), ["vec_id"], [desc("vector")])
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = coalesce(
        is_finite & exists("vector", lambda value: value != 0), lit(False)
    )
    min_id = F.min("vec_id").alias("vec_id")
    copies = F.count("*").alias("copies")
    distinct_vectors = materialize(
        df.filter(is_valid).groupBy("vector").agg(min_id, copies), "vectors"
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, config)

    assigned_vectors = _placed(distinct_vectors, config)
    tiles = _assign_tiles(assigned_vectors, config).groupBy(
        "dimensions", "layout", "cell", "low", "high"
    )
    edges = tiles.applyInArrow(link_tile, "vec_id bigint, reached bigint, links bigint")
    edges = materialize(
        edges.union(_links_within_balls(assigned_vectors)), "vector-links"
    )
    components = connected_components(edges.select("vec_id", "reached"))
    link_counts = edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labelled_vectors = with_component(
        distinct_vectors.join(link_counts, "vec_id", "left"), components, "vec_id"
    )

    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    component_id = coalesce("component", "vec_id")
    return df.join(labelled_vectors.drop("vec_id"), "vector", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
