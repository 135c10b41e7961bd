"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import array, coalesce, col, cos, lit, randn, sin, when

from stowline.llm import embedding_dedup, queries
from stowline.llm.embedding_dedup import (
    SearchConfig,
    count_collisions,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import reference_connected_components
from tests.support import make_df, collect_tuples

EMBEDDINGS = "vec_id bigint, embedding array<double>, cells string, vector string"


def make_embeddings(spark, rows):
    return make_df(
        spark, EMBEDDINGS, ({"vec_id": n, "embedding": vector} for n, vector in rows)
    )


def brute_force_dedup(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()]


def test_count_collisions_matches_brute_force():
    rng = np.random.default_rng(0)
    query_points = rng.normal(size=(40, 9))
    points = rng.normal(size=(255, 9)).round(1)
    expected = (np.abs(query_points[:, None] - points) <= 0.6).sum(axis=2)
    assert (count_collisions(query_points, points, 0.6) == expected).all()


def test_clusters_chains_and_oversized_cell_match_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.2 * rng.normal(size=(200, 16))
    angles = np.arange(12) * 0.4
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 14))])
    vectors = rng.permutation(
        [*cluster, *cluster[:30], *chain, *rng.normal(size=(300, 16))]
    )
    config = SearchConfig(recall=1 - 1e-7, cell_size=150, chunk_size=80)
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, enumerate(vectors)), config
    )
    assert sorted(collect_tuples(result_df)) == brute_force_dedup(vectors)


def test_counts_dense_cluster_links_without_pairwise_comparison(spark):
    vector = array(lit(1.0), sin("id") / 10, cos(col("id") * 3) / 10)
    cluster_df = spark.range(200_000).select(
        col("id").alias("vec_id"), vector.alias("embedding")
    )
    result_df = (
        find_near_duplicate_vectors(cluster_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert collect_tuples(result_df) == [(199_999, 0, 200_000)]


def test_assigns_small_clusters_to_balls_among_a_million_vectors(spark):
    cluster_id = when(col("id") < 6000, col("id") % 3)

    def make_coordinate(axis):
        near_centroid = sin((cluster_id + 1) * (axis + 1)) + randn(100 * axis) / 100
        return coalesce(near_centroid, randn(100 * axis + 50))

    vector = array(*map(make_coordinate, range(24))).alias("vector")
    df = spark.range(10**6).select(
        col("id").alias("vec_id"), vector, cluster_id.alias("crowd")
    )
    assigned_df = embedding_dedup._placed(df, SearchConfig()).filter("ball >= 0")
    sizes_df = assigned_df.groupBy("ball", "crowd").count()
    assert collect_tuples(sizes_df, "crowd", "count") == [
        (0, 2000),
        (1, 2000),
        (2, 2000),
    ]


def test_meets_recall_just_above_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.normal(size=(1500, 64, 2)))[0]
    cosines = np.where(np.arange(1500) < 1000, 0.9001, 0.8999)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    rows = enumerate([*bases[..., 0], *neighbors])
    link_counts = dict(
        collect_tuples(
            find_near_duplicate_vectors(make_embeddings(spark, rows)),
            "vec_id",
            "n_links",
        )
    )
    assert sum(link_counts[n] for n in range(1000)) >= 985
    assert not any(link_counts[n] for n in range(1000, 1500))


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [*enumerate(invalid + valid), (12, [1.0, 0.0]), (None, [1.0, 0.0])]
    assert sorted(
        collect_tuples(find_near_duplicate_vectors(make_embeddings(spark, rows)))
    ) == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 3, 12, n == 12) for n in range(12, 16)),
        (16, 0, 16, True),
        (17, 0, 17, True),
    ]
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_dedup(np.array(table["embedding"].to_pylist()))
    assert (
        sorted(collect_tuples(queries.embedding_duplicates(spark, sample_dir)))
        == expected
    )


def test_query_finds_injected_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(4)
    originals = rng.normal(size=(400, 64))
    vectors = np.vstack([originals, originals[:100] + 0.2 * rng.normal(size=(100, 64))])
    make_embeddings(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(collect_tuples(queries.embedding_duplicates(spark, str(tmp_path))))
    assert (
        actual == brute_force_dedup(vectors)
        and sum(links for _, links, _, _ in actual) == 200
    )
