"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    floor,
    lit,
    sequence,
    transform,
)

from stowline.llm import near_dedup, queries
from stowline.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm.corpus import documents, random_words, reference_connected_components
from tests.support import collect_tuples


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if 4 * min(len(set_a), len(set_b)) >= 3 * max(len(set_a), len(set_b)) > 0
        and 7 * len(set_a & set_b) >= 3 * (len(set_a) + len(set_b))
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), root, n == root) for n, root in roots.items()
    )


def mutate_words(rng, words, edit_count):
    words = list(words)
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"edit{rng.randrange(3)}"
    return words


def make_adversarial_corpus():
    """Build a large near-threshold cluster, a chain of edits, and boilerplate-heavy texts."""
    rng = random.Random(0)
    original = random_words(rng, 120)
    footer = random_words(rng, 25)
    texts = [mutate_words(rng, original, rng.randrange(7)) for _ in range(200)]
    texts.append(random_words(rng, 300))
    for _ in range(25):
        texts.append(mutate_words(rng, texts[-1], 7))
    texts += [random_words(rng, rng.randrange(1, 30)) + footer for _ in range(150)]
    texts += [random_words(rng, rng.randrange(1, 7), ["a", "b"]) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("block_bytes", [30_000, 120_000, SimilarityConfig.block_bytes])
def test_clusters_match_brute_force_across_block_sizes(spark, block_bytes):
    texts = make_adversarial_corpus()
    actual = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_bytes=block_bytes)
    )
    assert sorted(collect_tuples(actual)) == brute_force_dedup(dict(enumerate(texts)))


def test_shared_template_does_not_trigger_pairwise_comparison(spark):
    unique_words = transform(
        sequence(lit(1), lit(40)), lambda n: concat_ws("-", "id", n)
    )
    text = concat_ws(" ", lit(random_words(random.Random(0), 110)), unique_words)
    pages = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    assert find_near_duplicates(pages).filter("kept").count() == 30_000


def test_templated_near_duplicates_shuffle_no_text_after_first_pass(spark, monkeypatch):
    def spy_link_tiles(tiled, similarity):
        text_counts.append(tiled.count())
        return link_tiles(tiled, similarity)

    text_counts = []
    link_tiles = near_dedup._link_tiles
    monkeypatch.setattr(near_dedup, "_link_tiles", spy_link_tiles)
    pair_id = floor(col("id") / 2)
    pair_words = transform(
        sequence(lit(1), lit(40)), lambda n: concat_ws("-", pair_id, n)
    )
    text = concat_ws(" ", lit(random_words(random.Random(0), 110)), pair_words, "id")
    pages = spark.range(6000).select(col("id").alias("doc_id"), text.alias("text"))
    assert (
        find_near_duplicates(pages).filter("component_id = doc_id - doc_id % 2").count()
        == 6000
    )
    assert text_counts[0] <= 2 * 6000 and not any(text_counts[1:])


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    texts = [
        None,
        "",
        " \n",
        "One  two",
        "one\ttwo\v",
        "É",
        "é",
        "a " * 5,
        "a " * 900,
        "a " * 4,
    ]
    texts += [
        make_text("x", 150_000),
        make_text("x", 200_000),
        make_text("y", 299),
        make_text("y", 400),
    ]
    duplicate_row = {"doc_id": 4, "text": texts[4]}
    null_id_row = {"doc_id": None, "text": "é"}
    docs = documents(spark, [*texts, duplicate_row, null_id_row])
    expected = brute_force_dedup(dict(enumerate(texts)))
    assert [n for n, _, _, kept in expected if not kept] == [4, 8, 11]
    assert sorted(collect_tuples(find_near_duplicates(docs))) == sorted(
        [*expected, expected[4]]
    )


def test_empty_input_yields_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_dedup(dict(zip(table["doc_id"], table["text"])))
    assert (
        sorted(collect_tuples(queries.near_duplicate_groups(spark, sample_dir)))
        == expected
    )


def test_cluster_emits_common_shingles_once_per_block(spark):
    common_shingles = sequence(lit(-200).cast("bigint"), lit(-1))
    members = spark.range(600).select(
        "id", lit(201), array_append(common_shingles, col("id")), lit(0), col("id") % 3
    )
    singleton = spark.range(600, 601).select(
        "id", lit(4), lit([-1, -2, 7, 9000]), "id", "id"
    )
    sketches = members.union(singleton).toDF(
        "doc_id", "n_shingles", "sketch", "component", "block"
    )
    assert near_dedup._pool_shingles(sketches).count() == 3 * 200 + 600 + 4
    counts = dict(
        collect_tuples(near_dedup._count_unshared_shingles(sketches), "doc_id", "count")
    )
    assert counts == dict.fromkeys(range(600), 199) | {7: 198, 600: 1}
