"""Tests for histogram-based pack planning and document packing."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations_with_replacement
from math import ceil

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import queries
from stowline.llm.pack_plan import (
    best_fit_decreasing,
    nonnegative_least_squares,
    generate_patterns,
    plan_packs,
)
from stowline.llm.packing import pack_documents
from tests.llm.corpus import documents


def check_placement(rows, encoded_docs, capacity):
    """Assert that chunks match the documents and are contiguous. Return the sequence lengths."""
    expected = [
        (doc_id, start // capacity, start, len(chunk), zlib.crc32(chunk))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), capacity)
        for chunk in [np.array(ids[start : start + capacity], "<u4")]
    ]
    assert sorted(tuple(row)[:5] for row in rows) == sorted(expected)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_patterns_enumerate_all_bounded_integer_partitions():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(12, 0, -1), n)
    )
    assert sorted(generate_patterns(12, 3, 12)) == sorted(
        c for c in candidates if sum(c) == 12
    )


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.normal(1, size=20)
    solution = nonnegative_least_squares(matrix, target)
    negative_gradient = matrix.T @ (target - matrix @ solution)
    assert solution.min() >= 0 and negative_gradient.max() < 1e-8
    assert np.allclose(negative_gradient[solution > 0], 0)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 7, 1000, 10**10]), min_size=1, max_size=60))
def test_plan_preserves_histogram_counts(counts):
    packed_counts = [0] * len(counts)
    for pack in plan_packs(np.array([0, *counts]), classes=16):
        assert (
            0 <= pack.space == len(counts) - sum(length * n for length, n in pack.parts)
        )
        for length, multiplicity in pack.parts:
            packed_counts[length - 1] += multiplicity * pack.count
    assert packed_counts == counts


def test_patterns_find_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([44, 32, 24] * 600, minlength=101)
    assert sum(pack.count for pack in plan_packs(histogram)) == 600
    assert sum(pack.count for pack in best_fit_decreasing([], histogram)) == 650


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir, ids_of):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encoded_docs = [
        (n, [*ids_of(text), 0]) for n, text in zip(table["doc_id"], table["text"])
    ]
    sequence_lengths = check_placement(
        queries.packed_pieces(spark, sample_dir).collect(), encoded_docs, 2048
    )
    assert len(sequence_lengths) <= 1.01 * ceil(sequence_lengths.total() / 2048)


def test_placement_and_sequence_assembly_handle_edge_case_rows(
    spark, vocabulary, ids_of
):
    texts = [None, "", "a " * 15, "a " * 16, "very long " * 20_000, *["tied"] * 30]
    rows = [*enumerate(texts), (3, texts[3])]
    docs = documents(
        spark, [{"doc_id": n, "text": text} for n, text in [*rows, (None, "no id")]]
    )
    packing = pack_documents(docs, vocabulary, capacity=16)
    placement = packing.placement.collect()
    sequence_lengths = check_placement(
        placement, [(n, [*ids_of(text), 1]) for n, text in rows], 16
    )

    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}
    assert {
        sequence_id: len(ids) // 2 for sequence_id, ids in sequences.items()
    } == sequence_lengths
    for row in placement:
        ids = np.frombuffer(
            sequences[row.sequence_id], "<u2", row.length, 2 * row.offset
        )
        assert zlib.crc32(ids.astype("<u4")) == row.ids_crc32


def test_empty_input_yields_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).sequences().count() == 0
