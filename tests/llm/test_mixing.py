"""Tests for source mixing: word targets, block sizes and even interleaving."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from stowline.llm import queries
from stowline.llm.mixing import mix_sources
from stowline.session import sql_settings
from tests.llm.corpus import documents
from tests.support import collect_tuples


def reference_targets(sizes):
    """Allocate 1.5x the total word count by weights 3, 1, 2, capping each source at two epochs."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def check_usage(rows, docs):
    """Assert that usage meets the reference targets. ``docs`` maps doc_id to (source, text)."""
    sizes, sampled_words = Counter(), Counter()
    for source, text in docs.values():
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes)
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )


def test_query_meets_every_source_target(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    docs = dict(zip(table["doc_id"], zip(table["source"], table["text"])))
    check_usage(queries.source_mix(spark, sample_dir).collect(), docs)


def test_usage_and_whole_document_sampling_handle_edge_case_rows(spark):
    rows = [("hot", "w " * 50)] * 60 + [
        ("Z", "w " * 100_000),
        ("é", "w"),
        ("", None),
        ("", ""),
    ]
    rows += [(None, "a\xa0b c")] * 5
    docs = documents(spark, [{"source": source, "text": text} for source, text in rows])
    docs = docs.union(docs.limit(3)).union(
        documents(spark, [{"doc_id": None, "text": "w"}])
    )
    mix = queries.build_training_mix(docs)
    usage = mix.usage().collect()
    check_usage(usage, dict(enumerate(rows)))

    sampled_docs = mix.whole_documents(docs)
    assert sampled_docs.columns == docs.columns
    doc_counts = Counter(doc_id for (doc_id,) in collect_tuples(sampled_docs, "doc_id"))
    assert doc_counts == Counter(
        {row.doc_id: round(row.taken / row.size) for row in usage if row.size}
    )


def test_blocks_are_full_evenly_interleaved_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        {"source": "abc"[n % 3], "text": "w " * rng.randrange(1, 60)}
        for n in range(300)
    ]
    docs = documents(spark, rows)
    weight = when(col("source") == "a", 4).otherwise(1)

    def collect_schedule(df):
        return sorted(
            collect_tuples(
                mix_sources(df, weight, max_epochs=3, block_words=16).schedule
            )
        )

    fragments = collect_schedule(docs)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_schedule(docs.repartition(5)) == fragments

    block_sizes = Counter()
    block_sources = defaultdict(set)
    for slot, offset, doc_id, _, _, length in fragments:
        assert offset == block_sizes[slot]
        block_sizes[slot] += length
        block_sources[slot].add(rows[doc_id]["source"])
    assert sum(size != 16 for size in block_sizes.values()) <= 3
    source_order = [source for (source,) in block_sources.values()]
    assert all(
        abs(source_order[:n].count("a") - n * 4 / 6) < 4
        for n in range(len(source_order))
    )


def test_empty_input_or_null_weight_samples_nothing(spark):
    assert mix_sources(documents(spark, []), lit(1)).usage().count() == 0
    assert collect_tuples(
        mix_sources(documents(spark, ["a"]), lit(None)).usage(), "taken"
    ) == [(0,)]
