"""Tests for exact deduplication with the digest index."""

from __future__ import annotations

import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest

from stowline.llm import queries
from stowline.llm.exact_dedup import DigestIndex, deduplicate
from tests.llm.corpus import documents, get_query_plan
from tests.support import assert_same_rows, collect_tuples

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)


def test_handles_edge_case_rows(spark, output):
    long_text = "é" * 2_000_000
    rows = [
        None,
        "",
        "a",
        "A",
        "a ",
        long_text,
        long_text,
        {"doc_id": 2, "text": "a"},
        {"doc_id": None},
    ]
    result = deduplicate(documents(spark, rows), DigestIndex(spark, output), steps=3)
    assert collect_tuples(result, *DECISION_COLUMNS) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    digest = hashlib.sha256(long_text.encode()).hexdigest()
    assert result.filter("doc_id = 5").first().text_sha256 == digest


def test_reopened_index_keeps_entries_and_appends_only_new_digests(spark, output):
    index = DigestIndex(spark, output, buckets=3)
    assert deduplicate(documents(spark, []), index, steps=2).count() == 0
    deduplicate(documents(spark, ["old", "older"]), index)
    index.close()

    reopened = DigestIndex(spark, output)
    batch = documents(
        spark, [{"doc_id": 8, "text": "old"}, {"doc_id": 9, "text": "new"}]
    )
    for _ in range(2):
        decisions = collect_tuples(deduplicate(batch, reopened), *DECISION_COLUMNS)
        assert decisions == [(8, 0, 1, False), (9, 9, 1, True)]
    assert reopened.buckets == 3
    assert collect_tuples(reopened.entries(), "keep_id") == [(0,), (1,), (9,)]


def test_anti_join_does_not_shuffle_index(spark, output, capsys):
    index = DigestIndex(spark, output, buckets=3)
    deduplicate(documents(spark, ["known"]), index)
    digests = spark.range(50).selectExpr("id as doc_id", "binary(string(id)) as digest")
    plan = get_query_plan(index.unknown(digests), capsys)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_leaves_one_sorted_file_per_bucket(spark, tmp_path, buckets):
    docs = documents(spark, [f"text {number % 150}" for number in range(200)])
    index = DigestIndex(spark, str(tmp_path / "piled"), buckets=3)
    decisions = collect_tuples(deduplicate(docs, index, steps=4))
    assert len(index.entries().inputFiles()) > 6

    for _ in range(2):
        compacted = index.compact_into(str(tmp_path / "compact"), buckets)
    file_digests = [
        pq.read_table(file)["digest"].to_pylist()
        for file in compacted.entries().inputFiles()
    ]
    assert len(file_digests) == (buckets or 3) and all(
        digests == sorted(digests) for digests in file_digests
    )
    assert collect_tuples(deduplicate(docs, compacted)) == decisions
    assert collect_tuples(compacted.entries()) == collect_tuples(index.entries())
