"""Tests for the corpus pipeline, from documents to packed sequences."""

from __future__ import annotations

import random
from collections import Counter
from math import ceil

import pytest

import corpus_pipeline
from stowline.llm.queries import SEQUENCE_TOKENS
from stowline.workspace import materialize
from tests.llm.corpus import documents, random_text
from tests.support import collect_tuples

SHORT = random_text(random.Random(1), 50)
LONG = random_text(random.Random(2), 30_000)
EDGE_CASE_ROWS = [
    {"doc_id": 0, "text": None, "lang": "xx"},
    {"doc_id": 1, "text": "", "lang": "xx"},
    {"doc_id": 2, "text": SHORT, "lang": "xx"},
    {"doc_id": 2, "text": SHORT, "lang": "xx"},
    {"doc_id": 3, "text": LONG, "source": "a"},
    {"doc_id": 4, "text": LONG, "source": "a"},
    {"doc_id": None, "text": SHORT},
]


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [random_text(rng, 100) for _ in range(40)]
    texts += [None, "", "1 2 3", texts[0], texts[1] + " more"]
    rows = [{"text": text, "lang": "xx", "source": "a"} for text in texts]
    rows[20:40] = [row | {"source": None, "lang": None} for row in rows[20:40]]
    rows += [
        rows[5] | {"doc_id": 5},
        {"doc_id": None, "text": random_text(rng, 30_000)},
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    original = docs = spark.read.parquet(str(tmp_path / "documents.parquet"))

    doc_counts, schemas = {}, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        doc_counts[name] = Counter(
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        )
        schemas.append(docs.dtypes)

    assert schemas[:-1] == [original.dtypes] * 4
    assert doc_counts["language_id"] == Counter([*range(40), 43, 44, 5, None])
    assert doc_counts["exact_dedup"] == Counter([*range(1, 40), 43, 44])
    assert doc_counts["near_dedup"] == Counter([*range(1, 40), 43])
    assert doc_counts["source_mixing"] == Counter(
        [*range(1, 20), 43] * 2 + [*range(20, 40)]
    )
    assert doc_counts["packing"] == doc_counts["source_mixing"]


@pytest.mark.parametrize(
    ("name", "allowed"),
    [
        ("language_id", [[2, 2, 3, 4, None]]),
        ("exact_dedup", [[1, 2, 4]]),
        ("near_dedup", [[0, 1, 2, 3]]),
        ("source_mixing", [[2, 2, 3, 3, 4], [2, 2, 3, 4, 4]]),
    ],
)
def test_stage_handles_edge_case_rows_without_upstream_cleaning(
    spark, tmp_path, name, allowed
):
    docs = documents(spark, EDGE_CASE_ROWS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    rows = collect_tuples(result)
    assert result.dtypes == docs.dtypes
    assert set(rows) <= set(collect_tuples(docs))
    assert Counter(row[0] for row in rows) in [Counter(ids) for ids in allowed]


def test_packing_handles_edge_case_rows_without_upstream_cleaning(
    spark, tmp_path, ids_of
):
    placement = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    chunk_count = ceil((len(ids_of(LONG)) + 1) / SEQUENCE_TOKENS)
    doc_counts = Counter(doc_id for (doc_id,) in collect_tuples(placement, "doc_id"))
    assert doc_counts == {0: 1, 1: 1, 2: 2, 3: chunk_count, 4: chunk_count}


def test_empty_corpus_yields_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
