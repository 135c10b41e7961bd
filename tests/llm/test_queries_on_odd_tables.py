"""Tests for the built-in queries on tables with edge-case rows. All texts are synthetic."""

from __future__ import annotations

import random

import pytest

from stowline.llm import queries
from tests.llm.corpus import documents, random_text
from tests.support import make_df, collect_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [random_text(rng, 30) + " zorgl" * (n % 5 == 0) for n in range(60)]
    texts += [
        None,
        "",
        " \n",
        texts[0],
        random_text(rng, 50_000),
        "write to ann@mail.example",
    ]
    return [
        {"doc_id": n, "text": text, "lang": rng.choice(["xx", "xx", None])}
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows):
    """Write the documents and labels, each with three duplicate rows, and return the directory."""
    path = tmp_path_factory.mktemp("odd")
    documents(spark, rows + rows[:3]).write.parquet(f"{path}/documents.parquet")
    label_rows = [
        (n, n % 2 if n % 7 else None, int(n % 5 == 0)) for n in [*range(70), 0, 1, 2]
    ]
    labels_df = make_df(spark, "doc_id bigint, quality int, toxic int", label_rows)
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.language_predictions],
)
def test_scores_every_row_and_duplicates_score_identically(spark, folder, rows, query):
    scores = collect_tuples(query(spark, folder), "doc_id", "score")
    assert (len(scores), len(set(scores))) == (len(rows) + 3, len(rows))
    assert all(0 <= score <= 1 for _, score in scores)


def test_only_row_with_email_has_pii_spans(spark, folder, rows):
    report = collect_tuples(
        queries.personal_data_spans(spark, folder), "doc_id", "n_email", "spans"
    )
    assert len(report) == len(rows) + 3
    assert [
        (doc_id, email_count) for doc_id, email_count, spans in report if spans
    ] == [(65, 1)]


def test_exact_duplicates_match_reference(spark, folder, rows):
    last_id_by_text = {row["text"] or "": row["doc_id"] for row in rows}
    expected = {(row["doc_id"], last_id_by_text[row["text"] or ""]) for row in rows}
    assert (
        set(
            collect_tuples(queries.exact_duplicates(spark, folder), "doc_id", "keep_id")
        )
        == expected
    )
