"""Tests for the k-nearest-neighbour quality classifier. Low-quality texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stowline.llm import queries
from stowline.llm.quality import (
    Lexicon,
    latent_vectors,
    train_quality_model,
    term_vectors,
    knn_vote,
)
from tests.llm.corpus import documents, random_words, make_labels, random_text
from tests.support import evaluate, collect_tuples


def make_low_quality_text(rng, noise_type):
    words = random_words(rng, 50)
    add_noise = [
        lambda w: w + " >>",
        lambda w: w.upper() + "!",
        lambda w: f"{w} {w} {w} {w}",
    ][noise_type]
    return " ".join(map(add_noise, words))


def test_knn_vote_weights_by_similarity_and_includes_ties():
    similarities = np.array(
        [[0.9, 0.3, 0.1, 0.2], [0.5, 0.5, 0.5, 0.1], [-0.2, 0, -1, -0.5]]
    )
    scores = knn_vote(similarities, np.array([1, 0, 1, 1]), neighbours=2, prior=0.4)
    assert scores == pytest.approx([0.75, 2 / 3, 0.4])


def test_term_vectors_are_independent_of_batching():
    texts = ["a a", "a a a B.", None, "B. 7", "xyz, é"] * 50
    lexicon = Lexicon(["b"], np.arange(2**18) % 2 == 0)
    batched = np.vstack(list(term_vectors(pa.array(texts), lexicon)))
    unbatched = [
        next(term_vectors(pa.array([text], pa.string()), lexicon))[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_scores_unseen_low_quality_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [random_text(rng, 80) for _ in range(60)] + [
        make_low_quality_text(rng, n % 3) for n in range(30)
    ]
    texts += [None, ""]
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, [1] * 60 + [0] * 31 + [None])
    model = train_quality_model(
        docs_df.union(docs_df), labels_df.union(labels_df), max_rows=80
    )
    assert len(model.space.value[1]) == 80

    test_texts = [
        random_text(rng, 70),
        random_text(rng, 200_000),
        *(make_low_quality_text(rng, n) for n in range(3)),
        None,
        " ",
    ]
    assert evaluate(spark, model.score("x"), test_texts) == [1, 1, 0, 0, 0, 0, 0]


def test_scores_match_reference_knn_and_gibberish_scores_low(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 40) + " " + make_low_quality_text(rng, n % 3)[: 5 * n]
        for n in range(150)
    ]
    labels_df = make_labels(spark, [int(rng.random() > n / 150) for n in range(150)])
    model = train_quality_model(documents(spark, texts[:140]), labels_df)
    projection, vectors, labels, lexicon = model.space.value

    def reference_score(text):
        (vector,) = latent_vectors(
            next(term_vectors(pa.array([text]), lexicon)), projection
        )
        neighbours = sorted(
            (float(vector @ other), label) for other, label in zip(vectors, labels)
        )
        return sum(cosine * label for cosine, label in neighbours[-5:]) / sum(
            dict(neighbours[-5:])
        )

    assert evaluate(spark, model.score("x"), texts) == pytest.approx(
        list(map(reference_score, texts))
    )
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("qxzjkw"), text) for text in texts
    ]
    assert max(evaluate(spark, model.score("x"), gibberish[:30])) < 0.3


def test_score_is_neutral_without_training_labels(spark):
    model = train_quality_model(documents(spark, []), make_labels(spark, []))
    assert evaluate(spark, model.score("x"), ["some words", ""]) == [0.5, 0]
    assert documents(spark, []).select(model.score("text")).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = scores_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = collect_tuples(labelled_df, "quality", "predicted")
    assert np.mean([label == predicted for label, predicted in rows]) > 0.95
