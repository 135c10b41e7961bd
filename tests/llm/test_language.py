"""Tests for language identification."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stowline.llm import queries
from stowline.llm.language import (
    viterbi_decode,
    filter_identified,
    train_language_model,
)
from stowline.llm.words import split_on_whitespace
from tests.llm.corpus import documents, random_words
from tests.support import evaluate, collect_tuples

# Syllables for synthetic test languages.
SYLLABLES = {
    "aa": "ba de fi go hu",
    "bb": "wy xo zu qé ry",
    "cc": "да не ко ми лу",
    "dd": "山 川 日",
}


def generate_text(lang, word_count, seed=0):
    return " ".join(
        random_words(random.Random(seed), word_count, SYLLABLES[lang].split())
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": generate_text(lang, 80, n), "lang": lang}
        for lang in SYLLABLES
        for n in range(1, 9)
    ]
    edge_cases = [
        {"text": None, "lang": "aa"},
        {"text": generate_text("bb", 500)},
        {"doc_id": None, "lang": "bb"},
    ]
    return train_language_model(documents(spark, rows + edge_cases))


def test_viterbi_score_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(list("abcdefgh"), size)) for size in (5, 0, 1, 7, 7, 2, 6)
    ]
    words = split_on_whitespace(pa.array(texts))
    scores = rng.normal(size=(3, len(words.vocabulary)))
    states = viterbi_decode(scores, words, penalty=0.8)

    def score_path(path, codes):
        return scores[list(path), codes].sum() - 0.8 * np.count_nonzero(np.diff(path))

    for start, end in zip(words.bounds, words.bounds[1:]):
        codes = words.codes[start:end]
        best_score = max(
            score_path(path, codes) for path in product(range(3), repeat=end - start)
        )
        assert score_path(states[start:end], codes) == pytest.approx(best_score)


def test_training_counts_duplicate_texts_regardless_of_doc_id(spark):
    rows = [
        {"text": generate_text(lang, 30, n), "lang": lang}
        for lang in ("aa", "bb")
        for n in range(2)
    ]
    same_id_model, new_id_model = (
        train_language_model(documents(spark, [*rows, rows[0] | {"doc_id": n}]))
        for n in (0, 9)
    )
    assert np.array_equal(
        same_id_model.log_probabilities, new_id_model.log_probabilities
    )


def test_foreign_sentence_starts_span_but_isolated_word_does_not(spark, model):
    first = generate_text("aa", 40)
    second = generate_text("bb", 12)
    third = generate_text("cc", 1)
    texts = [f"😀 {first}. {second}! {third}", f"{first} wyxo {first}"]
    sentence_result, word_result = evaluate(spark, model.identify("x"), texts)
    spans = [
        (texts[0][span["start"] : span["end"]], span["lang"])
        for span in sentence_result["spans"]
    ]
    assert spans == [(first, "aa"), (second, "bb"), (third, "cc")]
    assert sentence_result["lang"] == "aa" and 0.6 < sentence_result["score"] < 0.9
    assert [span["lang"] for span in word_result["spans"]] == ["aa"]


def test_handles_edge_case_texts(spark, model):
    long_text = generate_text("aa", 10_000) + " " + generate_text("bb", 30_000).upper()
    texts = [None, "", "12 -- ½ ́ा", "жж", "海", "λόγος", long_text]
    predictions = [
        (row["lang"], row["score"])
        for row in evaluate(spark, model.identify("x"), texts)
    ]
    assert predictions[:6] == [("und", 0)] * 3 + [("cc", 1), ("dd", 1), ("aa", 0)]
    assert predictions[6] == ("bb", pytest.approx(0.75, abs=0.01))
    assert evaluate(spark, model.identify("x")["lang"], [None]) == ["und"]

    docs = documents(spark, texts[:6])
    identified = filter_identified(docs.union(docs), model)
    assert (
        collect_tuples(identified, "doc_id", "score")
        == [(3, "extra")] * 2 + [(4, "extra")] * 2
    )


def test_identifies_rarest_of_many_languages(spark):
    common_rows = [
        {"text": generate_text("aa", 3, n), "lang": f"l{n}"} for n in range(200)
    ] * 2
    docs = documents(
        spark, [*common_rows, {"text": generate_text("cc", 20), "lang": "rare"}]
    )
    model = train_language_model(docs)
    assert len(model.languages) == 201
    identified = filter_identified(docs.filter("lang = 'rare'").coalesce(1), model)
    assert collect_tuples(identified, "doc_id") == [(400,)]
    assert model.label(pa.array([generate_text("cc", 5, 1)]), 15.0).field(
        "lang"
    ).to_pylist() == ["rare"]


def test_empty_training_set_yields_undetermined_language(spark):
    identify = train_language_model(documents(spark, [])).identify
    (prediction,) = evaluate(spark, identify("x"), ["a"])
    assert (prediction["lang"], prediction["score"]) == ("und", 0)
    assert documents(spark, []).select(identify("text")).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).filter("held_out")
    labelled = predictions.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    rows = collect_tuples(labelled, "lang", "lang_pred", "score")
    assert np.mean([lang == lang_pred for lang, lang_pred, _ in rows]) > 0.98
    assert all(0 <= score <= 1 for _, _, score in rows)
