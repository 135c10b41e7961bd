"""Tests for the toxicity clause grammar and learned lexicon. Insults and threats are synthetic."""

from __future__ import annotations

import math
import random
import re
import zlib
from itertools import combinations, islice, product
from string import ascii_lowercase

import pytest

from stowline.llm import queries, toxicity
from stowline.llm.toxicity import ToxicityModel, train_toxicity_model
from stowline.llm.transducers import Transducer
from tests.llm.corpus import documents, make_labels, random_text
from tests.support import evaluate, collect_tuples

TOXIC = [
    "You are an idiot.",
    "What a stupid plan",
    "I will kill you!",
    "I’m going to hurt her",
    "Du bist ein Trottel.",
    "It is not late, moron",
    "He said nothing. You are a loser",
    "You are not not an idiot",
    "You idiot, I told you so",
    'He wrote "Hello." You are an idiot',
    'It is 5" long. You are an idiot',
]
HARMLESS = [
    "You are not an idiot.",
    "She said that you are an idiot.",
    'The word "moron" is rude',
    "I will never hurt you",
    "Kill the process, then restart it.",
    "We will beat the record",
    "Idiomatic code",
    "You are not an idiot. " * 50,
    "You are not an idiot, " * 50,
    "Kill the process, then restart it. " * 50,
    "You are an idiot, he said.",
    'The note read "Go away. You are an idiot. Really." and was thrown out',
]


def test_composition_chains_transducers_and_sums_paths():
    flip_or_keep = Transducer(0, lambda _, bit: [(bit, 0, 0.5), (1 - bit, 0, 0.25)])
    odd_parity = Transducer(0, lambda parity, bit: [(bit, parity ^ bit, 2.0)], float)
    acceptor = flip_or_keep.then(odd_parity).compile(2)
    paths = acceptor.paths([[(1, 1.0)], [(0, 3.0), (0, 2.0)]])
    assert paths == {0.5 * 0.5 * 4: (5, 3), 0.25 * 0.25 * 4: (5, 3)}


def reference_context_weight(before, symbol, after):
    """Return the weight of a toxic cue given its context, encoded as one character per token."""
    is_threat = symbol == "h"
    is_targeted = re.search("p.{0,3}$", before) or re.match(".{0,3}p", after)
    negation_count = re.search("(n[^n,]{0,3})*$", before)[0].count("n")
    has_speech_tag = re.search(",(?=[^,]{1,3}$)[^,s]*s[^,]?$", after)
    is_reported_speech = (
        re.search("s.{0,7}$", before) or before.count('"') % 2 or has_speech_tag
    )
    factors = (
        0.2 if is_threat and not re.search("i.{0,3}$", before) else 1,
        2 if is_targeted else 0.2 if is_threat else 1,
        0.15 if negation_count % 2 else 1,
        0.25 if is_reported_speech else 1,
    )
    return math.prod(factors)


def test_scores_match_regex_reference(spark):
    token_by_symbol = dict(
        zip('wxhipn,s"', 'table idiot kill will you not , said "'.split(), strict=True)
    )
    rng, texts, expected = random.Random(1), [], []
    for _ in range(3000):
        sizes = (rng.randrange(12) for _ in range(rng.randint(1, 3)))
        clauses = [
            "".join(rng.choices([*token_by_symbol, *"www"], k=size)) for size in sizes
        ]
        texts.append(
            " \n ".join(
                " ".join(map(token_by_symbol.get, clause)) for clause in clauses
            )
        )
        weights = [
            reference_context_weight(clause[:i], symbol, clause[i + 1 :])
            for clause in clauses
            for i, symbol in enumerate(clause)
            if symbol in "xh"
        ]
        evidence = max([sum(weight for weight in weights if weight >= 1), *weights])
        expected.append(1 / (1 + math.exp(4 - 4 * evidence)))
    assert evaluate(spark, ToxicityModel().score("x"), texts) == pytest.approx(expected)


def test_toxicity_depends_on_context(spark):
    texts = TOXIC + HARMLESS
    scores = dict(zip(texts, evaluate(spark, ToxicityModel().score("x"), texts)))
    assert [text for text in texts if scores[text] >= 0.3] == TOXIC
    assert scores["You are an idiot."] > scores["What a stupid plan"]


def test_scores_edge_case_texts(spark):
    long_text = "plain words without a stop " * 40_000
    texts = [None, "", "...", long_text, "not", "idiot", long_text + "you idiot"]
    scores = evaluate(spark, ToxicityModel().score("x"), texts)
    assert len(set(scores[:5])) == 1
    assert 0 < scores[0] < 0.3 <= scores[5] < scores[6] < 1


def test_learns_stem_from_inflections_and_ignores_cooccurring_words(spark):
    rng = random.Random(0)
    suffixes = ["a", "en", "ish", "o", "um", "y"]
    toxic_texts = [
        f"{random_text(rng, 30)} zorgl{rng.choice(suffixes)} {random_text(rng, 30)}"
        for _ in range(40)
    ]
    texts = [text + " copied footer" * (n < 15) for n, text in enumerate(toxic_texts)]
    texts += [random_text(rng, 60) for _ in range(260)] + [None, ""]
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, [1] * 40 + [0] * 261 + [None])
    model = train_toxicity_model(docs_df.union(docs_df), labels_df.union(labels_df))
    assert model.cues == ["zorgl*"]

    test_texts = [
        "such a zorglette",
        "not a zorglette",
        "copied footer",
        random_text(rng, 5000),
    ]
    flagged = evaluate(spark, model.score("x") >= 0.3, test_texts)
    assert flagged == [True, False, False, False]


def test_learns_cues_despite_many_higher_ranked_candidates(spark):
    footer = " ".join(map("".join, product("abcdefghij", repeat=2)))
    toxic_texts = [f"{footer} zorgl"] * 20 + [f"{footer} vrump"] * 20
    clean_texts = [footer] * 30 + ["plain words"] * 330
    model = train_toxicity_model(
        documents(spark, toxic_texts + clean_texts),
        make_labels(spark, [1] * 40 + [0] * 360),
    )
    assert {"zorgl", "vrump"} <= set(model.cues)


def test_keeps_all_candidate_cues_and_merges_only_those_with_identical_occurrences(
    spark,
):
    words = list(
        map("".join, islice(product(ascii_lowercase + "äöü", repeat=3), 21_000))
    )
    docs = [[] for _ in range(20)]
    for word, doc_subset in zip(words, combinations(docs, 6)):
        for doc in doc_subset:
            doc.append(word)
    sample_df = documents(spark, map(" ".join, docs)).selectExpr(
        "doc_id", "text", "1 as label"
    )
    # Each entry represents two merged candidates: the word and its only stem.
    assert toxicity._find_candidate_cues(sample_df, 0.1) == dict.fromkeys(words, 2)


def test_falls_back_to_builtin_lexicon_without_both_classes(spark):
    assert (
        train_toxicity_model(documents(spark, []), make_labels(spark, []))
        == ToxicityModel()
    )
    assert (
        train_toxicity_model(documents(spark, ["a", "b"]), make_labels(spark, [0, 0]))
        == ToxicityModel()
    )
    model = train_toxicity_model(
        documents(spark, [None, ""]), make_labels(spark, [0, 1])
    )
    assert not model.cues
    assert documents(spark, []).select(model.score("text")).count() == 0


def test_held_out_f1_score(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    labelled_df = scores_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = collect_tuples(labelled_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )
    outcomes = [
        (toxic, predicted) for _, held_out, toxic, predicted in rows if held_out
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.75
