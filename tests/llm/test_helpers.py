"""Tests for word splitting, token encoding, prefix sums and connected components."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64
from tokenizers import Tokenizer, normalizers

from stowline.llm import components, relational, tables, words
from stowline.llm.tokens import PLAIN_LETTERS, Encoder, Vocabulary, get_tokenizer_path
from tests.llm.corpus import documents, reference_connected_components
from tests.support import make_df, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"aJIΣİé'sT.,!3 \t\n\v\x1c\x85\xa0̸̇̌=漢😀",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def split_by_bounds(values, bounds):
    return [list(values[start:end]) for start, end in zip(bounds, bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_split_matches_word_regex(texts):
    split = words.split_on_whitespace(pa.array(["before", *texts], pa.string())[1:])
    actual = split_by_bounds(
        split.vocabulary.take(split.codes).to_pylist(), split.bounds
    )
    assert actual == [re.findall(words.WORD_PATTERN, text or "") for text in texts]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.word_by_word
    for batch in (texts, [*texts, "<|ENDOFTEXT|> <|endoftext|>"]):
        actual = split_by_bounds(*encoder.encode(pa.array(batch, pa.string())))
        assert actual == [[*ids_of(text), 1] for text in batch]


def test_mixed_alphabet_words_match_full_text_encoding(encoder, ids_of):
    rng = random.Random(0)
    alphabets = [
        PLAIN_LETTERS,
        "aeinrst",
        "'ldrest" * 5 + string.punctuation,
        EDGE_CASE_FRAGMENTS[:-1],
    ]
    word_fragments = (
        rng.choices(rng.choice(alphabets), k=rng.randint(1, 9)) for _ in range(20_000)
    )
    text = " ".join(map("".join, word_fragments))
    assert list(encoder.encode(pa.array([text]))[0]) == [*ids_of(text), 1]


@pytest.mark.parametrize("change", ["strips accents", "has an added word"])
def test_fast_path_does_not_bypass_normalizers_or_added_tokens(vocabulary, change):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    text = "größe unzorgled café"
    if change == "strips accents":
        steps = [normalizers.NFD(), normalizers.StripAccents(), normalizers.Lowercase()]
        tokenizer.normalizer = normalizers.Sequence(steps)
    else:
        tokenizer.add_tokens(["zorgl"])
    encoder = Encoder(Vocabulary(tokenizer.to_str(), end_id=1, id_bytes=2))
    assert encoder.word_by_word
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert list(encoder.encode(pa.array([text]))[0]) == [*expected, 1]


def test_recognises_special_tokens_with_uppercase_or_punctuation(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.add_special_tokens(["[MASK]", "<turn:user>"])
    encoder = Encoder(Vocabulary(tokenizer.to_str(), end_id=1, id_bytes=2))
    for text in ("A [MASK] and a [mask].", "Now <turn:user>, hello"):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(encoder.encode(pa.array([text]))[0]) == [*expected, 1]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  words,\n\nKept. "
    ids, _ = Encoder(Vocabulary.from_file(path, end_id=70_000)).encode(pa.array([text]))
    assert list(ids) == [*Tokenizer.from_file(path).encode(text).ids, 70_000]


def test_prefix_sum_with_hot_key_matches_window_sum(spark):
    df = spark.range(3000).withColumn("key", least(col("id") % 6, lit(3)))
    sort_key = xxhash64("id")
    amount = col("id") % 7
    expected_sum = (
        F.sum(amount).over(Window.partitionBy("key").orderBy(sort_key)) - amount
    )
    actual = relational.with_shuffled_prefix_sum(
        df, "before", amount, ["key"], sort_key
    )
    assert collect_tuples(actual) == collect_tuples(
        df.withColumn("before", expected_sum)
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = relational.narrow_to(
        spark.range(50_000), spark.range(0, 50_000, 10), "id"
    )
    actual_ids = {row.id for row in filtered.collect()}
    assert actual_ids >= set(range(0, 50_000, 10))
    assert len(actual_ids) < 5100


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [*zip(range(60), range(1, 60)), *zip(shuffled, shuffled[1:]), (7, 7)]
    edges += [(299, leaf) for leaf in range(200, 299)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = reference_connected_components(range(500), edges)

    actual = components.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert dict(collect_tuples(actual)) == {
        node: root for node, root in expected.items() if node != root
    }
    assert (
        dict(enumerate(components.local_connected_components(500, *np.array(edges).T)))
        == expected
    )


def test_filter_by_doc_ids_preserves_column_order_and_deduplicates(spark):
    docs = documents(spark, ["a", "b"]).select("kept", "text", "doc_id")
    assert collect_tuples(
        tables.filter_by_doc_ids(docs.union(docs), docs.filter("doc_id = 1"))
    ) == [("extra", "b", 1)]
