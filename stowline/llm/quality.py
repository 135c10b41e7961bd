"""Document quality scoring by k-nearest neighbours (k-NN) in a latent semantic (LSA) space.

The features are the most frequent words of the labelled sample, word shapes (case, digits, leading
and trailing punctuation, length), and shape bigrams, which separate prose from menus, all-caps and
repetitive text in any language. Terms are weighted by TF-IDF and projected with a truncated
singular value decomposition of the sample. The sample's vectors are broadcast, and each block of
documents is compared with all of them in an exact, brute-force search.

The projection discards features absent from the sample, so gibberish would look like prose. An
extra dimension therefore holds the out-of-vocabulary (OOV) rate: the fraction of a text's letter
bigrams that are rare or absent in good documents. Synthetic gibberish vectors, labelled bad, lie
on that axis and become the nearest neighbours of texts with a high OOV rate.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from stowline.llm.tables import sample_labelled_documents
from stowline.llm.words import (
    lengths_to_offsets,
    to_code_points,
    map_characters,
    concat_ranges,
    mix64,
    split_batches,
    split_on_whitespace,
    iter_text_slices,
)
from stowline.workspace import materialize

_LOWER, _UPPER, _DIGIT, _STOP, _COMMA, _SYMBOL = range(6)
_LENGTH_BIN_EDGES = (2, 5, 16)
# First character class, last character class, multiple-capitals flag, and length bin.
_SHAPE_AXES = (6, 6, 2, len(_LENGTH_BIN_EDGES) + 1)
_NUM_SHAPES = int(np.prod(_SHAPE_AXES))
# The last word term is the bucket for all out-of-vocabulary words.
_PAIR_TERMS, _WORD_TERMS = 480, 767
# The last term counts words that are identical to the two preceding words.
NUM_TERMS = _NUM_SHAPES + _PAIR_TERMS + _WORD_TERMS + 1

# Documents per block, which bounds the size of the in-memory cosine similarity matrix.
_BLOCK_ROWS = 128

_NUM_BIGRAMS = 2**18
# Scripts from this code point on have thousands of letters, so they are bucketed in blocks of 256.
_FIRST_IDEOGRAPH = 0x2E80
# A letter bigram is in the vocabulary if it occurs in more than this fraction of good documents.
_MIN_BIGRAM_FREQUENCY = 0.002

_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "pair": pa.int64(), "n": pa.int64()})


class Lexicon(NamedTuple):
    """The sample's most frequent ``words``, and ``familiar``, a mask of known letter bigrams."""

    words: list[str]
    familiar: np.ndarray


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return _STOP if character in ".?。" else _COMMA if character in ",;:" else _SYMBOL


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(vocabulary)
    classes = map_characters(code_points, _character_class, np.uint8)
    lengths = np.diff(offsets)
    upper_counts = np.diff(lengths_to_offsets(classes == _UPPER)[offsets])
    features = (
        classes[offsets[:-1]],
        classes[offsets[1:] - 1],
        (upper_counts > 1).astype(np.uint8),
        np.searchsorted(_LENGTH_BIN_EDGES, lengths, "right"),
    )
    return np.ravel_multi_index(features, _SHAPE_AXES)


def _bare(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing ASCII punctuation."""
    return pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation).cast(
        pa.string()
    )


def _letter_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed ids of all letter bigrams, and each word's offsets into them."""
    chars, offsets = to_code_points(words)
    is_letter = map_characters(chars, str.isalpha, np.bool_)
    is_start = is_letter & np.roll(is_letter, -1)
    is_start[offsets[offsets > 0] - 1] = False
    letters = np.where(chars < _FIRST_IDEOGRAPH, chars, chars | 0xFF).astype(np.uint64)
    bigrams = (letters << np.uint64(32) | np.roll(letters, -1))[is_start]
    return (mix64(bigrams) % _NUM_BIGRAMS).astype(np.intp), lengths_to_offsets(
        is_start
    )[offsets]


def term_vectors(texts: pa.Array, lexicon: Lexicon) -> Iterator[np.ndarray]:
    """Yield blocks of feature vectors, one per text: square roots of relative term frequencies.

    An extra, final column holds the OOV rate of the text's letter bigrams.
    """
    common_words = pa.array(lexicon.words, pa.string())
    bigram_terms = (
        mix64(np.arange(_NUM_SHAPES**2, dtype=np.uint64)) % _PAIR_TERMS
    ).astype(np.intp)
    for text_slice in iter_text_slices(texts):
        words = split_on_whitespace(texts[text_slice])
        codes, doc_idx = words.codes, words.owners
        shapes = _word_shapes(words.vocabulary)[codes]
        normalized = _bare(words.vocabulary)
        word_terms = (
            pc.index_in(normalized, common_words).fill_null(_WORD_TERMS - 1).to_numpy()
        )
        bigrams, offsets = _letter_bigrams(normalized)
        oov_counts, bigram_counts = (
            np.bincount(doc_idx, np.diff(prefix_sums)[codes], len(words.counts))
            for prefix_sums in (
                lengths_to_offsets(~lexicon.familiar[bigrams])[offsets],
                offsets,
            )
        )
        oov_rate = oov_counts / np.maximum(bigram_counts, 1)
        has_prev = np.diff(doc_idx, prepend=-1) == 0
        is_repeat = has_prev & (codes == np.roll(codes, 1))
        feature_groups = (
            (shapes, None, _NUM_SHAPES),
            (
                bigram_terms[np.roll(shapes, 1) * _NUM_SHAPES + shapes],
                has_prev,
                _PAIR_TERMS,
            ),
            (word_terms[codes], None, _WORD_TERMS),
            (np.zeros_like(doc_idx), is_repeat & np.roll(is_repeat, 1), 1),
        )
        for start in range(0, len(words.counts), _BLOCK_ROWS):
            doc_lengths = words.counts[start : start + _BLOCK_ROWS, None]
            block = slice(words.bounds[start], words.bounds[start + len(doc_lengths)])
            counts = [
                np.bincount(
                    (doc_idx[block] - start) * num_terms + terms[block],
                    None if mask is None else mask[block],
                    len(doc_lengths) * num_terms,
                ).reshape(len(doc_lengths), num_terms)
                for terms, mask, num_terms in feature_groups
            ]
            sqrt_tf = np.sqrt(np.hstack(counts) / np.maximum(doc_lengths, 1))
            yield np.column_stack((sqrt_tf, oov_rate[start : start + len(doc_lengths)]))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def latent_vectors(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project term vectors to unit latent vectors, weighted toward the last axis by OOV rate."""
    oov_rate = terms[:, NUM_TERMS:]
    return _l2_normalize(
        np.hstack(
            (
                _l2_normalize(terms[:, :NUM_TERMS] @ projection) * (1 - oov_rate),
                oov_rate,
            )
        )
    )


def knn_vote(
    cosines: np.ndarray, labels: np.ndarray, neighbours: int, prior: float
) -> np.ndarray:
    """Return the cosine-weighted mean label of each row's nearest neighbours (columns).

    Ties with the k-th neighbour are included. Rows with no positive cosine fall back to ``prior``.
    """
    if not len(labels):
        return np.full(len(cosines), prior)
    kth = max(0, len(labels) - neighbours)
    threshold = np.maximum(
        np.partition(cosines, kth, axis=1)[:, kth, None] - 1e-12, 1e-9
    )
    rows, columns = np.divmod(np.flatnonzero(cosines >= threshold), len(labels))
    weights = cosines[rows, columns]
    total_weight = np.bincount(rows, weights, len(cosines))
    positive_weight = np.bincount(rows, weights * labels[columns], len(cosines))
    return np.where(
        total_weight > 0, positive_weight / np.maximum(total_weight, 1e-30), prior
    )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model backed by a broadcast of the projection, sample vectors, labels and lexicon."""

    space: Broadcast

    def score(self, text: Column | str, neighbours: int = 5) -> Column:
        """Score text from 0 to 1 as the similarity-weighted fraction of good nearest neighbours.

        A text scores 0 if it has no words or is in a script that no good document uses.
        With no labelled documents, any text that has words scores 0.5.
        """
        model_broadcast = self.space

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            projection, vectors, labels, lexicon = model_broadcast.value
            prior = (labels.sum() + 1) / (len(labels) + 2)
            gibberish = np.eye(vectors.shape[1])[[-1] * neighbours]
            vectors, labels = np.vstack((vectors, gibberish)), np.append(
                labels, [0] * neighbours
            )
            scores = [
                knn_vote(
                    latent_vectors(terms, projection) @ vectors.T,
                    labels,
                    neighbours,
                    prior,
                )
                * terms.any(axis=1)
                for terms in term_vectors(texts, lexicon)
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality(text)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per ``word``, and good documents per letter bigram (``pair``)."""
    for batch in split_batches(batches):
        words = split_on_whitespace(batch["text"])
        encoded = _bare(words.vocabulary).dictionary_encode()
        postings = np.unique(
            words.owners << 32 | encoded.indices.to_numpy()[words.codes]
        )
        doc_idx, word_idx = np.divmod(postings, 2**32)
        counts = np.bincount(word_idx)
        yield pa.record_batch(
            [encoded.dictionary, pa.nulls(len(counts)), counts], _COUNTS_SCHEMA
        )

        bigrams, offsets = _letter_bigrams(encoded.dictionary)
        lengths = np.diff(offsets)[word_idx] * (batch["label"].to_numpy() == 1)[doc_idx]
        postings = np.unique(
            np.repeat(doc_idx, lengths) << 32
            | bigrams[concat_ranges(offsets[word_idx], lengths)]
        )
        bigram_ids, counts = np.unique(postings % 2**32, return_counts=True)
        yield pa.record_batch(
            [pa.nulls(len(counts)), bigram_ids, counts], _COUNTS_SCHEMA
        )


def _build_lexicon(sample: DataFrame) -> Lexicon:
    """Build the sample's lexicon. With no good documents, every letter bigram counts as known."""
    counts = sample.mapInArrow(
        _count_document_frequencies, from_arrow_schema(_COUNTS_SCHEMA)
    )
    counts = materialize(
        counts.groupBy("word", "pair").agg(F.sum("n").alias("n")), "lexicon"
    )
    words = (
        counts.where(isnotnull("word"))
        .orderBy(desc("n"), "word")
        .limit(_WORD_TERMS - 1)
    )
    num_good = sample.where(col("label") == 1).count()
    bigrams = counts.where(
        isnotnull("pair") & (col("n") > _MIN_BIGRAM_FREQUENCY * num_good)
    )
    is_known = np.full(_NUM_BIGRAMS, not num_good)
    is_known[[row.pair for row in bigrams.collect()]] = True
    return Lexicon([row.word for row in words.collect()], is_known)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, dimensions: int = 32
) -> QualityModel:
    """Train the model on at most ``max_rows`` documents with a ``label``, where 1 means good.

    ``max_rows`` and ``dimensions`` bound the broadcast size, 2 MB by default. Null labels are
    ignored, rows are deduplicated, and conflicting labels resolve to 1.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, max_rows), "quality-sample"
    )
    lexicon = _build_lexicon(sample)

    @arrow_udf("binary")
    def serialize_terms(texts: pa.Array) -> pa.Array:
        rows = (row for block in term_vectors(texts, lexicon) for row in block)
        return pa.array((row.astype("<f4").tobytes() for row in rows), pa.binary())

    table = sample.select(
        "doc_id", "label", serialize_terms("text").alias("terms")
    ).toArrow()
    table = table.sort_by("doc_id")
    features = np.frombuffer(b"".join(table["terms"].to_pylist()), "<f4").reshape(
        -1, NUM_TERMS + 1
    )
    terms = features[:, :NUM_TERMS]

    idf = np.log((len(terms) + 1) / (np.count_nonzero(terms, axis=0) + 1)) + 1
    tfidf = _l2_normalize(terms * idf.astype(np.float32))
    # The Gram matrix's eigenvectors are the right singular vectors, in ascending eigenvalue order.
    components = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))[1][
        :, -dimensions:
    ]
    projection = idf[:, None] * components
    payload = (
        projection,
        latent_vectors(features, projection),
        table["label"].to_numpy(),
        lexicon,
    )
    return QualityModel(docs.sparkSession.sparkContext.broadcast(payload))
