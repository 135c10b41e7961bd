"""Language identification for texts that may switch language.

A word is a run of letters of one script, and only languages that used that script in training are
candidates for it. Each candidate scores the word by its character n-grams. The Viterbi algorithm
then labels all words of a text at once, with a penalty for each language switch, so that a single
foreign-looking word does not start a span but a foreign sentence does.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    create_map,
    desc,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from stowline.llm.tables import select_texts
from stowline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    to_code_points,
    hash_strings,
    map_characters,
    concat_ranges,
    split_batches,
    split_by_character_class,
    iter_text_slices,
)
from stowline.operators.skew import top_n_per_key

UNDETERMINED = "und"

# The main Unicode blocks of each script. All remaining letters share one catch-all script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(SCRIPTS) + 1

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# A language uses a script if more than this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
# Per-word penalties in nats: the cap for a candidate language, and the value for a non-candidate.
_STRONGEST_WORD, _RULED_OUT = 6.0, 1000.0
# The score matrix grows with words times languages, so slices shrink as languages are added.
_SLICE_BYTES_TIMES_LANGUAGES = 10 * 1024**2

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start bigint, end bigint, lang string>>"


def script_of(character: str) -> int:
    """Return the 1-based script id of a letter or mark, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        if any(first <= ord(character) <= last for first, last in blocks):
            return script_id
    return _OTHER_SCRIPT if character.isalpha() else 0


class _VocabularyFeatures:
    """The script, letter count and hashed features of each word in a vocabulary."""

    def __init__(self, vocabulary: pa.Array) -> None:
        code_points, offsets = to_code_points(vocabulary)
        self.lengths = np.diff(offsets)
        self.scripts = map_characters(code_points[offsets[:-1]], script_of, np.uint8)
        self.letters = np.diff(
            lengths_to_offsets(map_characters(code_points, str.isalpha, bool))[offsets]
        )
        self._vocabulary = vocabulary
        # Pad words with a space on each side so that n-grams capture word boundaries.
        self._padded = np.insert(code_points, offsets, ord(" "))
        self._starts = offsets[:-1] + np.arange(len(vocabulary))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature ids and per-word counts, for whole words and then each n-gram length."""
        word_features = hash_strings(self._vocabulary) % _NUM_FEATURES
        yield word_features.astype(np.intp), np.ones_like(self.lengths)
        hashes = np.zeros(len(self._padded) + 1, np.uint32)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] + self._padded[length - 1 :]) * np.uint32(0x9E3779B1)
            counts = np.maximum(self.lengths + 3 - length, 0)
            ngram_features = hashes[concat_ranges(self._starts, counts)] >> (
                32 - _FEATURE_BITS
            )
            yield ngram_features.astype(np.intp), counts


def viterbi_decode(
    scores: np.ndarray, words: TokenizedTexts, penalty: float
) -> np.ndarray:
    """Return each word's state on the best path, given scores by state and vocabulary entry.

    All texts are decoded together, longest first, so that each time step is vectorized.
    """
    counts = words.counts
    length_ranks = np.argsort(np.argsort(-counts, kind="stable"))
    time_steps = concat_ranges(np.zeros_like(counts), counts)
    offsets = lengths_to_offsets(np.bincount(time_steps))
    positions = offsets[time_steps] + np.repeat(length_ranks, counts)
    codes = np.empty_like(words.codes)
    codes[positions] = words.codes
    offsets = offsets.tolist()

    # Score of the best path into each state, relative to the best path overall.
    path_scores = scores.take(codes, axis=1)
    for t in range(len(offsets) - 1):
        current = path_scores[:, offsets[t] : offsets[t + 1]]
        if t:
            current += np.maximum(
                path_scores[:, offsets[t - 1] : offsets[t - 1] + current.shape[1]],
                -penalty,
            )
        current -= np.maximum.reduce(current)

    states = path_scores.argmax(axis=0)
    keeps_state = path_scores >= -penalty
    columns = np.arange(len(codes))
    for t in range(len(offsets) - 2, 0, -1):
        next_states = states[offsets[t] : offsets[t + 1]]
        prev_step = slice(offsets[t - 1], offsets[t - 1] + len(next_states))
        np.copyto(
            states[prev_step],
            next_states,
            where=keeps_state[next_states, columns[prev_step]],
        )
    return states[positions]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature log probabilities and script usage."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 15.0) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans``, with span offsets in code points.

        ``lang`` is the language whose spans contain the most letters. ``score`` is their fraction of
        all letters, times the posterior probability of that language for those spans. A text that is
        null or has no letters is ``und`` with score 0, as is any text if no language was learned.
        Ties go to the earlier of ``languages``, which ``train_language_model`` orders by document
        count. A text in scripts that no language uses therefore gets the first, with score 0.
        """
        slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(4, len(self.languages))

        @arrow_udf(_RESULT_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, slice_bytes)
            return pa.concat_arrays(
                [self.label(texts[rows], switch_penalty) for rows in slices]
            )

        return identify_language(text)

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Compute the result of ``identify`` for one Arrow batch inside a task."""
        words = split_by_character_class(texts, script_of)
        vocab = _VocabularyFeatures(words.vocabulary)
        scores = self._word_scores(vocab)
        states = viterbi_decode(scores, words, switch_penalty)
        row_indices = words.owners
        num_rows = len(texts)

        letter_counts = np.bincount(row_indices, vocab.letters[words.codes], num_rows)
        is_known_script = self.uses_script.any(axis=0)[vocab.scripts]
        known_letters = (vocab.letters * is_known_script)[words.codes]
        letters_by_lang = np.bincount(
            states * num_rows + row_indices, known_letters, len(scores) * num_rows
        )
        letters_by_lang = letters_by_lang.reshape(len(scores), num_rows)
        top_lang = letters_by_lang.argmax(axis=0)
        is_top_lang = states == top_lang[row_indices]
        top_rows = row_indices[is_top_lang]
        top_codes = words.codes[is_top_lang]
        log_likelihoods = np.array(
            [np.bincount(top_rows, row[top_codes], num_rows) for row in scores]
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        confidence = likelihoods[top_lang, np.arange(num_rows)] / likelihoods.sum(
            axis=0
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        columns = [
            labels.take(np.where(letter_counts > 0, top_lang, len(self.languages))),
            pa.array(
                confidence * letters_by_lang.max(axis=0) / np.maximum(letter_counts, 1)
            ),
            _build_spans(words, vocab.lengths, states, labels),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])

    def _word_scores(self, vocab: _VocabularyFeatures) -> np.ndarray:
        """Return log likelihoods by language and vocabulary entry, relative to the best candidate."""
        scores = np.zeros((len(self.languages), len(vocab.lengths)), np.float32)
        is_candidate = self.uses_script[:, vocab.scripts]
        for features, counts in vocab.features():
            word_indices = np.flatnonzero(counts)
            starts = lengths_to_offsets(counts)[word_indices]
            for language in np.flatnonzero(is_candidate.any(axis=1)):
                log_probs = self.log_probabilities[language].take(features)
                scores[language, word_indices] += np.add.reduceat(log_probs, starts)
        # Each letter appears in n-grams of every length, so normalize to avoid overcounting it.
        scores /= _MAX_NGRAM_LENGTH
        is_candidate |= ~is_candidate.any(axis=0)
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=0)
        return np.where(is_candidate, np.maximum(scores, -_STRONGEST_WORD), -_RULED_OUT)


def _build_spans(
    words: TokenizedTexts, lengths: np.ndarray, states: np.ndarray, labels: pa.Array
) -> pa.Array:
    is_boundary = np.ones(len(states) + 1, bool)
    is_boundary[1:-1] = states[1:] != states[:-1]
    is_boundary[words.bounds] = True
    first_words = np.flatnonzero(is_boundary[:-1])
    last_words = np.flatnonzero(is_boundary[1:])
    ends = words.starts[last_words] + lengths[words.codes[last_words]]
    fields = [
        pa.array(words.starts[first_words]),
        pa.array(ends),
        labels.take(states[first_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language. Letter counts per script use the ids after the features."""
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + _OTHER_SCRIPT + 1, np.int64))
    for batch in split_batches(batches):
        for lang in pc.unique(batch["lang"]):
            words = split_by_character_class(
                batch["text"].filter(pc.equal(batch["lang"], lang)), script_of
            )
            vocab = _VocabularyFeatures(words.vocabulary)
            word_counts = np.bincount(words.codes)
            total = totals[lang.as_py()]
            for features, counts in vocab.features():
                np.add.at(total, features, np.repeat(word_counts, counts))
            np.add.at(total[_NUM_FEATURES:], vocab.scripts, word_counts * vocab.letters)
    column_names = ["lang", "feature", "n"]
    for lang, total in totals.items():
        feature_ids = np.flatnonzero(total)
        yield pa.record_batch(
            [pa.repeat(lang, len(feature_ids)), feature_ids, total[feature_ids]],
            column_names,
        )


def train_language_model(
    docs: DataFrame, docs_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows without a ``lang`` are ignored.

    Every language, however rare, is trained on at most ``docs_per_language`` whole texts, sampled
    by id hash. Duplicate rows are counted each time they occur, like copies under another id.
    The model takes 1 MiB per language.
    """
    texts = select_texts(docs, "lang").dropna(subset="lang")
    counts_by_lang = texts.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(counts_by_lang.collect()) or {UNDETERMINED: 1}
    # Downsample each language to twice its sample size first, so a common one cannot skew a task.
    doc_count = try_element_at(
        create_map(*map(lit, chain(*doc_counts.items()))), "lang"
    )
    downsampled = texts.filter(
        pmod(xxhash64("doc_id"), doc_count) < 2 * docs_per_language
    )
    sample = top_n_per_key(
        downsampled, ["lang"], [xxhash64("doc_id"), "doc_id"], docs_per_language
    )
    # Use a few partitions per language, so that a task need not keep counts for all languages.
    sample = sample.repartition("lang", pmod(xxhash64("doc_id"), lit(64)))
    partial_counts = sample.mapInArrow(
        _count_features, "lang string, feature bigint, n bigint"
    )
    table = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = list(doc_counts)
    counts = np.zeros((len(languages), _NUM_FEATURES + _OTHER_SCRIPT + 1), np.float32)
    lang_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    counts[lang_indices, table["feature"].to_numpy()] = table["n"].to_numpy()
    feature_counts = counts[:, :_NUM_FEATURES]
    letter_counts = counts[:, _NUM_FEATURES:]
    totals = np.maximum(feature_counts.sum(axis=1, keepdims=True), 1)
    # Smooth all languages by the same constant, so that unseen features do not favour rare ones.
    smoothing = 0.5 / np.median(totals)
    uses_script = letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages, np.log(feature_counts / totals + smoothing), uses_script
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that are mostly in one known language, with all their columns."""
    return docs.filter(model.identify("text")["score"] >= min_score)
