"""Score text toxicity with a weighted pattern grammar over clauses.

``toxic_grammar`` defines how context reweights an offence. Offensive words and their weights come
from a lexicon of *cues*: whole words, and stems such as ``idiot*``. A few are built in, and the
rest are learned from labelled documents. Offence weights are summed into a text's log odds, except
for offences mitigated by context, which together contribute at most their maximum weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    struct,
)

from stowline.llm import toxic_grammar as grammar
from stowline.llm.tables import sample_labelled_documents
from stowline.llm.transducers import Acceptor
from stowline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    mix64,
    split_batches,
    split_by_character_class,
    iter_text_slices,
)
from stowline.workspace import materialize

_STOPS = ".!?;\n。"
_QUOTES = '"«»“”„'
_PAUSES = ",:"
_END = -1
_STEM_LENGTHS = range(3, 9)

# Untrained log odds of a text with no offences. One built-in insult on its own raises them to zero.
_PRIOR_LOG_ODDS = -4.0
# Trial weights for candidate cues, and the strength of L2 regularization towards the prior.
_CANDIDATE_WEIGHTS = (1.0, 2.0, 4.0, 8.0)
_SHRINKAGE = 0.05


def _classify_character(character: str) -> int:
    if character.isalpha() or character in "'’":
        return 1
    return 2 if character in _STOPS + _QUOTES + _PAUSES else 0


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Split texts into words and punctuation runs.

    Also returns the vocabulary terms, with apostrophes normalized and trimmed from both ends.
    """
    words = split_by_character_class(texts, _classify_character)
    return words, pc.utf8_trim(pc.replace_substring(words.vocabulary, "’", "'"), "'")


def _extract_cues(terms: pa.Array) -> list[pa.Array]:
    """Return an array of whole-word cues and one per stem length, with nulls where none applies."""
    words = pc.if_else(pc.utf8_is_alpha(terms), terms, None).cast(pa.string())
    lengths = pc.utf8_length(words)
    return [words] + [
        pc.utf8_replace_slice(
            pc.if_else(pc.greater_equal(lengths, n), words, None), n, 2**31, "*"
        )
        for n in _STEM_LENGTHS
    ]


def _index_in(values: pa.Array, value_set: list[str] | pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(value_set, pa.string())).fill_null(-1).to_numpy()
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a lexicon of learned cues. The default uses only built-in words.

    ``weights`` are log odds per occurrence. A cue that also occurs in clean text is more likely to
    appear by chance in a long text, so its weight is divided by ``1 + chance * word_count``.
    """

    cues: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    chances: list[float] = field(default_factory=list)
    bias: float = _PRIOR_LOG_ODDS

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text scores as clean text."""
        acceptor = grammar.build_clause_grammar()

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            evidence = [
                self.evidence(texts[rows], acceptor) for rows in iter_text_slices(texts)
            ]
            return pa.array(_sigmoid(self.bias + np.concatenate(evidence)))

        return toxicity(text)

    def evidence(self, texts: pa.Array, acceptor: Acceptor) -> np.ndarray:
        """Return each text's log odds, excluding the bias.

        This is the sum of its unmitigated offences, or its highest mitigated one if that is larger.
        """
        words, terms = _tokenize(texts)
        symbols = _encode_symbols(terms)[words.codes]
        rows = words.owners
        builtin_weight = max(-self.bias, -_PRIOR_LOG_ODDS)
        cue_weights = self._cue_weights(words, terms, rows)
        insult_weights = np.where(
            symbols == grammar.INSULT,
            np.maximum(cue_weights, builtin_weight),
            cue_weights,
        )

        clause_offsets = np.union1d(np.flatnonzero(symbols == _END), words.bounds)
        offence_positions = np.flatnonzero(
            (insult_weights > 0) | (symbols == grammar.HARM)
        )
        # Each clause starts at the preceding terminator. Use it to carry over an open quotation.
        symbols[(symbols == _END) & _in_quotation(words, terms)] = grammar.QUOTE
        symbols[(symbols == grammar.INSULT) | (symbols == _END)] = grammar.WORD
        unmitigated_sums, max_scores = np.zeros((2, len(texts)))
        for clause in np.unique(
            np.searchsorted(clause_offsets, offence_positions, "right")
        ):
            start, end = clause_offsets[clause - 1], clause_offsets[clause]
            lattice = [
                (
                    [(symbol, 1.0), (grammar.INSULT, weight / builtin_weight)]
                    if weight
                    else [(symbol, 1.0)]
                )
                for symbol, weight in zip(
                    symbols[start:end].tolist(), insult_weights[start:end].tolist()
                )
            ]
            for factor, path_weights in acceptor.paths(lattice).items():
                unmitigated_sums[rows[start]] += (
                    factor * path_weights.total if factor >= 1 else 0
                )
                max_scores[rows[start]] = max(
                    max_scores[rows[start]], factor * path_weights.best
                )
        return builtin_weight * np.maximum(unmitigated_sums, max_scores)

    def _cue_weights(
        self, words: TokenizedTexts, terms: pa.Array, rows: np.ndarray
    ) -> np.ndarray:
        weights = np.array(self.weights)
        chances = np.array(self.chances)
        word_weights = np.zeros(len(words.codes))
        for cues in _extract_cues(terms):
            cue_ids = _index_in(cues, self.cues)[words.codes]
            matches = np.flatnonzero(cue_ids >= 0)
            length_penalty = chances[cue_ids[matches]] * words.counts[rows[matches]]
            word_weights[matches] += weights[cue_ids[matches]] / (1 + length_penalty)
        return word_weights


def _encode_symbols(terms: pa.Array) -> np.ndarray:
    symbols = np.full(len(terms), grammar.WORD, np.int8)
    for symbol, class_words in grammar.WORD_CLASSES.items():
        symbols[_index_in(terms, class_words.split()) >= 0] = symbol
    for symbol, punctuation in (
        (grammar.PAUSE, _PAUSES),
        (grammar.QUOTE, _QUOTES),
        (_END, _STOPS),
    ):
        symbols[np.asarray(pc.match_substring_regex(terms, f"[{punctuation}]"))] = (
            symbol
        )
    return symbols


def _in_quotation(words: TokenizedTexts, terms: pa.Array) -> np.ndarray:
    """Return whether a quotation is open after each word, ignoring any not closed on its line."""
    quote_counts = pc.count_substring_regex(terms, f"[{_QUOTES}]").to_numpy()
    if not quote_counts.any():
        return np.zeros(len(words.codes), bool)
    has_newline = np.asarray(pc.match_substring(terms, "\n"))[words.codes]
    line_offsets = np.union1d(np.flatnonzero(has_newline) + 1, words.bounds)
    running_count = lengths_to_offsets(quote_counts[words.codes])
    start_count, end_count = (
        np.repeat(running_count[offsets], np.diff(line_offsets))
        for offsets in (line_offsets[:-1], line_offsets[1:])
    )
    return ((running_count[1:] - start_count) % 2 == 1) & (
        running_count[1:] < end_count
    )


def _count_cue_matches(
    words: TokenizedTexts, cue_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, cue ids and counts of all matches, sorted by text and cue.

    ``cue_ids`` has one column per vocabulary term.
    """
    word_cue_ids = cue_ids[:, words.codes]
    pairs, counts = np.unique(
        (words.owners << 32 | word_cue_ids)[word_cue_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _compute_cue_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each cue's document frequency, toxic document count and ``usage`` hash per batch.

    The hash fingerprints which documents contain the cue and how often.
    """
    for batch in split_batches(batches):
        words, terms = _tokenize(batch["text"])
        cue_arrays = _extract_cues(terms)
        cues = pa.concat_arrays(cue_arrays).dictionary_encode()
        cue_ids = cues.indices.fill_null(-1).to_numpy().reshape(len(cue_arrays), -1)
        rows, matched_ids, counts = _count_cue_matches(words, cue_ids)
        doc_counts = np.bincount(matched_ids)
        toxic_counts = np.bincount(
            matched_ids[batch["label"].to_numpy()[rows] == 1], minlength=len(doc_counts)
        )
        doc_hashes = mix64(batch["doc_id"].to_numpy().view(np.uint64))
        match_hashes = mix64(doc_hashes[rows] + counts.astype(np.uint64)).view(np.int64)
        usage_hashes = np.zeros(len(doc_counts), np.int64)
        np.bitwise_xor.at(usage_hashes, matched_ids, match_hashes)
        column_names = ["cue", "having", "toxic", "usage"]
        yield pa.record_batch(
            [cues.dictionary, doc_counts, toxic_counts, usage_hashes], column_names
        )


def _find_candidate_cues(sample_df: DataFrame, toxic_rate: float) -> dict[str, int]:
    """Return cues that are strongly overrepresented in toxic documents, most significant first.

    Cues with identical occurrences in the sample are deduplicated to the most specific one, since
    only that one could be learned. Each returned cue maps to the number of cues it represents.
    """
    schema = "cue string, having bigint, toxic bigint, usage bigint"
    batch_stats_df = sample_df.mapInArrow(_compute_cue_stats, schema)
    totals_df = batch_stats_df.groupBy("cue").agg(
        F.sum("having").alias("n"),
        F.sum("toxic").alias("toxic"),
        bit_xor("usage").alias("usage"),
    )
    n_toxic = col("toxic")
    n_clean = col("n") - col("toxic")
    n_docs = col("n")
    significance = n_toxic * F.log(n_toxic / n_docs / toxic_rate) + coalesce(
        n_clean * F.log(n_clean / n_docs / (1 - toxic_rate)), lit(0)
    )
    candidates_df = totals_df.filter(
        (n_toxic >= 2) & (n_toxic / toxic_rate >= 4 * n_clean / (1 - toxic_rate))
    )
    specificity_order = col("cue").endswith("*"), -length("cue"), "cue"
    deduplicated_df = candidates_df.groupBy("n", "toxic", "usage").agg(
        min_by("cue", struct(*specificity_order)).alias("cue"),
        count("*").alias("alike"),
    )
    return dict(
        deduplicated_df.orderBy(-significance, *specificity_order)
        .select("cue", "alike")
        .collect()
    )


def _collect_candidate_counts(sample_df: DataFrame, candidates: list[str]) -> pa.Table:
    """Collect each sampled document's label, word count, matching candidates and match counts."""
    candidate_array = pa.array(candidates, pa.string())

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, terms = _tokenize(batch["text"])
            cue_ids = np.array(
                [_index_in(cues, candidate_array) for cues in _extract_cues(terms)]
            )
            rows, *ids_and_counts = _count_cue_matches(words, cue_ids)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            list_columns = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in ids_and_counts
            ]
            columns = [batch["doc_id"], batch["label"], words.counts, *list_columns]
            yield pa.record_batch(
                columns, ["doc_id", "label", "words", "cues", "counts"]
            )

    schema = (
        "doc_id bigint, label int, words bigint, cues array<int>, counts array<int>"
    )
    return sample_df.mapInArrow(match_candidates, schema).toArrow().sort_by("doc_id")


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit weights by Newton's method with a bounded step. The first feature is the intercept."""
    weights = initial_weights.copy()
    prior = np.append(_PRIOR_LOG_ODDS, np.zeros(len(initial_weights) - 1))
    for _ in range(50):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probabilities) - _SHRINKAGE * (
            weights - prior
        )
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + _SHRINKAGE * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _select_cues(match_table: pa.Table, candidates: dict[str, int]) -> ToxicityModel:
    """Fit a model by greedy forward selection, stopping when no cue significantly reduces the loss.

    This excludes words that merely co-occur with an insult. Each cue must reduce the loss over
    n labels by at least log n, so at most n / log2(n) cues are selected.
    """
    labels = match_table["label"].to_numpy()
    word_counts = match_table["words"].to_numpy()
    cue_ids, counts = (
        pc.list_flatten(match_table[name]).to_numpy() for name in ("cues", "counts")
    )
    rows = np.repeat(
        np.arange(len(match_table)),
        pc.list_value_length(match_table["cues"]).to_numpy(),
    )

    def sum_by_cue(values: np.ndarray) -> np.ndarray:
        return np.bincount(cue_ids, values, len(candidates))

    background_rates = sum_by_cue(counts * (1 - labels[rows])) / max(
        1, word_counts[labels == 0].sum()
    )
    toxic_match_rates = np.maximum(sum_by_cue(counts * labels[rows]), 1) / len(labels)
    chances = background_rates / toxic_match_rates
    scaled_counts = counts / (1 + chances[cue_ids] * word_counts[rows])

    sign = 1 - 2 * labels[rows]
    selected = []
    features = np.ones((len(labels), 1))
    weights = _fit_logistic_regression(features, labels, np.array([_PRIOR_LOG_ODDS]))
    min_gain = log(len(labels)) + log(max(1, sum(candidates.values()))) / 2
    while len(selected) < len(candidates):
        log_odds = (features @ weights)[rows]
        losses = [
            np.logaddexp(0, sign * (log_odds + trial_weight * scaled_counts))
            for trial_weight in (0, *_CANDIDATE_WEIGHTS)
        ]
        gains = np.max([sum_by_cue(losses[0] - loss) for loss in losses[1:]], axis=0)
        gains[selected] = 0
        if gains.max() < min_gain:
            break
        selected.append(int(gains.argmax()))
        new_feature = np.bincount(
            rows, scaled_counts * (cue_ids == selected[-1]), len(labels)
        )
        features = np.column_stack((features, new_feature))
        weights = _fit_logistic_regression(features, labels, np.append(weights, 0))
    positive_cues = [
        (cue_id, weight)
        for cue_id, weight in zip(selected, weights[1:].tolist())
        if weight > 0
    ]
    cue_names = list(candidates)
    return ToxicityModel(
        [cue_names[cue_id] for cue_id, _ in positive_cues],
        [weight for _, weight in positive_cues],
        [float(chances[cue_id]) for cue_id, _ in positive_cues],
        float(weights[0]),
    )


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` labelled documents, where ``label`` is 1 for toxic.

    Null labels are ignored, duplicate rows count once, and conflicting labels resolve to 1.
    If the sample lacks either class, the model uses only the built-in lexicon.
    """
    sample_df = materialize(
        sample_labelled_documents(docs_df, labels_df, max_rows), "toxicity-sample"
    )
    toxic_rate = sample_df.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return ToxicityModel()
    candidates = _find_candidate_cues(sample_df, toxic_rate)
    return _select_cues(
        _collect_candidate_counts(sample_df, list(candidates)), candidates
    )
