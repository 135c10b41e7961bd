"""Dictionary-encoded tokenization, so tasks use arrays and process each distinct token once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tokenizing uses about 20x the text size in memory, so tasks process slices of this size.
SLICE_BYTES = 3 * 512 * 1024

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, end)
    # Workers are reused across tasks and would otherwise hold their peak memory in later stages.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each ``text`` column holds about ``target_bytes``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded tokens of a batch of texts, in order.

    The tokens of text ``i`` span ``bounds[i]:bounds[i + 1]``. Token ``j`` has the value
    ``vocabulary[codes[j]]`` and begins at offset ``starts[j]`` in its text, in code units.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the offsets of the texts."""
    code_points = np.frombuffer(
        str(to_raw_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def map_characters(
    code_points: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling ``function`` once per distinct character."""
    lookup_table = np.zeros(max(128, int(code_points.max(initial=0)) + 1), dtype)
    for code_point in (
        *range(128),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ):
        lookup_table[code_point] = function(chr(code_point))
    return lookup_table.take(code_points)


def tokenize_runs(
    units: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    """Tokenize into runs of code units of the same nonzero class. The vocabulary is raw bytes."""
    is_boundary = np.ones(len(units) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    in_token = classes.astype(bool)
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    lengths = np.flatnonzero(is_boundary[1:] & in_token) + 1 - starts
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * units.itemsize),
        pa.py_buffer(units[in_token]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    starts -= np.repeat(text_offsets[:-1], np.diff(bounds))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into matches of ``WORD_PATTERN``. Start offsets are in bytes."""
    data, text_offsets = to_raw_bytes(texts)
    tokens = tokenize_runs(data, ~is_space(data), text_offsets)
    return replace(tokens, vocabulary=tokens.vocabulary.view(pa.large_string()))


def split_by_character_class(
    texts: pa.Array, classify: Callable[[str], int]
) -> TokenizedTexts:
    """Tokenize into lowercased runs of one class. Class 0 delimits; offsets are in characters."""
    code_points, text_offsets = to_code_points(texts)
    lowercased = map_characters(
        code_points, lambda character: ord(character.lower()[0]), np.uint32
    )
    tokens = tokenize_runs(
        lowercased, map_characters(code_points, classify, np.uint8), text_offsets
    )
    data, offsets = to_raw_bytes(tokens.vocabulary)
    decoded = str(data.data, "utf-32-le")
    vocabulary = [
        decoded[start:end] for start, end in pairwise((offsets // 4).tolist())
    ]
    return replace(tokens, vocabulary=pa.array(vocabulary, pa.large_string()))
