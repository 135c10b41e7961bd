"""Token ids from a file of the ``tokenizers`` library, for use inside tasks."""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from stowline.errors import SettingsError
from stowline.llm.words import (
    lengths_to_offsets,
    is_space,
    concat_ranges,
    to_raw_bytes,
    tokenize_runs,
)

# A task forgets the words it has encoded once it knows this many.
_WORD_CACHE_SIZE = 1_000_000

# A call to the library costs as much as a word, so new words are joined into lines of this many.
_WORDS_PER_LINE = 400

# The small letters of the Latin, Greek and Cyrillic alphabets, with and without accents.
PLAIN_LETTERS = "".join(
    c for c in map(chr, range(0x500)) if unicodedata.category(c) == "Ll"
)

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# Case, every kind of white space, and marks that end a word, join two or stand alone.
_PROBE_TEXT = " The  QUICK fox,\tit's said.\r\n\nJumps ,\v3.5 m... (Über)\fétang. "
_PROBE_TEXT += " ".join(f"on{mark}to{mark}{mark}" for mark in string.punctuation)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and the id that ends each document. It travels to tasks as text."""

    definition: str
    end_id: int
    id_bytes: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Vocabulary:
        """Read a tokenizer on this machine; executors need no copy of the file."""
        definition = Path(path).read_text(encoding="utf-8")
        largest = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, 2 if largest < 2**16 else 4)


def _normalize_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with A-Z in lower case, and kinds that change at punctuation after a letter."""
    following = np.append(data[1:], np.uint8(0x20))[: len(data)]
    # Combining marks start at byte 0xCC. A letter before one keeps its case, because the two
    # cases may compose differently.
    data = data | (
        ((data >= 0x41) & (data <= 0x5A) & (following < 0xCC)).view(np.uint8) << 5
    )
    closes = _IS_PUNCTUATION.take(data)
    closes[1:] &= (data[:-1] >= 0x61) & (data[:-1] <= 0x7A)
    return data, (~is_space(data)).view(np.uint8) << np.logical_xor.accumulate(closes)


def _encode_words(
    tokenizer: Tokenizer, words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some words, and how many each has, told by the offsets of the tokens."""
    encoded = tokenizer.encode(" ".join(words), add_special_tokens=False)
    places = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
    edges = lengths_to_offsets([len(word) + 1 for word in words])
    return np.array(encoded.ids, "<u4"), np.diff(np.searchsorted(places, edges))


class _PlainWordEncoder:
    """Encodes words of ``PLAIN_LETTERS`` by a tokenizer's model alone, in half the time.

    That is exact if the tokenizer neither changes nor splits such a word, which is tried on every
    letter. A word's ids then run up to the first that marks a word end, so no offsets are needed.
    """

    def __init__(self, tokenizer: Tokenizer, added_tokens: Sequence[str]) -> None:
        self._bare = Tokenizer(tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), as_bytes]
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(steps)
        ids = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(ids.values()) + 1, bool)
        self._ends_word[
            [number for token, number in ids.items() if token.endswith(suffix)]
        ] = True

        probe = [PLAIN_LETTERS, *PLAIN_LETTERS]
        agrees = all(
            map(np.array_equal, self.encode(probe), _encode_words(tokenizer, probe))
        )
        self._is_exact = agrees and not any(map(str.isalpha, added_tokens))

    def covers(self, spellings: pa.Array) -> np.ndarray:
        """Which words may be given to ``encode``."""
        is_plain = pc.match_substring_regex(spellings, f"^[{PLAIN_LETTERS}]+$")
        return is_plain.to_numpy(zero_copy_only=False) & self._is_exact

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, and how many each has."""
        (encoded,) = self._bare.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, "<u4")
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


class Encoder:
    """Encodes batches of texts within one task, without special tokens.

    A tokenizer that marks word ends, ignores case and drops white space gives a word the same ids
    wherever it stands. It is then asked about each different word once, which is several times
    faster. Any other tokenizer is given the whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._end_id = vocabulary.end_id
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        marks_word_ends = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self.word_by_word = marks_word_ends and np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the bounds of the texts."""
        ids, bounds = self._by_word(texts) if self.word_by_word else self._whole(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, "<u4"), *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = to_raw_bytes(texts)
        # Special tokens are matched as they are spelled, so texts that may hold one stay intact.
        lowered = data.tobytes().lower()
        if any(text.encode().lower() in lowered for text in self._special):
            words = tokenize_runs(data, ~is_space(data), text_bounds)
        else:
            words = tokenize_runs(*_normalize_bytes(data), text_bounds)

        entries = self._entries_of(words.vocabulary.view(pa.large_string()))
        starts = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    @cached_property
    def _plain(self) -> _PlainWordEncoder:
        return _PlainWordEncoder(self._tokenizer, self._special)

    def _forget(self) -> None:
        self._entries: dict[str, int] = {}
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _entries_of(self, spellings: pa.Array) -> np.ndarray:
        """Where the ids of these different words are remembered, after encoding the new ones."""
        if len(self._entries) > _WORD_CACHE_SIZE:
            self._forget()
        words = spellings.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, words, repeat(-1)), np.int64, len(words)
        )
        new = np.flatnonzero(entries < 0)
        is_plain = self._plain.covers(spellings.take(new))

        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for places, encode in (
            (new[is_plain], self._plain.encode),
            (new[~is_plain], partial(_encode_words, self._tokenizer)),
        ):
            entries[places] = len(self._entries) + np.arange(len(places))
            self._entries.update(zip(words[places], entries[places].tolist()))
            for first in range(0, len(places), _WORDS_PER_LINE):
                line_ids, line_lengths = encode(
                    words[places[first : first + _WORDS_PER_LINE]]
                )
                ids.append(line_ids)
                lengths.append(line_lengths)
        self._ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return entries


def ids_to_binary(ids: np.ndarray, bounds: np.ndarray, id_bytes: int) -> pa.Array:
    """One value for each run of ids: its ids as little-endian unsigned integers."""
    offsets = (bounds * id_bytes).astype(np.int32)
    data = ids.astype(f"<u{id_bytes}")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
