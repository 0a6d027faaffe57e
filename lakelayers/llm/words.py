"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length sequence per text, stored as flat `values` with offsets in `bounds`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def where(self, mask: np.ndarray) -> RaggedArray:
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.bounds)
        return RaggedArray(self.values[mask], self.bounds - dropped_before)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on whitespace and return the vocabulary and each text's indices into it.

    Dictionary encoding lets per-word operations run once for each distinct word in a batch. Nulls
    are treated as empty strings.
    """
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    return encoded.dictionary, _drop_empty_words(encoded.dictionary, word_ids)


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> RaggedArray:
    """Normalize and hash each text's words, dropping any that are empty after normalization."""
    vocabulary, word_ids = split_words(texts)
    vocabulary = normalize(vocabulary)
    word_ids = _drop_empty_words(vocabulary, word_ids)
    return RaggedArray(hash_strings(vocabulary)[word_ids.values], word_ids.bounds)


def lower_case(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(words)


def letters_and_digits(words: pa.Array) -> pa.Array:
    """Lowercase words and strip punctuation and symbols."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def compute_rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Compute a hash for each sliding window of `n` words."""
    num_ngrams = max(len(words) - n + 1, 0)
    hashes = words[:num_ngrams].copy()
    for offset in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += words[offset : offset + num_ngrams]
    return hashes


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Hash each text's n-grams in order. A non-empty text under `n` words is hashed as a whole."""
    lengths = words.lengths()
    starts, ends = words.bounds[:-1], words.bounds[1:]
    hashes = compute_rolling_hashes(np.r_[words.values, np.zeros(n - 1, np.uint64)], n)
    for text_index in np.flatnonzero((lengths > 0) & (lengths < n)):
        hashes[starts[text_index]] = compute_rolling_hashes(
            words[text_index], lengths[text_index]
        )[0]
    mask = np.ones(len(hashes), bool)
    for offset_from_end in range(1, n):
        mask[ends[lengths > offset_from_end] - offset_from_end] = False
    return RaggedArray(hashes, words.bounds).where(mask)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Like `np.unique`, but several times faster on hashes."""
    sorted_values = np.sort(values)
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[mask]


def _drop_empty_words(vocabulary: pa.Array, word_ids: RaggedArray) -> RaggedArray:
    return word_ids.where(
        (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids.values]
    )
