"""Vectorised tokenisation and hashing of words and shingles, without creating a Python object for each."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillsight.llm.arrays import (
    GOLDEN,
    mix64,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
)
from tillsight.llm.batches import to_byte_buffer

WHITE_SPACE = b" \t\n\v\f\r"
MAX_CACHE_WORDS = 600_000
MAX_CACHE_BYTES = 32 << 20


class Words(NamedTuple):
    """All words of a batch in order. Those of text ``i`` lie between ``offsets[i]`` and ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts at ASCII separators. Words get 64-bit hashes that ignore ASCII case."""
    data, text_offsets = to_byte_buffer(texts)
    in_word = np.append(~is_one_of(data, separators), False)
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return Words(
        _hash_slices(data, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def stem_hashes(texts: pa.Array, words: Words, n_bytes: int) -> np.ndarray:
    """Hash the first ``n_bytes`` of each word. The hashes differ from those of whole words and other stem lengths."""
    return (
        _hash_slices(
            to_byte_buffer(texts)[0],
            words.starts,
            np.minimum(words.ends, words.starts + n_bytes),
        )
        + n_bytes
    )


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices as the sum of their eight-byte chunks, each mixed with its distance from the end."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = counts_to_offsets(chunk_counts)
    positions = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    )
    remaining = (np.repeat(ends, chunk_counts) - positions).view(np.uint64)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    chunks = sliding_uint64(lowercased)[positions] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(chunks ^ (remaining * GOLDEN)))]
    )
    return np.diff(prefix_sums[chunk_offsets])


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all ``width``-word shingles and per-text offsets. A shorter text with words is one shingle."""
    word_counts = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * GOLDEN + padded[step : step - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), counts_to_offsets(shingle_counts)


class WordCache:
    """A bounded cache for the results of an expensive per-word function.

    When full, it evicts the most recently added words, since frequent words tend to appear early.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity: int = MAX_CACHE_WORDS
    ) -> None:
        self._function = function
        self._capacity = capacity
        self._places: dict[bytes, int] = {}
        self._results = function(pa.array([], pa.large_binary()))

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing it on a cache miss."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._places.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._results) + np.arange(len(misses))
        self._results = pa.concat_arrays(
            [self._results, self._function(encoded.dictionary.take(misses))]
        )
        self._places.update(zip(distinct_words[misses], cache_idx[misses].tolist()))
        results = self._results.take(cache_idx).take(encoded.indices)
        while len(self) > self._capacity or self._results.nbytes > MAX_CACHE_BYTES:
            self._results = self._results[: len(self) * 7 // 8]
            while len(self._places) > len(self._results):
                self._places.popitem()
        return results

    def __len__(self) -> int:
        return len(self._results)
