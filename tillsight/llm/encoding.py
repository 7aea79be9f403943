"""Batch text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from tillsight.llm.batches import from_byte_buffer, to_list_array, to_byte_buffer
from tillsight.llm.words import WHITE_SPACE, WordCache, is_one_of

LETTERS = string.ascii_letters.encode()
PUNCTUATION = b".,;:!?"
# Words never contain whitespace, so a newline token is a safe delimiter when encoding many words as one string.
WORD_END = "\n"
JOINED_WORDS = 512


class TextEncoder:
    """Serializable tokenizer wrapper for Spark tasks. It does not add special tokens.

    Set ``word_by_word`` if the tokenizer discards whitespace and uses no context across whitespace or
    letter-to-punctuation boundaries. Each distinct word is then encoded once and cached.
    """

    def __init__(self, path: str | os.PathLike, word_by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = word_by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._word_by_word:
            tokenizer.add_tokens([AddedToken(WORD_END, normalized=False)])
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        if not self._word_by_word:
            return list(map(self._ids, texts.to_pylist()))
        words, word_offsets = _pretokenize(texts)
        encoded = self._memo.look_up(words)
        return np.split(
            encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[word_offsets[1:-1]]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        chunks = np.array_split(strings, len(strings) // JOINED_WORDS + 1)
        token_ids = np.concatenate(
            [self._ids(WORD_END.join([*chunk, ""])) for chunk in chunks]
        )
        word_ends = np.flatnonzero(token_ids == self._tokenizer.token_to_id(WORD_END))
        return to_list_array(
            np.delete(token_ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and trailing punctuation. Return a flat array and each text's offsets into it."""
    data, byte_offsets = to_byte_buffer(texts)
    is_word = ~is_one_of(data, WHITE_SPACE)
    is_boundary = np.append(True, ~is_word)
    is_boundary[1:-1] |= is_one_of(data[:-1], LETTERS) & is_one_of(
        data[1:], PUNCTUATION
    )
    is_boundary[byte_offsets] = True
    is_word_start = is_word & is_boundary[:-1]
    words = from_byte_buffer(
        data[is_word], np.flatnonzero(np.append(is_word_start[is_word], True))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
