"""Batch tokenization that calls the tokenizer once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridecast.llm.batches import (
    binary_column,
    list_column,
    list_values,
    numbers,
    lengths_to_offsets,
    raw_bytes,
)
from ridecast.llm.words import split_words

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 1000
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = rf"^[A-Za-z\x{{C0}}-\x{{D6}}\x{{D8}}-\x{{F6}}\x{{F8}}-\x{{FF}}]+[{_TRAILING_PUNCTUATION}]*$"
_PROBE_TEXT = "  It's one,\ttwo;\n\nand: 34\r\nMORE!? \x0b\x0c Étranges Wörter... "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """A tokenizer with a size-limited cache of token ids per word.

    Broadcast the encoder so that each Python worker reuses its copy, and its cache, across tasks. Falls back to
    encoding whole texts if the tokenizer is sensitive to whitespace or case, or merges trailing punctuation into words.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, without special tokens, and each text's offset into them."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids, offsets = list_values(pa.array(encoded, self._ids.type))
        return ids.to_numpy(), offsets

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts)
        encoded_words = words.dictionary_encode()
        word_parts = _split_trailing_punctuation(
            encoded_words.dictionary
        ).dictionary_encode()
        ids, part_offsets = list_values(
            self._look_up(word_parts.dictionary).take(word_parts.indices)
        )
        ids, word_offsets = list_values(
            list_column(ids, part_offsets[::2]).take(encoded_words.indices)
        )
        return ids.to_numpy(), word_offsets[offsets]

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        # Build the hash table on the batch's words and probe it with the cached words to keep the table small.
        batch_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        slots = np.full(len(unique_words), -1)
        slots[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        # Normalization and pre-tokenization take half of the tokenizer's time and are no-ops for a-z words.
        is_lower = numbers(
            pc.and_(pc.ascii_is_alpha(unique_words), pc.ascii_is_lower(unique_words))
        )
        fast_path = np.flatnonzero((slots < 0) & is_lower)
        slow_path = np.flatnonzero((slots < 0) & ~is_lower)
        misses = unique_words.take(np.append(fast_path, slow_path))
        slots[np.append(fast_path, slow_path)] = len(self._words) + np.arange(
            len(misses)
        )

        fast_ids = _encode_words(
            Tokenizer(self._tokenizer.model), misses[: len(fast_path)]
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *fast_ids,
                *_encode_words(self._tokenizer, misses[len(fast_path) :]),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(slots)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
        yield list_column(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split words into (stem, punctuation) pairs. Only plain words are split and lowercased, to deduplicate variants."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    data, offsets = raw_bytes(pc.if_else(is_plain, pc.ascii_lower(words), words))
    stem_lengths = pc.binary_length(
        pc.if_else(is_plain, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words)
    )
    part_offsets = offsets.repeat(2)[:-1]
    part_offsets[1::2] += stem_lengths.to_numpy()
    return binary_column(data, part_offsets).view(pa.string())
