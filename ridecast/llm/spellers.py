"""Adapters for lossless tokenizers, whose tokens decode to the exact input bytes, with a word-level cache."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from ridecast.llm.batches import (
    binary_column,
    list_column,
    list_values,
    numbers,
    lengths_to_offsets,
    raw_bytes,
    run_starts,
    run_bounds,
)

_IDS = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 48 << 20
_CACHED_TEXT_BYTES = 128 << 10
_WORDS_PER_CALL = 1000
_SPACE = ord(" ")
_PIECE_SPACE = "▁"


def byte_alphabet() -> list[str]:
    """Return the byte-level vocabulary character for each byte: itself if visible, otherwise one from U+0100 up."""
    remapped = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


class TokenizerAdapter(Protocol):
    """Common interface for lossless tokenizers.

    ``spellings`` maps each token id to its bytes. If ``by_word`` is true, no token spans a word and the space after it.
    """

    spellings: pa.Array
    by_word: bool

    def encode(self, texts: list[str]) -> pa.Array:
        """Return the token ids of each text, treating special token strings as plain text.

        Each text must start with a space followed by at least one more character.
        """


class ByteLevelAdapter:
    """Adapter for a byte-level BPE tokenizer loaded from a ``tokenizers`` file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError(
                f"{path} is no plain byte-level tokenizer, so its tokens do not spell their input"
            )
        char_to_byte = {
            character: bytes([byte]) for byte, character in enumerate(byte_alphabet())
        }
        vocab = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            b"".join(char_to_byte.get(c, c.encode()) for c in token or "")
            for token in vocab
        )
        self.by_word = pre_tokenizer.use_regex

    def encode(self, texts: list[str]) -> pa.Array:
        # Set on every call because this flag is lost when the tokenizer is serialized to an executor.
        self._tokenizer.encode_special_tokens = True
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return list_column(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


class SentencePieceAdapter:
    """Adapter for a SentencePiece model that adds its own leading space to every text."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
        vocab_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(piece_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for piece_id, piece in pieces
        ]
        self.spellings = pa.array(vocab_bytes)
        self.by_word = not any(
            b" " in token_bytes.lstrip(b" ") for token_bytes in vocab_bytes
        )

    def encode(self, texts: list[str]) -> pa.Array:
        return pa.array(
            self._model.encode([text[1:] for text in texts], num_threads=1), _IDS
        )


def load_tokenizer_adapter(path: str) -> TokenizerAdapter:
    """Load a tokenizer from a ``.json`` or ``.model`` file."""
    return (
        ByteLevelAdapter(path) if path.endswith(".json") else SentencePieceAdapter(path)
    )


class Tokens(NamedTuple):
    """A tokenized batch: flattened token ``ids``, their ``widths`` in bytes, and per-text ``offsets`` into both."""

    ids: np.ndarray
    widths: np.ndarray
    offsets: np.ndarray

    def only(self, text_mask: np.ndarray) -> Tokens:
        """Keep the tokens of the texts selected by ``text_mask``, leaving the other texts empty."""
        if text_mask.all():
            return self
        lengths = np.diff(self.offsets)
        token_mask = text_mask.repeat(lengths)
        return Tokens(
            self.ids[token_mask],
            self.widths[token_mask],
            lengths_to_offsets(lengths * text_mask),
        )


class MultiTokenizer:
    """Applies several tokenizers to the same texts, encoding each distinct word once per tokenizer.

    Broadcast the instance so that each Python worker reuses its size-limited word cache across tasks.
    """

    def __init__(self, adapters: Sequence[TokenizerAdapter]):
        self.spellers = adapters
        self._words = pa.array([], pa.binary())
        self._ids = [pa.array([], _IDS) for _ in adapters]

    def encode(self, texts: pa.Array) -> Iterator[list[Tokens]]:
        """Prefix each binary text with a space and yield every tokenizer's tokens in small batches.

        A text gets no tokens if it is null or empty, or if it does not round-trip through all of the tokenizers.
        """
        prefixed = pc.binary_join_element_wise(b"", texts, b" ")
        prefixed = pc.if_else(pc.equal(prefixed, b" "), b"", prefixed).fill_null(b"")
        data, offsets = raw_bytes(prefixed)
        by_word = all(adapter.by_word for adapter in self.spellers)
        bounds = _word_bounds(data, offsets) if by_word else np.unique(offsets)
        dict_encoded = binary_column(data, bounds).dictionary_encode()
        text_offsets = bounds.searchsorted(offsets)
        lookups = self._look_up(dict_encoded.dictionary)
        words = list_column(dict_encoded.indices, text_offsets)
        for start, stop in run_bounds(offsets[:-1] // _CACHED_TEXT_BYTES):
            yield self._assemble(prefixed[start:stop], words[start:stop], lookups)

    def cut(self, text: pa.Array, size: int) -> pa.Array:
        """Split one binary text into chunks of about ``size`` bytes without changing its tokenization.

        Each chunk omits its leading space, which :meth:`encode` adds back.
        """
        data, offsets = raw_bytes(pc.binary_join_element_wise(b"", text, b" "))
        bounds = (
            _word_bounds(data, offsets)
            if all(adapter.by_word for adapter in self.spellers)
            else offsets
        )
        chunk_starts = bounds[:-1][run_starts(bounds[:-1] // size)]
        return pc.binary_slice(
            binary_column(data, np.append(chunk_starts, len(data))), 1, len(data)
        )

    def _assemble(
        self, texts: pa.Array, words: pa.Array, lookups: Sequence[pa.Array]
    ) -> list[Tokens]:
        """Build the tokens for ``texts``, whose ``words`` index into each tokenizer's token id lists in ``lookups``."""
        (word_indices, text_offsets), results, is_lossless = (
            list_values(words),
            [],
            np.ones(len(texts), bool),
        )
        for adapter, lookup in zip(self.spellers, lookups):
            ids, word_offsets = list_values(lookup.take(word_indices))
            decoded, byte_offsets = raw_bytes(adapter.spellings.take(ids))
            results.append(
                Tokens(
                    numbers(ids),
                    np.diff(byte_offsets).astype(np.int32),
                    word_offsets[text_offsets],
                )
            )
            is_lossless &= numbers(
                pc.equal(
                    binary_column(decoded, byte_offsets[results[-1].offsets]), texts
                )
            )
        return [tokens.only(is_lossless) for tokens in results]

    def _look_up(self, distinct_words: pa.Array) -> list[pa.Array]:
        input_indices = numbers(pc.index_in(self._words, distinct_words).fill_null(-1))
        slots = np.full(len(distinct_words), -1)
        slots[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        misses = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))

        words = [word.decode(errors="replace") for word in numbers(misses)]
        batches = [
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = [
            pa.concat_arrays([cached, *map(adapter.encode, batches)])
            for adapter, cached in zip(self.spellers, self._ids)
        ]
        if (
            self._words.nbytes + sum(cached.nbytes for cached in self._ids)
            < _MAX_CACHE_BYTES
        ):
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return [lookup.take(slots) for lookup in ids]


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    These are the text boundaries, plus each space that follows a visible one- or two-byte character and is not the
    last byte of its text.
    """
    spaces = np.flatnonzero(data == _SPACE)
    last, lead = data[spaces - 1], data[spaces - 2]
    # All two-byte UTF-8 whitespace characters have the lead byte 0xC2.
    after_visible = ((last > _SPACE) & (last < 0x7F)) | (
        (lead > 0xC2) & (lead < 0xE0) & (last >= 0x80)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[spaces[after_visible & ~is_boundary[spaces + 1]]] = True
    return np.flatnonzero(is_boundary)
