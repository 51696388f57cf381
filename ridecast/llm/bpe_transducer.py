"""BPE tokenizers compiled to deterministic transducers that emit token counts.

A byte-level tokenizer is the composition of two state machines. The pre-tokenizer splits characters into words
following the tokenizer's regex, buffering at most two characters. The merge stage, :mod:`ridecast.llm.bpe_merges`,
buffers the bytes of the current word after its last finalized token boundary. A SentencePiece model does not split
words, so it needs only the merge stage.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, normalizers, pre_tokenizers

from ridecast.llm.bpe_merges import Merges
from ridecast.llm.spellers import byte_alphabet

# Surrogates never occur in valid text, so they are safe sentinels for end of text and special tokens.
END_OF_TEXT, SPECIAL_TOKEN = "\ud800", "\ud801"

# Split pattern and normalization steps for tokenizers that drop whitespace and case, plus the character classes.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CASELESS_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_CASELESS_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _CASELESS_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LOSSLESS_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]
_CLASSES = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}

_OPEN_CONTRACTIONS = {
    word[:stop] for word in _CONTRACTIONS for stop in range(1, len(word))
}
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class _PreTokenizerState(NamedTuple):
    """Pre-tokenizer state: the character class of the current word, if any, and the buffered characters."""

    word: str | None = None
    held: str = ""


class BpeTransducer:
    """Transducer for a ``tokenizers`` JSON file. Each state pairs a pre-tokenizer state with the pending bytes.

    Supports plain byte-level tokenizers and those that drop whitespace, lowercase and use an end-of-word suffix.
    """

    start = (_PreTokenizerState(), "")

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        steps = [
            *_flatten_steps(spec["normalizer"]),
            *_flatten_steps(spec["pre_tokenizer"]),
        ]
        self._alphabet = byte_alphabet()
        self._ending = model.get("end_of_word_suffix") or ""
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in spec["added_tokens"]
            for name in _ADDED_TOKEN_OPTIONS
        ]
        if (
            model["type"] != "BPE"
            or steps not in (_CASELESS_STEPS, _LOSSLESS_STEPS)
            or any(options)
        ):
            raise ValueError(f"{path} is no kind of tokenizer that can be compiled")
        if any(
            symbol + suffix not in model["vocab"]
            for symbol in self._alphabet
            for suffix in ("", self._ending)
        ):
            raise ValueError(f"{path} lacks a token for some byte")

        self._caseless = steps == _CASELESS_STEPS
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            {tuple(merge): rank for rank, merge in enumerate(merges)}, model["vocab"]
        )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            "|".join(map(re.escape, [*special_tokens, SPECIAL_TOKEN]))
        )
        self.forget()

    def forget(self) -> None:
        """Clear the transition and merge caches."""
        self._readings: dict[
            tuple[_PreTokenizerState, str], tuple[_PreTokenizerState, list[str]]
        ] = {}
        self._merges.forget()

    def symbols(self, text: str) -> str:
        """Replace special tokens with a sentinel, apply NFC normalization if needed and append ``END_OF_TEXT``."""
        parts = self._special.split(text)
        if self._caseless and not unicodedata.is_normalized("NFC", text):
            parts = map(normalizers.NFC().normalize_str, parts)
        return SPECIAL_TOKEN.join(parts) + END_OF_TEXT

    def step(
        self, state: tuple[_PreTokenizerState, str], symbol: str
    ) -> tuple[tuple[_PreTokenizerState, str], int]:
        """Consume one symbol and return the next state and the number of tokens emitted."""
        pre_state, pending = state
        pre_state, (*completed, rest) = self._readings.get(
            (pre_state, symbol)
        ) or self._read_symbol(pre_state, symbol)
        emitted = int(symbol == SPECIAL_TOKEN)
        for word_end in completed:
            emitted += len(self._merges.tokens(pending + word_end, self._ending))
            pending = ""
        finalized, pending = self._merges.settle(pending + rest)
        return (pre_state, pending), emitted + finalized

    def _read_symbol(
        self, state: _PreTokenizerState, symbol: str
    ) -> tuple[_PreTokenizerState, list[str]]:
        """Compute and cache the next pre-tokenizer state and the bytes added to the current word and any new words."""
        should_lowercase = self._caseless and symbol not in (END_OF_TEXT, SPECIAL_TOKEN)
        next_state, words = state, [""]
        for character in (
            normalizers.Lowercase().normalize_str(symbol)
            if should_lowercase
            else symbol
        ):
            next_state = self._read(next_state, character, words)
        encoded_words = [
            "".join(self._alphabet[byte] for byte in word.encode()) for word in words
        ]
        return self._readings.setdefault((state, symbol), (next_state, encoded_words))

    def _read(
        self, state: _PreTokenizerState, character: str, words: list[str]
    ) -> _PreTokenizerState:
        """Advance the pre-tokenizer, mutating ``words`` by extending the last word or starting a new one."""
        char_class, (word_class, buffered) = _classify_character(character), state
        if buffered + character in _CONTRACTIONS:
            words += [buffered + character, ""]
            return _PreTokenizerState()
        if buffered + character in _OPEN_CONTRACTIONS and (
            buffered or word_class != "mark"
        ):
            words.append("")
            return _PreTokenizerState(None, buffered + character)
        if buffered in _OPEN_CONTRACTIONS:
            words += buffered
            return self._read(
                _PreTokenizerState("mark" if buffered == "'" else "letter"),
                character,
                words,
            )
        if buffered and char_class not in ("space", "end"):
            # Split off the last character of a whitespace run. A plain space becomes the prefix of the next word.
            words.append(buffered)
            word_class = char_class if buffered == " " else None
        else:
            words[-1] += buffered

        if char_class != word_class or (char_class == "digit" and self._caseless):
            words.append("")
        if char_class == "end" or (char_class == "space" and self._caseless):
            return _PreTokenizerState()
        if char_class == "space":
            return _PreTokenizerState(char_class, character)
        words[-1] += character
        return _PreTokenizerState(char_class)


class PieceTransducer:
    """Transducer for a SentencePiece BPE model with byte fallback. Each state is the string of pending characters."""

    start = ""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        special_checks = model.is_byte, model.is_control, model.is_unknown
        regular_ids = (
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        pairs = (
            (piece[:split], piece[split:])
            for piece in scores
            for split in range(1, len(piece))
        )
        self._merges = Merges(
            {(a, b): -scores[a + b] for a, b in pairs if a in scores and b in scores},
            scores,
        )
        self._characters = {piece for piece in scores if len(piece) == 1}

        # Tokenize the vocabulary itself to detect unigram models and pieces that are matched before merging.
        counts = [len(self._merges.tokens(model.normalize(piece))) for piece in scores]
        counts_match = counts == list(
            map(len, model.encode(list(scores), num_threads=1))
        )
        if not counts_match or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{path} is no kind of tokenizer that can be compiled")

    def forget(self) -> None:
        """Clear the merge cache."""
        self._merges.forget()

    def symbols(self, text: str) -> str:
        """Apply the model's normalization to ``text`` and append ``END_OF_TEXT``."""
        return self._model.normalize(text) + END_OF_TEXT

    def step(self, pending: str, symbol: str) -> tuple[str, int]:
        """Consume one symbol and return the next state and the number of tokens emitted."""
        if symbol in self._characters:
            return self._merges.settle(pending + symbol)[::-1]
        return "", len(self._merges.tokens(pending)) + (
            0 if symbol == END_OF_TEXT else len(symbol.encode())
        )


def compile_tokenizer(path: str) -> BpeTransducer | PieceTransducer:
    """Compile a ``.json`` or ``.model`` tokenizer file into a transducer."""
    return BpeTransducer(path) if path.endswith(".json") else PieceTransducer(path)


def _flatten_steps(stage: dict | None) -> Iterator[dict]:
    if stage and stage["type"] == "Sequence":
        for step in stage.get("normalizers") or stage.get("pretokenizers") or ():
            yield from _flatten_steps(step)
    elif stage:
        yield stage


def _classify_character(character: str) -> str:
    """Classify a character using the tokenizer's regex engine, whose Unicode tables may differ from Python's."""
    if character in (END_OF_TEXT, SPECIAL_TOKEN):
        return "end"
    for char_class, pattern in _CLASSES.items():
        if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(
            character
        ):
            return char_class
    return "mark"
