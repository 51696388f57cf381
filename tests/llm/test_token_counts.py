"""Test the compiled tokenizer and its prefix scan over state transitions against the reference tokenizer."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridecast.llm.state_scan import TransitionTable, scan
from ridecast.llm.token_counts import TokenCounter, count_tokens
from ridecast.llm.tokens import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    generate_text,
    table,
)

WORD_TOKENIZER = tokenizer_file("word_bpe_49k.json")
FRAGMENTS = [
    *"  \n\t\x0b\x1c\x85\xa0́̌가aAJÉßΣİ''strevlmd77½.,!漢😀",
    *(
        "it's",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "<s>",
        "▁",
    ),
    *("international", "ization"),
]


def reference_token_counts(tokenizer, texts):
    options = {"add_special_tokens": False} if isinstance(tokenizer, Tokenizer) else {}
    return [len(tokenizer.encode(text or "", **options)) for text in texts]


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def counters(request):
    path = tokenizer_file(request.param)
    tokenizer = (
        Tokenizer.from_file(path)
        if path.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )
    return (
        tokenizer,
        TokenCounter(path),
        TokenCounter(path, chunk_symbols=3, window_chunks=5),
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
        ).map("".join)
    )
)
def test_counts_match_reference_across_chunk_and_window_boundaries(counters, texts):
    tokenizer, _, small_chunk_counter = counters
    assert small_chunk_counter.count(texts).tolist() == reference_token_counts(
        tokenizer, texts
    )


def test_words_that_span_many_chunks_need_few_states(counters):
    tokenizer, counter, _ = counters
    periodic_texts = [
        prefix + pattern * 9001
        for pattern in ("a", "ha", "abc", "=", " ", "😀", "7", "'s")
        for prefix in ("", "x y")
    ]
    assert counter.count(periodic_texts).tolist() == reference_token_counts(
        tokenizer, periodic_texts
    )
    assert len(counter._table.states) < 2000

    vocabulary = (
        tokenizer.get_vocab()
        if isinstance(tokenizer, Tokenizer)
        else tokenizer.id_to_piece([*range(32_000)])
    )
    ascii_tokens = sorted(
        token.removesuffix("</w>") for token in vocabulary if token.isascii()
    )
    concatenated_texts = [
        "".join(random.Random(seed).choices(ascii_tokens, k=3000)) for seed in range(3)
    ]
    assert counter.count(concatenated_texts).tolist() == reference_token_counts(
        tokenizer, concatenated_texts
    )


def test_counts_match_reference_when_state_table_resets_mid_text():
    texts = [generate_text(seed, 400, "bb") for seed in range(2)]
    counter = TokenCounter(
        WORD_TOKENIZER, chunk_symbols=16, window_chunks=100, max_states=10
    )
    assert counter.count(texts).tolist() == reference_token_counts(
        Tokenizer.from_file(WORD_TOKENIZER), texts
    )


class CarryTransducer:
    """Sum the input modulo 7 and emit the carries. Distinct states never converge, so speculation is unreliable."""

    start = 0

    def step(self, state, symbol):
        return divmod(state + ord(symbol), 7)[::-1]


@pytest.mark.parametrize("chunks", [1, 2, 37, 256])
def test_scan_composes_non_converging_state_transitions(chunks):
    symbols = np.random.default_rng(chunks).integers(
        30, size=(chunks, 20), dtype=np.int32
    )
    transitions = TransitionTable(CarryTransducer(), slot_bits=6)
    counts, final_state = scan(
        transitions, transitions.number(3), symbols, np.arange(symbols.size)
    )
    assert counts.tolist() == ((3 + symbols.cumsum()) // 7).tolist()
    assert transitions.states[final_state] == (3 + symbols.sum()) % 7


def test_counts_tokens_for_every_row_and_preserves_other_columns(spark):
    texts = [
        *(generate_text(n // 2, 50, "cc") for n in range(6)),
        generate_text("long", 200_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = table(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'old' AS n_tokens"
    )
    rows = count_tokens(docs, WORD_TOKENIZER).toArrow().to_pylist()
    assert sorted(row["text"] or "" for row in rows) == sorted(
        text or "" for text in texts
    )
    expected = reference_token_counts(
        Tokenizer.from_file(WORD_TOKENIZER), [row["text"] for row in rows]
    )
    assert [row["n_tokens"] for row in rows] == expected
    assert all(row["n_bytes"] == len((row["text"] or "").encode()) for row in rows)
    assert_other_columns_preserved(rows)


def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path):
    config = json.loads(Path(WORD_TOKENIZER).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="can be compiled"):
        TokenCounter(str(tmp_path / "other.json"))


def test_handles_empty_table(spark):
    assert count_tokens(table(spark, []), WORD_TOKENIZER).collect() == []
