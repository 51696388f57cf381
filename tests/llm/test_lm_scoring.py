"""Test lattice sums against enumerated segmentations and document scores against brute-force counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridecast.llm.lattice import END, Lattice, PieceVocabulary
from ridecast.llm.lm_scoring import score_documents
from ridecast.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_text, table

WORDS = ["a", "there", "banana", "é漢😀", "x\x01y", END]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))


def tokens_of(text):
    return [*brute_force.words(brute_force.lower_ascii(text)), END]


def test_forward_backward_matches_enumerated_segmentations(vocabulary):
    prior = dict(zip(vocabulary.pieces, vocabulary.prior))
    log_likelihoods, piece_counts = [], Counter()
    for count, word in enumerate(WORDS, 1):
        paths = brute_force.segmentations(
            (word if word == END else f" {word}").encode(), prior
        )
        weights = [math.prod(map(prior.get, path)) for path in paths]
        log_likelihoods.append(math.log(sum(weights)))
        for path, weight in zip(paths, weights):
            for piece in path:
                piece_counts[piece] += count * weight / sum(weights)

    lattice = Lattice(pa.array(WORDS), vocabulary)
    log_prior = np.log(vocabulary.prior)
    assert vocabulary.prior.sum() == pytest.approx(1)
    assert lattice.log_likelihoods(log_prior) == pytest.approx(log_likelihoods)
    expected = [piece_counts[piece] for piece in vocabulary.pieces]
    np.testing.assert_allclose(
        lattice.expected_uses(log_prior, np.arange(1, len(WORDS) + 1)),
        expected,
        atol=1e-12,
    )


@pytest.mark.parametrize("broadcast_words", [0, 30, 100_000])
def test_scores_match_brute_force(spark, vocabulary, broadcast_words):
    texts = [
        *(generate_text(seed, 5 * seed).title() for seed in range(40)),
        generate_text("long", 20_000),
        "ab" * 3000,
        *EDGE_CASE_TEXTS,
    ]
    counts = Counter(
        token for n, text in enumerate(texts) if n % 3 for token in tokens_of(text)
    )
    total = counts.total()
    distinct_words = sorted({token for text in texts for token in tokens_of(text)})
    lattice = Lattice(pa.array(distinct_words), vocabulary)
    piece_counts = lattice.expected_uses(
        np.log(vocabulary.prior), np.array([counts[word] for word in distinct_words])
    )
    adapted_probs = (piece_counts + 100 * vocabulary.prior) / (piece_counts.sum() + 100)

    docs_df = table(spark, enumerate(texts))
    held_out = F.col("doc_id") % 3 == 0
    result = collect_by_id(
        score_documents(
            docs_df,
            vocabulary,
            held_out,
            prior_strength=100,
            broadcast_words=broadcast_words,
        )
    )
    for name, weights in (("score", adapted_probs), ("prior_score", vocabulary.prior)):
        scores = dict(
            zip(distinct_words, lattice.log_likelihoods(np.log(weights)) / math.log(10))
        )
        expected = [sum(map(scores.get, tokens_of(text))) for text in texts]
        assert [result[n][name] for n in range(len(texts))] == pytest.approx(expected)
    for n, tokens in enumerate(map(tokens_of, texts)):
        row = result[n]
        num_known = sum(counts[token] > 0 for token in tokens)
        assert (row["held_out"], row["train_tokens"]) == (n % 3 == 0, total)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), num_known)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(base_score)


def test_in_domain_held_out_text_scores_highest(spark, vocabulary):
    rows = [
        (0, generate_text(0, 200)),
        (1, generate_text(0, 200)[::-1]),
        *((seed, generate_text(seed, 200)) for seed in range(2, 60)),
    ]
    result = collect_by_id(
        score_documents(table(spark, rows), vocabulary, F.col("doc_id") < 2)
    )
    assert result[0]["score"] > max(result[0]["prior_score"], result[1]["score"])


def test_training_includes_duplicate_rows_and_null_ids(spark, vocabulary):
    docs_df = table(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    rows = score_documents(docs_df, vocabulary, F.col("doc_id") > 5).collect()
    assert sorted((row.n_tokens, row.train_tokens, row.held_out) for row in rows) == [
        (2, 8, 0),
        (3, 8, 0),
        (3, 8, 0),
    ]


def test_handles_empty_training_set(spark, vocabulary):
    assert score_documents(table(spark, []), vocabulary).collect() == []
    (row,) = score_documents(
        table(spark, [(1, "a b")]), vocabulary, F.lit(True)
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (
        0,
        0,
        0.0,
        row.prior_score,
    )
