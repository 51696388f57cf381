"""Score documents by their marginal probability under a unigram model of subword pieces.

The pieces and their initial weights come from an existing vocabulary. The forward algorithm sums over all
segmentations of a word and runs once per distinct word in the corpus. The weights are adapted to the training
documents by expectation maximisation (EM); the set of pieces is fixed.

Word scores are looked up in two ways. A bounded number of the most frequent words is broadcast, which keeps hot keys
out of the shuffle; all other words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    list_column,
    map_partitions,
    numbers,
    lengths_to_offsets,
    owners,
    slice_batches,
)
from ridecast.llm.lattice import END, Lattice, PieceVocabulary
from ridecast.llm.rows import text_or_empty
from ridecast.llm.scratch import ScratchDir, with_join_hint
from ridecast.llm.words import split_words
from ridecast.operators.reduction import reduce_batches

# Per-token values that are summed for each document.
_TERMS = ("n_known", "log_count", "score", "prior_score")
_TERM_SCHEMA = ", ".join(f"{name} double" for name in _TERMS)

_TEXT_BYTES_PER_BATCH = 8 << 20
_WORD_BYTES_PER_LATTICE = 1 << 16
_MAX_BROADCAST_WORD_LENGTH = 64


def score_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    held_out: Column | None = None,
    adaptation_steps: int = 1,
    prior_strength: float = 10_000.0,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``), training on the rows where ``held_out`` is not true.

    Tokens are the ASCII-lowercased words plus an end-of-document token; a null or empty text has only that token.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens`` and three log10 probabilities: ``base_score`` under
    add-one smoothed word frequencies, ``score`` under the adapted piece weights and ``prior_score`` under the original
    vocabulary weights. During adaptation, the original weights contribute ``prior_strength`` pseudo-counts in total.

    Every input row produces an output row. Duplicates and rows with null ids count in training like any other. Other
    columns are ignored, and empty input produces empty output. Long texts are not truncated; their cost scales with
    the number of distinct words.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), text_or_empty())
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    with ScratchDir(docs.sparkSession) as scratch:
        partial = map_partitions(
            texts, _count_words, "word string, uses bigint, count bigint"
        )
        counts = scratch.store(
            partial.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in ("uses", "count"))
            )
        )
        train_tokens, n_distinct = counts.agg(
            F.nvl(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
        ).first()

        weights = vocabulary.prior
        for _ in range(adaptation_steps if train_tokens else 0):
            smoothed = (
                _expected_piece_counts(counts, vocab_bc, weights)
                + prior_strength * vocabulary.prior
            )
            weights = smoothed / smoothed.sum()

        totals = _sum_terms(
            texts,
            scratch.store(_word_terms(counts, vocab_bc, weights)),
            broadcast_words,
            scratch,
        )
        base_score = F.col("log_count") - F.col("n_tokens") * math.log10(
            train_tokens + n_distinct + 1
        )
        result = totals.select(
            "doc_id",
            "held_out",
            "n_tokens",
            F.col("n_known").cast("bigint"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            "prior_score",
        )
        return scratch.export(result)


def _dictionary_encode_words(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's token dictionary, the dictionary index of each token, and the document offsets."""
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.dictionary_encode()
    codes = np.insert(numbers(encoded.indices), offsets[1:], len(encoded.dictionary))
    return (
        pa.concat_arrays([encoded.dictionary, pa.array([END])]),
        codes,
        offsets + np.arange(len(offsets)),
    )


def _count_words(batches: Batches) -> Iterator[list]:
    """Yield per-batch token counts over all documents (``uses``) and over training documents (``count``)."""
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        dictionary, codes, offsets = _dictionary_encode_words(batch)
        is_training = np.repeat(~numbers(batch["held_out"]), np.diff(offsets))
        yield [
            dictionary,
            np.bincount(codes),
            np.bincount(codes[is_training], minlength=len(dictionary)),
        ]


def _expected_piece_counts(
    counts: DataFrame, vocab_bc: Broadcast, weights: np.ndarray
) -> np.ndarray:
    log_weights = np.log(weights)

    def count_pieces(batch: pa.RecordBatch) -> np.ndarray:
        chunks = slice_batches([batch], "word", _WORD_BYTES_PER_LATTICE)
        return sum(
            Lattice(c["word"], vocab_bc.value).expected_uses(
                log_weights, numbers(c["count"])
            )
            for c in chunks
        )

    return reduce_batches(
        counts.where("count > 0").select("word", "count"), count_pieces
    )


def _word_terms(
    counts: DataFrame, vocab_bc: Broadcast, weights: np.ndarray
) -> DataFrame:
    def score_words(batches: Batches) -> Iterator[list]:
        models = np.log([weights, vocab_bc.value.prior])
        for batch in slice_batches(batches, "word", _WORD_BYTES_PER_LATTICE):
            lattice, count = Lattice(batch["word"], vocab_bc.value), numbers(
                batch["count"]
            )
            scores = [lattice.log_likelihoods(model) / math.log(10) for model in models]
            yield [
                batch["word"],
                batch["uses"],
                (count > 0).astype(float),
                np.log10(count + 1),
                *scores,
            ]

    return map_partitions(
        counts, score_words, f"word string, uses bigint, {_TERM_SCHEMA}"
    )


def _frequent_words(terms: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` short words, each strictly more frequent than any excluded short word."""
    short_words = terms.where(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequency_bin = F.floor(4 * F.log2("uses"))
    cumulative_words, min_bin = 0, math.inf
    for bin_id, n_words in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words <= max_words:
            min_bin = bin_id
    return (
        short_words.where(frequency_bin >= min_bin)
        .select("word", *_TERMS)
        .toArrow()
        .combine_chunks()
    )


def _sum_terms(
    texts: DataFrame, terms: DataFrame, broadcast_words: int, scratch: ScratchDir
) -> DataFrame:
    """Compute each document's ``n_tokens`` and the sum of each term over its tokens."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        _frequent_words(terms, broadcast_words)
    )

    def sum_frequent(batches: Batches) -> Iterator[list]:
        # Words missing from the broadcast table map to the appended zero; the join below adds their values.
        values = [np.append(numbers(frequent_bc.value[name]), 0.0) for name in _TERMS]
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            dictionary, codes, offsets = _dictionary_encode_words(batch)
            lookup_indices = numbers(
                pc.index_in(dictionary, frequent_bc.value["word"]).fill_null(-1)
            )[codes]
            sums = [
                np.add.reduceat(column[lookup_indices], offsets[:-1])
                for column in values
            ]
            is_rare = lookup_indices < 0
            pairs, counts = np.unique(
                owners(offsets)[is_rare] * len(dictionary) + codes[is_rare],
                return_counts=True,
            )
            doc_indices, word_indices = np.divmod(pairs, len(dictionary))
            rare_words = pa.StructArray.from_arrays(
                [dictionary.take(word_indices), counts], ["word", "repeats"]
            )
            rare_words = list_column(
                rare_words,
                lengths_to_offsets(np.bincount(doc_indices, minlength=batch.num_rows)),
            )
            yield [
                batch["doc_id"],
                batch["held_out"],
                np.diff(offsets),
                *sums,
                rare_words,
            ]

    schema = (
        f"doc_id bigint, held_out boolean, n_tokens bigint, {_TERM_SCHEMA}, "
        "rare array<struct<word string, repeats bigint>>"
    )
    with_row_ids = map_partitions(texts, sum_frequent, schema).withColumn(
        "number", F.monotonically_increasing_id()
    )
    documents = scratch.store(with_row_ids)
    joined = documents.select("number", F.inline("rare")).join(
        with_join_hint(terms), "word"
    )
    rare_sums = joined.groupBy("number").agg(
        *(F.sum(F.col("repeats") * F.col(n)).alias(f"rare_{n}") for n in _TERMS)
    )
    totals = {name: F.col(name) + F.nvl(f"rare_{name}", F.lit(0.0)) for name in _TERMS}
    return documents.join(rare_sums, "number", "left").withColumns(totals)
