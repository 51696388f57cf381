"""Language identification by kernel ridge regression on a string kernel.

Uses the blended spectrum presence kernel: the number of byte n-grams of every length up to ``longest_gram`` shared by
two lowercased texts, divided by the geometric mean of their n-gram counts. One-vs-rest ridge regression is solved in
the span of a few landmark texts (the Nystroem method). Because the kernel is a dot product of presence vectors, the
landmarks and coefficients collapse into one weight matrix, and scoring a batch takes a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.batches import Batches, map_partitions, numbers, raw_bytes
from ridecast.llm.rows import pack_row, unpack_row
from ridecast.llm.scratch import ScratchDir
from ridecast.operators.reduction import reduce_batches
from ridecast.session import ensure_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# N-grams are hashed to this many bits with Fibonacci hashing (multiplying by the golden ratio as a 64-bit fraction).
_GRAM_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_PER_PRODUCT = 32
_BYTES_PER_BATCH = 1 << 16
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one weight per hashed n-gram and language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_gram: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text``.

        ``score`` is the predicted language's share of all positive decision values; ties go to the first language in
        code point order. Null texts, texts without letters and all texts scored by an empty model get ``und`` and 0.
        Very long texts score lower because they contain most n-grams of every language. Existing columns with the
        same names are overwritten, and empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.classify(texts)

        classified = pack_row(docs, answer=identify_language("text"))
        return unpack_row(
            classified, lang_pred=F.col("answer.lang"), score=F.col("answer.score")
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text in a batch."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = numbers(pc.match_substring_regex(texts, _LETTER).fill_null(False))
        if self.languages and has_letter.any():
            blocks = _iter_ngram_presence(texts, self.longest_gram)
            raw_scores = np.vstack(
                [presence.astype(np.float32) @ self.weights for presence in blocks]
            )[has_letter]
            clipped = np.maximum(raw_scores, 0).astype(np.float64)
            lang_indices[has_letter] = raw_scores.argmax(axis=1)
            scores[has_letter] = clipped.max(axis=1) / np.maximum(
                clipped.sum(axis=1), np.finfo(float).tiny
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    max_training_rows: int = 8192,
    n_landmarks: int = 256,
    ridge_penalty: float = 0.1,
    longest_gram: int = 4,
) -> LanguageModel:
    """Fit on at most ``max_training_rows`` rows of ``labelled`` (``text, lang``), with an equal quota per language.

    Rows are sampled by text hash, so the model does not depend on ids or partitioning. Duplicate texts count once.
    Rows with a null language or no letters are ignored.
    """
    valid_rows = labelled.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    with ScratchDir(labelled.sparkSession) as scratch:
        languages, sample = _balanced_sample(valid_rows, max_training_rows)
        if not languages:
            return LanguageModel(
                (), np.zeros((1 << _GRAM_BITS, 0), np.float32), longest_gram
            )
        sample = scratch.store(sample)
        landmarks = sample.where(F.col("rank") <= max(n_landmarks // len(languages), 1))
        landmark_bits = _pack_presence_bits(landmarks, longest_gram)
        products = _kernel_products(sample, landmark_bits, languages, longest_gram)

    ngram_ids, basis = _landmark_basis(landmark_bits)
    normal_matrix, rhs = np.hsplit(products, [len(basis)])
    coefficients = np.linalg.lstsq(
        normal_matrix + ridge_penalty * (basis @ basis.T), rhs, rcond=1e-12
    )[0]
    weights = np.zeros((1 << _GRAM_BITS, len(languages)), np.float32)
    weights[ngram_ids] = basis.T @ coefficients.astype(np.float32)
    return LanguageModel(languages, weights, longest_gram)


def _balanced_sample(
    labelled: DataFrame, max_rows: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages and the lowest-hash texts of each. A hash threshold prefilters rows before ranking."""
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    sizes = dict(
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        return (), labelled
    quota = max(max_rows // len(sizes), 1)
    fractions = F.map_from_arrays(
        F.lit(list(sizes)),
        F.lit([(1.25 * quota + 50) / size for size in sizes.values()]),
    )
    candidates = hashed.where(F.col("draw") <= fractions[F.col("lang")]).distinct()
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return tuple(sorted(sizes)), ranked.where(F.col("rank") <= quota)


def _iter_ngram_presence(texts: pa.Array, longest_gram: int) -> Iterator[np.ndarray]:
    """Yield a presence matrix of hashed n-grams for each small block of texts."""
    for block_start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        lowercased = pc.utf8_lower(
            texts.slice(block_start, _TEXTS_PER_PRODUCT).fill_null("")
        )
        data, offsets = raw_bytes(pc.binary_join_element_wise("", lowercased, "", " "))
        presence = np.zeros((len(lowercased), 1 << _GRAM_BITS), np.uint8)
        for row, text in zip(presence, np.split(data, offsets[1:-1])):
            for start in range(0, len(text), _BYTES_PER_BATCH):
                chunk = text[
                    start : start + _BYTES_PER_BATCH + longest_gram - 1
                ].astype(np.uint64)
                hashes = np.ones(len(chunk) + 1, np.uint64)
                for length in range(longest_gram):
                    hashes = (hashes[:-1] + chunk[length:]) * _HASH_MULTIPLIER
                    row[(hashes >> (64 - _GRAM_BITS)).view(np.int64)] = 1
        yield presence


def _pack_presence_bits(texts: DataFrame, longest_gram: int) -> np.ndarray:
    """Collect the landmarks' presence vectors as packed bits, whose size is independent of text length."""

    def pack_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for presence in _iter_ngram_presence(batch["text"], longest_gram):
                yield [[row.tobytes() for row in np.packbits(presence, axis=1)]]

    rows = (
        map_partitions(texts.select("text"), pack_batches, "bits binary")
        .toArrow()["bits"]
        .to_pylist()
    )
    return np.stack([np.frombuffer(bits, np.uint8) for bits in sorted(rows)])


def _landmark_basis(landmark_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ids found in any landmark, and the landmarks' L2-normalized presence vectors over them."""
    presence = np.unpackbits(landmark_bits, axis=1)
    ngram_ids = np.flatnonzero(presence.any(axis=0))
    return ngram_ids, _normalize_presence(presence, ngram_ids)


def _normalize_presence(presence: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
    return presence.take(ngram_ids, axis=1) / np.sqrt(
        presence.sum(axis=1, keepdims=True, dtype=np.float32)
    )


def _kernel_products(
    sample: DataFrame,
    landmark_bits: np.ndarray,
    languages: tuple[str, ...],
    longest_gram: int,
) -> np.ndarray:
    """Compute ``K'[K Y]``, where K is the sample-by-landmark kernel matrix and Y holds one-hot language labels."""

    def compute_products(batch: pa.RecordBatch) -> np.ndarray:
        ngram_ids, basis = _landmark_basis(landmark_bits)
        blocks = _iter_ngram_presence(batch["text"], longest_gram)
        kernel = np.vstack(
            [_normalize_presence(block, ngram_ids) @ basis.T for block in blocks]
        ).astype(np.float64)
        targets = np.eye(len(languages))[
            numbers(pc.index_in(batch["lang"], pa.array(languages)))
        ]
        return kernel.T @ np.hstack([kernel, targets])

    return reduce_batches(
        ensure_parallelism(sample.select("text", "lang")), compute_products
    )
