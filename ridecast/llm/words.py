"""Split text into words on ASCII whitespace and compute their 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.llm.batches import list_values, numbers, lengths_to_offsets
from ridecast.operators.matrices import splitmix64_mix

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast(
        "bigint"
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, rf"[\x09-\x0D]{SPACE}*| {SPACE}+", " "))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and each text's offset into them."""
    words, offsets = list_values(pc.ascii_split_whitespace(texts))
    is_non_empty = numbers(pc.binary_length(words)) > 0
    if is_non_empty.all():
        return words, offsets
    return words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`split_words`, with a hash in place of each word."""
    words, offsets = split_words(texts)
    encoded_words = words.dictionary_encode()
    unique_words = numbers(encoded_words.dictionary.cast(pa.binary()))
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            numbers(encoded_words.indices)
        ],
        offsets,
    )


def doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``length`` by repeatedly combining an array with itself."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` symbols in about log2(length) passes."""
    hashes = symbols.astype(np.uint64)
    steps = doubling_steps(length)
    for step, multiplier in zip(
        steps, splitmix64_mix(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1
    ):
        shifted = hashes[step:]
        hashes = hashes[:-step] * multiplier
        hashes += shifted
    return hashes
