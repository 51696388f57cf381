"""Exact counts of all frequent phrases in a corpus.

Each word starts a suffix, truncated to the maximum phrase length. Suffixes are hash-partitioned by language and first
word, so all occurrences of a phrase land in one bucket, where :mod:`ridecast.llm.multikey_quicksort` counts them. To
handle skew, the partition key is extended by one word whenever a prefix is too frequent for one bucket. These hot
prefixes are the only phrases counted in multiple buckets, and Spark sums their partial counts. Hashes are used only for
partitioning; words are compared by their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    binary_column,
    map_partitions,
    numbers,
    lengths_to_offsets,
    raw_bytes,
    run_starts,
    slice_batches,
    rebatch_by_key,
)
from ridecast.llm.multikey_quicksort import END, frequent_prefixes
from ridecast.operators.blocks import MAX_PARTITIONS
from ridecast.operators.matrices import splitmix64_mix
from ridecast.session import ensure_parallelism

UNKNOWN_LANGUAGE = "und"
MAX_PHRASE_WORDS = 64

# Phrases never span a phrase delimiter. Word delimiters only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_TEXT_BYTES_PER_BATCH = 4 << 20
_SUFFIXES_PER_STEP = 1 << 20
_BUCKETS_PER_TASK = 4

# A prefix is hot if it would fill _HOT_SHARE of a bucket. The sampling rate is chosen so that such a prefix appears
# about _HOT_SAMPLE_COUNT times. Only the most frequent are kept, to bound the broadcast size; missing one makes a
# bucket larger but does not affect the counts.
_HOT_SHARE = 0.25
_HOT_SAMPLE_COUNT = 64
_MAX_HOT_PREFIXES = 1 << 21

_SHUFFLE_BLOCK_SCHEMA = (
    "bucket int, lang string, words binary, lengths binary, hot binary, copies binary"
)


class _Suffixes(NamedTuple):
    """A batch of dictionary-encoded suffixes.

    Each row of ``symbols`` is an index into ``languages`` followed by indices into ``words``, padded with ``END``.
    Every word has one trailing space, so words can be concatenated and split again.
    """

    languages: pa.Array
    words: pa.Array
    symbols: np.ndarray

    def where(self, rows: np.ndarray) -> _Suffixes:
        return self._replace(symbols=self.symbols[rows])

    def folded(self) -> tuple[_Suffixes, np.ndarray]:
        """Return the deduplicated suffixes and their occurrence counts."""
        num_rows, width = self.symbols.shape
        encoded = binary_column(
            self.symbols.ravel(), np.arange(num_rows + 1) * width
        ).dictionary_encode()
        distinct = (
            raw_bytes(encoded.dictionary)[0].view(self.symbols.dtype).reshape(-1, width)
        )
        return self._replace(symbols=distinct), np.bincount(numbers(encoded.indices))

    def prefix_hashes(self) -> np.ndarray:
        """Return a matrix whose row ``k`` holds the hash of each suffix's language and first ``k + 1`` words."""
        word_hashes = np.append(_hash_values(self.words), np.uint64(1))
        hashes = [_hash_values(self.languages)[self.symbols[:, 0]]]
        for column in self.symbols.T[1:]:
            hashes.append(splitmix64_mix(hashes[-1] + word_hashes[column]))
        return np.array(hashes[1:])

    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the suffixes, returning their concatenated bytes and per-suffix offsets."""
        is_word = self.symbols[:, 1:] != END
        data, offsets = raw_bytes(self.words.take(self.symbols[:, 1:][is_word]))
        return data, offsets[lengths_to_offsets(is_word.sum(axis=1))]


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, bucket_suffixes: int = 1 << 19
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in ``docs`` (``text, lang``).

    Returns the columns ``lang, phrase, words, count``. A phrase is up to ``max_words`` words, joined by single spaces
    and ASCII-lowercased. The empty phrase holds the total word count of its language. Overlapping occurrences and
    duplicate rows are all counted. Null text is treated as empty, and a null language as ``und``. ``bucket_suffixes``
    is the target number of suffixes a task sorts at a time and does not affect the result.
    """
    if not 1 <= max_words <= MAX_PHRASE_WORDS or min_count < 1:
        raise ValueError(
            f"phrases have 1 to {MAX_PHRASE_WORDS} words, and min_count must be at least 1"
        )
    sc = docs.sparkSession.sparkContext
    language = F.nvl(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = ensure_parallelism(
        docs.where(F.isnotnull("text")).select(language.alias("lang"), "text")
    )
    estimated_suffixes, hot_prefixes = _estimate_load(
        texts, max_words, _HOT_SHARE * bucket_suffixes
    )
    num_buckets = max(
        math.ceil(estimated_suffixes / bucket_suffixes), sc.defaultParallelism
    )
    num_partitions = min(
        max(math.ceil(num_buckets / _BUCKETS_PER_TASK), sc.defaultParallelism),
        MAX_PARTITIONS,
    )
    hot_prefixes_bc = sc.broadcast(hot_prefixes)

    def partition_suffixes(batches: Batches) -> Iterator[list]:
        salt = np.uint64(TaskContext.get().partitionId())
        return (
            _build_shuffle_blocks(suffixes, hot_prefixes_bc.value, num_buckets, salt)
            for suffixes in _read_suffixes(batches, max_words)
        )

    def count_partition(batches: Batches) -> Iterator[list]:
        return (
            _count_bucket(blocks, max_words, min_count)
            for blocks in rebatch_by_key(batches, "bucket", 1)
        )

    shuffle_blocks = (
        map_partitions(texts, partition_suffixes, _SHUFFLE_BLOCK_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )
    partial_counts = map_partitions(
        shuffle_blocks,
        count_partition,
        "lang string, phrase binary, words int, count bigint",
    )
    grouped = partial_counts.groupBy(
        "lang", F.col("phrase").cast("string").alias("phrase"), "words"
    )
    return grouped.agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)


def _estimate_load(
    texts: DataFrame, max_words: int, hot_threshold: float
) -> tuple[float, np.ndarray]:
    """Estimate the total suffix count and detect hot prefixes from a sample.

    Returns the estimate and the sorted hashes of prefixes with an estimated count of at least ``hot_threshold``.
    """
    sample_rate = min(_HOT_SAMPLE_COUNT / hot_threshold, 1.0)

    def sample_prefixes(batches: Batches) -> Iterator[list]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for suffixes in _read_suffixes(batches, max_words):
            sampled = suffixes.where(rng.random(len(suffixes.symbols)) < sample_rate)
            yield np.unique(sampled.prefix_hashes().view(np.int64), return_counts=True)

    partial_counts = map_partitions(
        texts, sample_prefixes, "prefix bigint, seen bigint"
    )
    # The rollup's grand total has a null prefix and is always the largest sum.
    prefix_counts = (
        partial_counts.rollup("prefix")
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= hot_threshold * sample_rate)
    )
    top_prefixes = (
        prefix_counts.orderBy(F.desc("seen")).limit(_MAX_HOT_PREFIXES).toArrow()
    )
    total = pc.max(top_prefixes["seen"]).as_py() or 0
    return total / max_words / sample_rate, np.sort(
        numbers(top_prefixes["prefix"].drop_null()).view(np.uint64)
    )


def _read_suffixes(batches: Batches, max_words: int) -> Iterator[_Suffixes]:
    """Yield all suffixes of the input texts in chunks of bounded size, regardless of text length."""
    is_phrase_delimiter = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
    is_word_byte = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_DELIMITERS))
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        data, offsets = raw_bytes(
            pc.binary_join_element_wise(pc.ascii_lower(batch["text"]), "", "\n")
        )
        in_word = is_word_byte[data]
        is_word_end = np.append(False, in_word[:-1]) & ~in_word
        encoded = _dictionary_encode_words(
            np.where(in_word, data, np.uint8(ord(" ")))[in_word | is_word_end]
        )
        languages = batch["lang"].dictionary_encode()
        word_ends = np.flatnonzero(is_word_end)

        language_ids = numbers(languages.indices).repeat(
            np.diff(word_ends.searchsorted(offsets))
        )
        clause_ends = word_ends.searchsorted(
            np.flatnonzero(is_phrase_delimiter[data]), side="right"
        )
        words_left = clause_ends.repeat(np.diff(clause_ends, prepend=0)) - np.arange(
            len(word_ends)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(numbers(encoded.indices), (0, max_words)), max_words
        )
        for start in range(0, len(word_ends), _SUFFIXES_PER_STEP):
            chunk = slice(start, min(start + _SUFFIXES_PER_STEP, len(word_ends)))
            word_ids = np.where(
                np.arange(max_words) < words_left[chunk, None], windows[chunk], END
            )
            yield _Suffixes(
                languages.dictionary,
                encoded.dictionary,
                np.column_stack([language_ids[chunk], word_ids]),
            )


def _build_shuffle_blocks(
    suffixes: _Suffixes, hot_prefixes: np.ndarray, num_buckets: int, salt: np.uint64
) -> list:
    """Pack suffixes into one ``_SHUFFLE_BLOCK_SCHEMA`` row per bucket and language.

    If an entire suffix is hot, its partition key is salted with ``salt``.
    """
    suffixes, counts = suffixes.folded()
    hashes = suffixes.prefix_hashes()
    partition_keys = hashes[0].copy()
    hot_lengths = np.zeros(len(counts), np.uint8)
    pending = np.arange(len(counts))
    for extended_keys in (
        [*hashes[1:], splitmix64_mix(hashes[-1] + salt)] if len(hot_prefixes) else ()
    ):
        candidates = hot_prefixes.take(
            hot_prefixes.searchsorted(partition_keys[pending]), mode="clip"
        )
        pending = pending[candidates == partition_keys[pending]]
        partition_keys[pending] = extended_keys[pending]
        hot_lengths[pending] += 1

    block_ids = (partition_keys % np.uint64(num_buckets)).astype(np.int64) * len(
        suffixes.languages
    ) + suffixes.symbols[:, 0]
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max())), kind="stable"
    )
    suffixes = suffixes.where(order)
    block_ids = block_ids[order]
    bounds = np.append(np.flatnonzero(run_starts(block_ids)), len(order))
    bucket_ids, language_ids = np.divmod(
        block_ids[bounds[:-1]], len(suffixes.languages)
    )
    data, offsets = suffixes.spelled()
    lengths = (suffixes.symbols[:, 1:] != END).sum(axis=1, dtype=np.uint8)
    metadata_columns = (
        binary_column(values, bounds)
        for values in (lengths, hot_lengths[order], counts[order].astype(np.uint32))
    )
    return [
        bucket_ids,
        suffixes.languages.take(language_ids),
        binary_column(data, offsets[bounds]),
        *metadata_columns,
    ]


def _count_bucket(parcels: pa.RecordBatch, max_words: int, min_count: int) -> list:
    """Count frequent phrases in one bucket's shuffle blocks, with partial counts for each hot prefix and language."""
    encoded = _dictionary_encode_words(raw_bytes(parcels["words"])[0])
    languages = parcels["lang"].dictionary_encode()
    lengths, offsets = raw_bytes(parcels["lengths"])
    symbols = np.full((len(lengths), 1 + max_words), END, np.int32)
    symbols[:, 0] = numbers(languages.indices).repeat(np.diff(offsets))
    symbols[:, 1:][np.arange(max_words) < lengths[:, None]] = numbers(encoded.indices)

    counts = raw_bytes(parcels["copies"])[0].view(np.uint32)
    hot_lengths = raw_bytes(parcels["hot"])[0]
    frequent = frequent_prefixes(
        symbols, counts.astype(np.int64), 1 + hot_lengths, min_count
    )
    prefixes = np.where(
        np.arange(1 + max_words) < frequent.length[:, None],
        symbols[frequent.suffix],
        END,
    )
    phrases = binary_column(
        *_Suffixes(languages.dictionary, encoded.dictionary, prefixes).spelled()
    )
    trimmed = pc.ascii_rtrim(phrases.view(pa.string()), " ").view(pa.binary())
    return [
        languages.dictionary.take(prefixes[:, 0]),
        trimmed,
        frequent.length - 1,
        frequent.count,
    ]


def _dictionary_encode_words(word_bytes: np.ndarray) -> pa.DictionaryArray:
    return binary_column(
        word_bytes, np.append(0, np.flatnonzero(word_bytes == ord(" ")) + 1)
    ).dictionary_encode()


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, numbers(values.cast(pa.binary()))),
        np.uint64,
        len(values),
    )
