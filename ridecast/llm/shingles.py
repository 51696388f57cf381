"""Word shingle sets and per-text counts of private shingles, those that occur in no other text.

Counting processes every shingle in the corpus. To reduce shuffle overhead, shingles are deduplicated within each batch
and packed thousands to a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    binary_column,
    map_partitions,
    numbers,
    lengths_to_offsets,
    owners,
    concat_ranges,
    raw_bytes,
    run_starts,
    slice_batches,
    rebatch_by_key,
)
from ridecast.llm.words import ngram_hashes, splitmix64_mix, word_hashes
from ridecast.operators.blocks import MAX_PARTITIONS

TEXT_BYTES_PER_BATCH = 4 << 20
_TEXT_BYTES_PER_BUCKET = 12 << 20
_BUCKETS_PER_AGGREGATION = 8

# Sentinel owner id for a shingle that occurs in multiple texts of a batch.
_MULTIPLE_OWNERS = 0
# Set sizes go through the same two shuffles as shingles. This bit distinguishes them from private shingle counts.
_SIZE_FLAG = np.uint32(1 << 31)
_SHUFFLE_BLOCK_SCHEMA = "bucket bigint, owners binary, values binary"


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text offsets.

    Text is ASCII-lowercased. A text shorter than ``shingle_words`` words has one shingle, or none if it has no words.
    """
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(hashes) + shingle_words * len(texts), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes

    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = splitmix64_mix(
        ngram_hashes(padded, shingle_words)[concat_ranges(starts, counts)]
    )
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def count_private_shingles(
    texts: DataFrame, text_bytes: int, shingle_words: int
) -> DataFrame:
    """Return the shingle set ``size`` and a lower bound on ``private`` shingles for each distinct text with words.

    ``texts`` has the columns ``node`` (a hash of the text) and ``text``, whose total size is ``text_bytes``. Shingles
    are compared by a partial hash, so a collision can make a private shingle look shared, but never the reverse.
    """
    num_buckets = max(math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), 1)
    num_agg_buckets = math.ceil(num_buckets / _BUCKETS_PER_AGGREGATION)

    def partition_shingles(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            nodes, first_indices = np.unique(numbers(batch["node"]), return_index=True)
            shingles, offsets = shingle_sets(
                batch["text"].take(first_indices), shingle_words
            )
            sizes = np.diff(offsets).astype(np.uint32)
            yield _build_shuffle_blocks(
                num_buckets + nodes % num_agg_buckets, nodes, sizes | _SIZE_FLAG
            )

            codes, distinct = pd.factorize(shingles)
            owner_ids = np.empty(len(distinct), np.int64)
            owner_ids[codes] = nodes[owners(offsets)]
            owner_ids[np.bincount(codes) > 1] = _MULTIPLE_OWNERS
            yield _build_shuffle_blocks(
                (distinct >> 32) * num_buckets >> 32,
                owner_ids,
                distinct.astype(np.uint32),
            )

    def count_private(bucket: int, owner_ids: np.ndarray, values: np.ndarray) -> list:
        if bucket >= num_buckets:
            return _build_shuffle_blocks(owner_ids % num_agg_buckets, owner_ids, values)
        codes, nodes = pd.factorize(owner_ids)
        pairs = np.sort(values.astype(np.uint64) << 32 | codes.astype(np.uint64))
        pairs = pairs[run_starts(pairs)]
        is_first = run_starts(pairs >> 32)
        private_owner_codes = pairs[is_first & np.append(is_first[1:], True)].astype(
            np.uint32
        )
        counts = np.bincount(private_owner_codes, minlength=len(nodes)).astype(
            np.uint32
        ) * (nodes != _MULTIPLE_OWNERS)
        return _build_shuffle_blocks(nodes % num_agg_buckets, nodes, counts)

    def aggregate_counts(_: int, owner_ids: np.ndarray, values: np.ndarray) -> list:
        codes, nodes = pd.factorize(owner_ids)
        is_size = values >= _SIZE_FLAG
        sizes = np.zeros(len(nodes), np.int64)
        sizes[codes[is_size]] = values[is_size] - _SIZE_FLAG
        return [nodes, sizes, np.bincount(codes, values * ~is_size).astype(np.int64)]

    partial_counts = _map_buckets(
        map_partitions(texts, partition_shingles, _SHUFFLE_BLOCK_SCHEMA),
        num_buckets,
        count_private,
        _SHUFFLE_BLOCK_SCHEMA,
    )
    return _map_buckets(
        partial_counts,
        num_agg_buckets,
        aggregate_counts,
        "node bigint, size bigint, private bigint",
    ).where("size > 0")


def _build_shuffle_blocks(
    bucket_ids: np.ndarray, owner_ids: np.ndarray, values: np.ndarray
) -> list:
    """Pack entries into one ``_SHUFFLE_BLOCK_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    offsets = np.append(starts, len(order))
    packed = [binary_column(column[order], offsets) for column in (owner_ids, values)]
    return [bucket_ids[order[starts]].astype(np.int64), *packed]


def _map_buckets(
    shuffle_blocks: DataFrame, num_buckets: int, func: Callable[..., list], schema: str
) -> DataFrame:
    """Repartition by bucket and call ``func`` with each bucket's id, owner ids and values."""

    def process_partition(batches: Batches) -> Iterable[list]:
        for group in rebatch_by_key(batches, "bucket", 1):
            owner_ids = raw_bytes(group["owners"])[0]
            values = raw_bytes(group["values"])[0]
            yield func(
                group["bucket"][0].as_py(),
                owner_ids.view(np.int64),
                values.view(np.uint32),
            )

    num_partitions = min(num_buckets, MAX_PARTITIONS)
    repartitioned = shuffle_blocks.repartitionById(
        num_partitions, (F.col("bucket") % num_partitions).cast("int")
    )
    return map_partitions(
        repartitioned.sortWithinPartitions("bucket"), process_partition, schema
    )
