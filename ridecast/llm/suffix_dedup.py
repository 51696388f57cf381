"""Remove all occurrences of long repeated byte strings, using a Burrows-Wheeler transform of string collections.

Column-wise construction rewrites the whole index once per column, so it suits many short strings rather than a few long
ones. Documents are therefore split into overlapping segments, such that equal windows fall into segments with equal
anchors (:mod:`ridecast.llm.segments`). Spark partitions the segments by anchor into collections of bounded size, and
each task indexes its collections (:mod:`ridecast.llm.bwt`). Adjacent suffixes with a long common prefix are repeats.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    binary_column,
    map_partitions,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    rebatch_by_key,
)
from ridecast.llm.bwt import CollectionIndex, build_indexes
from ridecast.llm.rows import DOC_KEY, unpack_row
from ridecast.llm.scratch import ScratchDir, resolve_filesystem
from ridecast.llm.segments import Alphabet, find_repeat_candidates, prepare_texts
from ridecast.llm.spans import attach_spans, merge_spans
from ridecast.operators.blocks import MAX_PARTITIONS
from ridecast.session import get_core_count

# Target number of collections that a task indexes together, roughly 50 MB of text.
COLLECTIONS_PER_FILE = 48


def _byte_excerpts(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = raw_bytes(texts)
    return binary_column(
        data[concat_ranges(offsets[rows] + starts, lengths)],
        lengths_to_offsets(lengths),
    )


BYTE_ALPHABET = Alphabet("binary", 1 << 17, raw_bytes, _byte_excerpts)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, collection_size: int = 4096
) -> DataFrame:
    """Remove each byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in ``docs``.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Every row (``doc_id, text, ...``) gains ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as
    UTF-8 byte offsets, and the remaining bytes as ``kept``, which may contain partial characters. These overwrite
    existing columns of the same names.

    A null text is treated as empty. Every row is a separate document regardless of its id, so duplicate rows match
    each other. Long texts are searched in full, in bounded chunks, and empty input gives empty output.
    ``collection_size`` limits the segments per index, within a factor of two, and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    with ScratchDir(docs.sparkSession) as scratch:
        # Fail fast, before the prefilter runs, if tasks would be unable to write to the shared folder.
        resolve_filesystem(scratch.folder)
        repeats = functools.reduce(
            DataFrame.unionByName,
            _find_repeats(docs, min_bytes, collection_size, scratch),
        )
        docs_with_spans = attach_spans(docs, repeats, scratch)

    data = F.coalesce("row.text", F.lit("")).cast("binary")
    starts = F.array_prepend("spans.stop", 0)
    stops = F.array_append("spans.start", F.length(data))
    # Spark concatenates strings without validating them, so slices that are invalid UTF-8 are preserved.
    slices = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return unpack_row(
        docs_with_spans,
        n_bytes=F.length(data).cast("bigint"),
        n_removed=F.col("n_removed"),
        spans=F.col("spans"),
        kept=F.concat_ws("", slices).cast("binary"),
    )


def _find_repeats(
    docs: DataFrame, window: int, collection_size: int, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Yield DataFrames of repeated spans.

    Segments whose anchor is too frequent for one collection are split again using longer anchors. This terminates at
    the latest when the anchor is the whole window, since all segments that share an anchor are then identical.
    """
    texts = prepare_texts(docs, BYTE_ALPHABET)
    anchors_per_window = max(window // 2, 1)
    while True:
        candidates = find_repeat_candidates(
            texts,
            BYTE_ALPHABET,
            window,
            window - anchors_per_window + 1,
            scratch,
            index_all=False,
        )
        yield candidates.copies.drop("first")
        is_skewed = (F.col("rivals") > collection_size) & F.lit(anchors_per_window > 1)
        yield _index_collections(
            candidates.contested.where(~is_skewed),
            window,
            collection_size,
            scratch.folder,
        )
        texts = candidates.contested.where(is_skewed)
        anchors_per_window = max(anchors_per_window // 4, 1)
        if texts.isEmpty():
            return


def _index_collections(
    segments: DataFrame, window: int, collection_size: int, folder: str
) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[list]:
        collections = rebatch_by_key(batches, "anchor", collection_size)
        while group := list(itertools.islice(collections, 2 * COLLECTIONS_PER_FILE)):
            indexes = build_indexes(
                [raw_bytes(collection["text"]) for collection in group], window, folder
            )
            yield from (
                _repeated_spans(collection, index, window)
                for index, collection in zip(indexes, group)
            )

    # Indexing costs far more per byte than Spark assumes, so set the partition count explicitly:
    # use every core, and give each task about one set of index files.
    n_collections = 1.1 * segments.count() / collection_size
    n_partitions = min(
        math.ceil(
            max(
                min(n_collections, get_core_count(segments)),
                n_collections / COLLECTIONS_PER_FILE,
                1,
            )
        ),
        MAX_PARTITIONS,
    )
    partitioned = segments.select("anchor", *DOC_KEY, "origin", "text").repartition(
        n_partitions, "anchor"
    )
    schema = "doc bigint, variant bigint, start int, length int"
    return map_partitions(
        partitioned.sortWithinPartitions("anchor"), search_partition, schema
    )


def _repeated_spans(
    collection: pa.RecordBatch, index: CollectionIndex, window: int
) -> list:
    """Return the merged spans of suffixes that share a full window with an adjacent suffix in the index."""
    matches_previous = index.lcp >= window
    is_repeated = matches_previous | np.append(matches_previous[1:], False)
    segment, start = (
        column[is_repeated]
        for column in index.suffixes(np.diff(raw_bytes(collection["text"])[1]))
    )
    segment, start, stop = merge_spans(segment, start, start + window)
    source = collection.select([*DOC_KEY, "origin"]).take(segment)
    return [
        source["doc"],
        source["variant"],
        numbers(source["origin"]) + start,
        stop - start,
    ]
