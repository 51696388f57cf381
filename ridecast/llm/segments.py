"""A prefilter with no false negatives that finds the few spans of a corpus that may contain a repeated window.

A window's anchor is its minimizer, the smallest hash of the n-grams it contains, so equal windows have equal anchors.
Consecutive windows with the same anchor form a segment. A segment whose anchor occurs only once cannot contain a
repeated window. Identical segments are deduplicated by anchor and 64-bit digest, keeping one representative. Text is
fetched only for the segments that go into the suffix index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    list_values,
    map_partitions,
    numbers,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    slice_batches,
)
from ridecast.llm.rows import DOC_KEY, identity, alias_columns
from ridecast.llm.scratch import ScratchDir, with_join_hint
from ridecast.llm.words import doubling_steps, ngram_hashes

_TEXT_KEY = [*DOC_KEY, "origin"]
_CONTENT_KEY = ["anchor", "digest"]
_WINDOWS_PER_BATCH = 1 << 19


class Alphabet(NamedTuple):
    """Defines how to encode texts of a given SQL type as symbols and extract the text for a span of symbols."""

    text_type: str
    bytes_per_step: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    excerpts: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Array]


class Segments(NamedTuple):
    """Segments of a batch of texts. ``loops`` flags those whose anchor may repeat within the segment."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    loops: np.ndarray


@dataclass(frozen=True)
class RepeatCandidates:
    """The result of :func:`find_repeat_candidates`.

    ``copies`` has ``doc, variant, start, length`` for every occurrence of a duplicated segment, plus the location of
    its ``first`` occurrence. ``contested`` has ``doc, variant, origin, copies, text, anchor, rivals`` for the first
    occurrence of each segment to index, where ``rivals`` is the number of distinct segments with that anchor.
    """

    copies: DataFrame
    contested: DataFrame


def prepare_texts(docs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Convert non-null texts to the :func:`find_repeat_candidates` input schema, with ``origin`` 0 and ``copies`` 1."""
    columns = {
        **identity(),
        "origin": F.lit(0),
        "copies": F.lit(1),
        "text": F.col("text").cast(alphabet.text_type),
    }
    return docs.where(F.col("text").isNotNull()).select(*alias_columns(columns))


def find_repeat_candidates(
    texts: DataFrame,
    alphabet: Alphabet,
    window_size: int,
    ngram_size: int,
    scratch: ScratchDir,
    index_all: bool,
) -> RepeatCandidates:
    """Find segments that may contain a repeated window of ``window_size`` symbols, using ``ngram_size``-symbol anchors.

    If ``index_all`` is true, every segment with a repeated anchor is selected for indexing. Otherwise, an anchor's
    segments are selected only if one of them has no duplicate and may share a window with another segment or itself.
    """
    with ScratchDir(texts.sparkSession) as temp_dir:
        segments = temp_dir.store(
            _segment_table(texts, alphabet, window_size, ngram_size)
        )
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(F.col("copies") + F.col("loops").cast("int")).alias("seen")
        )
        repeated_anchors = temp_dir.store(
            anchor_counts.where("seen > 1").select("anchor")
        )
        candidates = scratch.store(
            segments.join(with_join_hint(repeated_anchors), "anchor", "left_semi")
        )

    location = F.struct(*DOC_KEY, "start", "origin", "length")
    deduplicated = candidates.groupBy(*_CONTENT_KEY).agg(
        F.min(location).alias("first"),
        F.sum("copies").alias("copies"),
        F.max("loops").alias("loops"),
    )
    distinct_segments = scratch.store(deduplicated)
    repeated_segments = distinct_segments.where("copies > 1").select(
        *_CONTENT_KEY, "first"
    )
    duplicates = candidates.join(with_join_hint(repeated_segments), _CONTENT_KEY)

    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("rivals"),
        F.max("loops").alias("loops"),
        F.min("copies").alias("fewest"),
    )
    selected_stats = (
        anchor_stats
        if index_all
        else anchor_stats.where("fewest = 1 AND (rivals > 1 OR loops)")
    )
    anchors_to_index = scratch.store(selected_stats.select("anchor", "rivals"))
    segments_to_index = distinct_segments.join(
        with_join_hint(anchors_to_index), "anchor"
    ).select("first.*", "copies", "anchor", "rivals")
    return RepeatCandidates(
        duplicates.select(*DOC_KEY, "start", "length", "first"),
        scratch.store(
            _fetch_segment_texts(texts, segments_to_index, alphabet, scratch).distinct()
        ),
    )


def iter_segment_batches(
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    ngram_size: int,
    batch_size: int = _WINDOWS_PER_BATCH,
) -> Iterator[Segments]:
    """Yield the segments of concatenated texts, ``batch_size`` windows at a time, to bound memory on long texts."""
    for chunk_start in range(0, len(symbols), batch_size):
        chunk = symbols[chunk_start : chunk_start + batch_size + window_size - 1]
        segments = _find_segments(
            chunk,
            np.clip(offsets - chunk_start, 0, len(chunk)),
            window_size,
            ngram_size,
        )
        yield segments._replace(
            start=segments.start + np.maximum(chunk_start - offsets[segments.row], 0)
        )


def _find_segments(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Segments:
    """Group consecutive windows that share an anchor into segments of bounded length."""
    ngrams_per_window = window_size - ngram_size + 1
    ngrams = ngram_hashes(symbols, ngram_size)
    anchors = _sliding_extreme(np.minimum, ngrams, ngrams_per_window)

    has_window = np.diff(offsets) >= window_size
    stops = offsets[1:] - window_size + 1
    is_boundary = np.append(run_starts(anchors), True)
    is_boundary[offsets[:-1][has_window]] = is_boundary[stops[has_window]] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    # Runs of windows that span two texts produce no segments, and runs longer than ngrams_per_window produce several.
    # Periodic text is split at multiples of its period, so its segments are identical and can be deduplicated.
    periods = _periods(ngrams, anchors, ngrams_per_window, anchors[bounds[:-1]])
    strides = ngrams_per_window - ngrams_per_window % np.maximum(periods, 1)
    segment_counts = np.where(
        bounds[:-1] < stops[rows], -(-np.diff(bounds) // strides), 0
    )
    run_ids = owners(lengths_to_offsets(segment_counts))
    starts = bounds[run_ids] + strides[run_ids] * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    rows = rows[run_ids]
    lengths = (
        np.minimum(bounds[run_ids + 1] - starts, strides[run_ids]) + window_size - 1
    )

    view = memoryview(symbols)
    contents = map(
        view.__getitem__, map(slice, starts.tolist(), (starts + lengths).tolist())
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(starts)
    )
    content_keys = anchors[starts].view(np.int64), digests.view(np.int64)
    return Segments(
        rows, starts - offsets[rows], lengths, *content_keys, periods[run_ids] > 0
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    for step in doubling_steps(width):
        values = reducer(values[:-step], values[step:])
    return values


def _periods(
    ngrams: np.ndarray,
    anchors: np.ndarray,
    ngrams_per_window: int,
    query_anchors: np.ndarray,
) -> np.ndarray:
    """Return, for each query anchor, a distance at which it repeats within one window, or 0 if it never does.

    No n-gram between two such occurrences can be the minimum of another window, so they are adjacent among the minima.
    """
    if not len(anchors):
        return np.zeros(0, np.int64)
    positions = np.flatnonzero(
        ngrams
        == _sliding_extreme(
            np.maximum, np.pad(anchors, ngrams_per_window - 1), ngrams_per_window
        )
    )
    values = ngrams[positions]
    gaps = np.diff(positions)
    is_repeat = (values[1:] == values[:-1]) & (gaps < ngrams_per_window)
    periodic_anchors, first_indices = np.unique(
        values[1:][is_repeat], return_index=True
    )
    return np.append(gaps[is_repeat][first_indices], 0)[
        pd.Index(periodic_anchors).get_indexer(query_anchors)
    ]


def _segment_table(
    texts: DataFrame, alphabet: Alphabet, window_size: int, ngram_size: int
) -> DataFrame:
    def segment_texts(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", alphabet.bytes_per_step):
            for segments in iter_segment_batches(
                *alphabet.symbols(batch["text"]), window_size, ngram_size
            ):
                source = batch.select([*_TEXT_KEY, "copies"]).take(segments.row)
                yield [
                    *source.columns,
                    numbers(source["origin"]) + segments.start,
                    *segments[2:],
                ]

    schema = (
        "doc bigint, variant bigint, origin int, copies bigint, "
        "start int, length int, anchor bigint, digest bigint, loops boolean"
    )
    return map_partitions(
        texts.select(*_TEXT_KEY, "copies", "text"), segment_texts, schema
    )


def _fetch_segment_texts(
    texts: DataFrame, segments: DataFrame, alphabet: Alphabet, scratch: ScratchDir
) -> DataFrame:
    def extract_segments(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", 8 * alphabet.bytes_per_step):
            requests, offsets = list_values(batch["requests"])
            start, length, copies, anchor, segments_per_anchor = requests.flatten()
            rows = owners(offsets)
            relative_start = numbers(start) - numbers(batch["origin"])[rows]
            text = alphabet.excerpts(
                batch["text"], rows, relative_start, numbers(length)
            )
            yield [
                *batch.select(DOC_KEY).take(rows).columns,
                start,
                copies,
                text,
                anchor,
                segments_per_anchor,
            ]

    request = F.struct("start", "length", "copies", "anchor", "rivals")
    requests = scratch.store(
        segments.groupBy(*_TEXT_KEY).agg(F.collect_list(request).alias("requests"))
    )
    texts_with_requests = texts.select(*_TEXT_KEY, "text").join(
        with_join_hint(requests), _TEXT_KEY
    )
    schema = (
        f"doc bigint, variant bigint, origin int, copies bigint, text {alphabet.text_type}, "
        "anchor bigint, rivals bigint"
    )
    return map_partitions(texts_with_requests, extract_segments, schema)
