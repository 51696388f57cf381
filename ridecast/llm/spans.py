"""Utilities for merging document spans into maximal intervals and removing them from text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    list_column,
    list_values,
    map_partitions,
    numbers,
    lengths_to_offsets,
    owners,
    slice_batches,
)
from ridecast.llm.rows import DOC_KEY, identity, pack_row
from ridecast.llm.scratch import ScratchDir, with_join_hint

SPANS_TYPE = "array<struct<start int, stop int>>"
_SPANS_PER_BATCH = 1 << 20


def attach_spans(docs: DataFrame, matches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge the spans in ``matches`` (``doc, variant, start, length``) and left-join them to ``docs``.

    Each document is returned as a ``row`` struct. Its ``spans`` are sorted, non-overlapping and non-adjacent, and
    ``n_removed`` is their total length.
    """
    grouped = matches.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "length")).alias("found")
    )
    merged = scratch.export(
        map_partitions(
            grouped,
            _merge_span_lists,
            f"doc bigint, variant bigint, spans {SPANS_TYPE}",
        )
    )
    joined = pack_row(docs, **identity()).join(with_join_hint(merged), DOC_KEY, "left")
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return joined.select("row", spans.alias("spans"), n_removed.alias("n_removed"))


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    # Pack the row index into the upper bits so all spans sort together without merging across rows.
    base = rows.astype(np.int64) << 32
    starts = np.sort(base + starts)
    stops = np.sort(base + stops)
    is_first, is_last = np.ones((2, len(rows)), bool)
    is_first[1:] = is_last[:-1] = starts[1:] > stops[:-1]
    return (
        starts[is_first] >> 32,
        starts[is_first] & 0xFFFFFFFF,
        stops[is_last] & 0xFFFFFFFF,
    )


def span_bounds(spans: pa.Array) -> list[np.ndarray]:
    """Return the interleaved starts and stops for each row of a ``spans`` column."""
    values, offsets = list_values(spans)
    return np.split(
        np.stack([numbers(field) for field in values.flatten()], axis=1).ravel(),
        2 * offsets[1:-1],
    )


def without(data: bytes, bounds: np.ndarray) -> bytes:
    """Return ``data`` with the byte ranges in ``bounds`` (interleaved starts and stops) removed."""
    edges = [0, *bounds.tolist(), len(data)]
    return b"".join(data[start:stop] for start, stop in zip(edges[::2], edges[1::2]))


def _merge_span_lists(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "found", _SPANS_PER_BATCH):
        matches, offsets = list_values(batch["found"])
        starts, lengths = map(numbers, matches.flatten())
        rows, starts, stops = merge_spans(owners(offsets), starts, starts + lengths)
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield [
            batch["doc"],
            batch["variant"],
            list_column(spans, lengths_to_offsets(np.bincount(rows))),
        ]
