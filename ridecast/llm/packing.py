"""Pack tokenized documents into fixed-length sequences using hierarchical best-fit bin packing.

Each partition tokenizes its documents and packs them, a few million tokens at a time, by best-fit decreasing. Nearly
full bins are final. Underfull bins become the items of the next round, which packs neighbouring groups together, as in
a tree reduction. Merge rounds shuffle only three numbers per bin; token ids are written once.
"""

from __future__ import annotations

import bisect
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    binary_column,
    map_partitions,
    numbers,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_batches,
)
from ridecast.llm.rows import text_or_empty
from ridecast.llm.scratch import ScratchDir, with_join_hint
from ridecast.llm.tokens import TextEncoder

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")

# A sequence id holds its partition id in the upper bits and a counter in the lower bits.
_COUNTER_BITS = 36
_TEXT_BYTES_PER_BATCH = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    min_fill_ratio: float = 0.995,
    fan_in: int = 16,
    group_tokens: int = 4_000_000,
    apart_by: str | None = None,
) -> DataFrame:
    """Split ``docs`` (``doc_id, text``) into pieces and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, and is split only if it exceeds ``capacity``. The
    result has one row of ``PIECE_COLUMNS`` per piece, with ``ids`` as little-endian unsigned 32-bit integers and
    offsets contiguous from 0. Rows that differ in the integer column ``apart_by``, such as an epoch, never share a
    sequence; that column is also returned, with nulls replaced by 0. Other columns are ignored. The result is stored in
    the shared directory until the application ends.

    Null or empty text is encoded as just the end id, and long text is tokenized in full. Every row is packed, including
    duplicates and rows with a null id. Ties in piece length or bin fill go to the earlier piece or bin. Empty input
    returns no rows.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError(
            "packing needs a capacity of at least 1 and a fan-in of at least 2"
        )
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    min_fill = min_fill_ratio * capacity

    def pack_partition(batches: Batches) -> Iterator[list]:
        texts = slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH)
        pieces = (
            _split_into_pieces(batch, encoder.value, capacity, end_id)
            for batch in texts
        )
        next_id = TaskContext.get().partitionId() << _COUNTER_BITS
        for group in _buffer_pieces(pieces, group_tokens):
            lengths, lanes = (
                np.concatenate([numbers(batch[name]) for batch in group])
                for name in ("length", "lane")
            )
            placement = np.empty((3, len(lengths)), np.int64)
            for lane_mask in lanes == np.unique(lanes)[:, None]:
                bins, offsets, fills = best_fit(lengths[lane_mask], capacity)
                placement[:, lane_mask] = (
                    next_id + bins,
                    offsets,
                    fills[bins] < min_fill,
                )
                next_id += len(fills)
            for batch, (ids, batch_offsets, is_open) in zip(
                group, np.hsplit(placement, np.cumsum(list(map(len, group))))
            ):
                yield [*batch.columns, ids, batch_offsets, is_open.astype(bool)]

    scratch = ScratchDir(docs.sparkSession)
    schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids binary, lane int, sequence_id bigint, "
        "offset bigint, open boolean"
    )
    lane = F.nvl(F.col(apart_by).cast("int"), F.lit(0)) if apart_by else F.lit(0)
    texts = docs.select("doc_id", text_or_empty(), lane.alias("lane"))
    pieces = scratch.store(map_partitions(texts, pack_partition, schema))
    open_bins = (
        pieces.where("open")
        .groupBy("lane", "sequence_id")
        .agg(F.sum("length").alias("fill"))
    )
    repacked = _apply_moves(
        pieces.where("open"),
        _merge_residuals(open_bins, scratch, capacity, min_fill, fan_in),
    )
    columns = (
        [*PIECE_COLUMNS, F.col("lane").alias(apart_by)] if apart_by else PIECE_COLUMNS
    )
    return (
        pieces.where("NOT open").select(*columns).unionByName(repacked.select(*columns))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training row per sequence: the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items by best-fit decreasing. Return each item's bin and offset, and each bin's fill."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    fills: list[int] = []
    free_space: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_idx = bisect.bisect_left(free_space, (length, 0))
        if best_idx < len(free_space):
            bin_id = free_space.pop(best_idx)[1]
        else:
            bin_id = len(fills)
            fills.append(0)
        bins[item], offsets[item] = bin_id, fills[bin_id]
        fills[bin_id] += length
        if fills[bin_id] < capacity:
            bisect.insort(free_space, (capacity - fills[bin_id], bin_id))
    return bins, offsets, np.array(fills, np.int64)


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    sizes = np.diff(offsets) + 1
    counts = -(-sizes // capacity)
    doc_idx = owners(lengths_to_offsets(counts))
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
    span_columns = [
        batch["doc_id"].take(doc_idx),
        piece_idx,
        piece_idx * capacity,
        lengths,
    ]
    columns = [
        *span_columns,
        binary_column(ids, lengths_to_offsets(lengths)),
        batch["lane"].take(doc_idx),
    ]
    return pa.record_batch(columns, names=[*PIECE_COLUMNS[:5], "lane"])


def _buffer_pieces(
    pieces: Batches, group_tokens: int
) -> Iterator[list[pa.RecordBatch]]:
    group, token_count = [], 0
    for batch in pieces:
        group.append(batch)
        token_count += numbers(batch["length"]).sum()
        if token_count >= group_tokens:
            yield group
            group, token_count = [], 0
    if group:
        yield group


def _merge_residuals(
    bins: DataFrame, scratch: ScratchDir, capacity: int, min_fill: float, fan_in: int
) -> DataFrame:
    """Merge underfull bins. Return each moved bin's ``sequence_id``, final ``target`` bin and offset ``shift``."""

    def repack(group: pa.Table) -> pa.Table:
        group = group.sort_by("sequence_id")
        ids = numbers(group["sequence_id"])
        bin_idx, shifts, fills = best_fit(numbers(group["fill"]), capacity)
        # A merged bin takes the id of its first item, whose row represents it in the next round.
        target_ids = np.empty(len(fills), np.int64)
        target_ids[bin_idx[shifts == 0]] = ids[shifts == 0]
        return pa.table(
            {
                "sequence_id": ids,
                "target": target_ids[bin_idx],
                "shift": shifts,
                "merged": fills[bin_idx],
            }
        )

    schema = "sequence_id bigint, target bigint, shift bigint, merged bigint"
    partition = F.shiftright("sequence_id", _COUNTER_BITS)
    bins = scratch.store(bins)
    last_partition = bins.agg(F.max(partition)).first()[0] or 0
    moves_by_round, span = [], fan_in
    while True:
        grouped = _select_candidate_bins(
            bins.withColumn("node", F.floor(partition / span)), capacity
        ).groupBy("lane", "node")
        repacked = scratch.store(grouped.applyInArrow(repack, schema))
        moves_by_round.append(
            repacked.where("shift > 0").select("sequence_id", "target", "shift")
        )
        if span > last_partition:
            return scratch.store(functools.reduce(_compose_moves, moves_by_round))
        updated_bins = bins.join(repacked, "sequence_id", "left").withColumn(
            "fill", F.coalesce("merged", "fill")
        )
        open_bins = updated_bins.where(
            (F.nvl("shift", F.lit(0)) == 0) & (F.col("fill") < min_fill)
        )
        bins = scratch.store(open_bins.select("lane", "sequence_id", "fill"))
        span = span * fan_in


def _select_candidate_bins(bins: DataFrame, capacity: int) -> DataFrame:
    """Select the bins per ``lane`` and ``node`` that best fit could merge. The rest stay open for the next round.

    Two bins that are over half full never fit together, and best fit leaves at most one that is not. A node therefore
    has few small bins, and at most that many large bins with the same fill can receive them. This bounds the size of a
    merge without changing its result, regardless of how many bins stay underfull.
    """
    small_bin_counts = (
        bins.where(2 * F.col("fill") <= capacity).groupBy("lane", "node").count()
    )
    window = Window.partitionBy("lane", "node", "fill").orderBy("sequence_id")
    ranked = bins.withColumn("rank", F.row_number().over(window))
    return ranked.where(
        F.col("rank") <= (small_bin_counts.agg(F.max("count")).first()[0] or 0)
    )


def _compose_moves(earlier: DataFrame, later: DataFrame) -> DataFrame:
    composed = _apply_moves(earlier.toDF("origin", "sequence_id", "offset"), later)
    return (
        composed.select("origin", "sequence_id", "offset")
        .toDF(*earlier.columns)
        .union(later)
    )


def _apply_moves(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Update ``sequence_id`` and ``offset`` for rows whose bin was merged into another."""
    updates = {
        "sequence_id": F.coalesce("target", "sequence_id"),
        "offset": F.col("offset") + F.nvl("shift", F.lit(0)),
    }
    return df.join(with_join_hint(moves), "sequence_id", "left").withColumns(updates)
