"""Align the output of two tokenizers on the same texts by coalescing token byte ranges.

Tokens from both are sorted by start offset, with a running maximum of end offsets. A new group begins when a start
reaches that maximum, which marks a shared token boundary. Within a group, every token after the first overlaps the
most recent token from the other tokenizer, so a single sweep finds all overlaps without an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    binary_column,
    slice_column_batches,
    list_column,
    map_partitions,
    numbers,
    lengths_to_offsets,
    raw_bytes,
    share,
    slice_batches,
)
from ridecast.llm.rows import pack_row, unpack_row
from ridecast.llm.spellers import MultiTokenizer, Tokens, load_tokenizer_adapter
from ridecast.operators.matrices import gather
from ridecast.session import ensure_parallelism
from ridecast.sources.workspace import checkpoint

LinkRule = Literal["overlap", "start", "end"]

_ALIGNMENT_FIELDS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "groups": "string",
    "links": "binary",
}
_PARTS_PER_BATCH = 32
_COUNT_BATCH_BYTES = 32 << 20
_SCORE_BATCH_BYTES = 4 << 20

# Separator after an id in the serialized groups: before a same-side token, the B side, a new group, or end of text.
_SEPARATORS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """Token indices of an alignment: the group offsets on each side, and the A and B token of each link."""

    a_offsets: np.ndarray
    b_offsets: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    link: LinkRule = "overlap",
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each ``text``, prefixed with a space, with tokenizers A and B, and align the results.

    Adds the counts ``n_a, n_b, n_groups, n_links``, the id ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``, and the
    ``links`` as (A id, B id) pairs of little-endian uint32. ``link`` selects whether tokens are linked when their bytes
    ``overlap``, or only when they share a ``start`` or ``end``. Existing columns with these names are overwritten.

    Texts that are null, empty or not exactly reproduced by both tokenizers get zeros and empty values. Rows are aligned
    independently, including duplicates, and ids are not read. Tasks process ``batch_bytes`` of text at a time; longer
    texts are split at shared token boundaries and aligned in full. Empty input produces empty output.
    """
    if link not in get_args(LinkRule):
        raise ValueError(f"link must be one of {get_args(LinkRule)}")
    encoder = MultiTokenizer(
        [load_tokenizer_adapter(a_path), load_tokenizer_adapter(b_path)]
    )
    token_ids = range(max(len(adapter.spellings) for adapter in encoder.spellers))
    id_labels = pa.array(
        f"{token_id}{separator}" for token_id in token_ids for separator in _SEPARATORS
    )
    broadcast = share(docs.sparkSession, (encoder, id_labels))

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers, labels = broadcast.value

        def align_texts(texts: pa.Array) -> Iterator[pa.StructArray]:
            return (
                _align_batch(*encodings, link, labels)
                for encodings in tokenizers.encode(texts)
            )

        for texts in slice_column_batches(batches, batch_bytes):
            # A text longer than batch_bytes is always the last one in its slice.
            n_short = len(texts) - (
                (pc.binary_length(texts)[-1].as_py() or 0) > batch_bytes
            )
            yield from align_texts(texts[:n_short]) if n_short else ()
            if n_short < len(texts):
                part_batches = slice_column_batches(
                    [tokenizers.cut(texts[n_short:], batch_bytes // _PARTS_PER_BATCH)],
                    batch_bytes,
                )
                yield _merge_part_alignments(
                    pa.concat_arrays(
                        [
                            result
                            for batch in part_batches
                            for result in align_texts(batch)
                        ]
                    )
                )

    aligned = F.arrow_udf(align, ", ".join(map(" ".join, _ALIGNMENT_FIELDS.items())))(
        F.col("text").cast("binary")
    )
    return unpack_row(
        pack_row(ensure_parallelism(docs), aligned=aligned),
        **{name: F.col("aligned")[name] for name in _ALIGNMENT_FIELDS},
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count each ``(a_id, b_id)`` pair in ``links`` and flag the most frequent pairs per B id as ``is_best``."""

    def count_pairs(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "links", _COUNT_BATCH_BYTES):
            pairs, counts = (
                pa.array(_encode_link_keys(batch["links"])[0]).value_counts().flatten()
            )
            yield [*numbers(pairs).view("<u4").reshape(-1, 2).T, counts]

    partial_counts = map_partitions(
        aligned.select("links"), count_pairs, "a_id bigint, b_id bigint, count bigint"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(
    aligned: DataFrame, counts: DataFrame, pairs_per_pass: int = 2_000_000
) -> DataFrame:
    """Add ``n_best``, the number of a row's links that are best for their B id, and the ``count_sum`` of all its links.

    ``counts`` comes from :func:`count_links`; missing pairs count as 0, and tied pairs are all best. To avoid shuffling
    the rows, the counts (bounded by the two vocabulary sizes) are broadcast about ``pairs_per_pass`` at a time.
    """
    pair_key = (F.shiftleft("b_id", 32) + F.col("a_id")).alias("pair")
    counts = checkpoint(counts.select(pair_key, "count", "is_best"))
    n_passes = max(math.ceil(counts.count() / pairs_per_pass), 1)
    totals = pack_row(aligned, n_best=F.lit(0), count_sum=F.lit(0))
    for pass_index in range(n_passes):
        bucket = counts.where(F.pmod(F.hash("pair"), F.lit(n_passes)) == pass_index)
        scored = (checkpoint(totals) if pass_index else totals).withColumn(
            "own", _link_scores(F.col("row.links"), bucket)
        )
        totals = scored.selectExpr(
            "row",
            "n_best + own.n_best AS n_best",
            "count_sum + own.count_sum AS count_sum",
        )
    return unpack_row(totals, n_best=F.col("n_best"), count_sum=F.col("count_sum"))


def coalesce_intervals(
    a_widths: np.ndarray, b_widths: np.ndarray, link: LinkRule
) -> Alignment:
    """Align two token sequences that cover the same bytes, given their token widths."""
    widths = np.concatenate([a_widths, b_widths])
    ends = np.concatenate(
        [a_widths.cumsum(dtype=widths.dtype), b_widths.cumsum(dtype=widths.dtype)]
    )
    starts = ends - widths
    is_b = np.arange(len(widths)) >= len(a_widths)
    order = np.lexsort((is_b, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = gather(starts, order[1:]) >= np.maximum.accumulate(
        gather(ends, order[:-1])
    )

    # Each group starts with an A token, whose sorted position is the number of preceding A and B tokens.
    group_starts = np.flatnonzero(is_group_start)
    continuations = np.flatnonzero(~is_group_start)
    a_group_starts = gather(order, group_starts)
    b_linked = gather(np.cumsum(order >= len(a_widths)), continuations) - 1
    a_linked = continuations - b_linked - 1
    if link != "overlap":
        boundaries = starts if link == "start" else ends
        matches = np.flatnonzero(
            gather(boundaries, a_linked)
            == gather(boundaries[len(a_widths) :], b_linked)
        )
        a_linked = gather(a_linked, matches)
        b_linked = gather(b_linked, matches)
    offsets = np.append(a_group_starts, len(a_widths)), np.append(
        group_starts - a_group_starts, len(b_widths)
    )
    return Alignment(*offsets, a_linked, b_linked)


def _align_batch(
    a: Tokens, b: Tokens, link: LinkRule, labels: pa.Array
) -> pa.StructArray:
    """Compute ``_ALIGNMENT_FIELDS`` per text. Texts are aligned as one sequence, since no token spans two texts."""
    alignment = coalesce_intervals(a.widths, b.widths, link)
    group_offsets = alignment.a_offsets.searchsorted(a.offsets)
    link_offsets = alignment.a_linked.searchsorted(a.offsets)
    pairs = np.column_stack(
        [gather(a.ids, alignment.a_linked), gather(b.ids, alignment.b_linked)]
    ).astype("<u4", copy=False)
    counts = map(np.diff, (a.offsets, b.offsets, group_offsets, link_offsets))
    columns = [
        *counts,
        _format_groups(a, b, alignment, labels),
        binary_column(pairs.ravel(), 2 * link_offsets),
    ]
    return pa.StructArray.from_arrays(columns, list(_ALIGNMENT_FIELDS))


def _merge_part_alignments(parts: pa.StructArray) -> pa.StructArray:
    """Merge the alignments of a text's parts. If any part has no tokens, the merged alignment is empty."""
    *counts, groups, links = (
        parts if numbers(parts.field("n_a")).all() else parts[:0]
    ).flatten()
    offsets = np.array([0, len(groups)])
    joined = pc.binary_join(list_column(groups, offsets), ";"), pc.binary_join(
        list_column(links, offsets), b""
    )
    return pa.StructArray.from_arrays(
        [*(numbers(col).sum(keepdims=True) for col in counts), *joined],
        list(_ALIGNMENT_FIELDS),
    )


def _format_groups(
    a: Tokens, b: Tokens, alignment: Alignment, labels: pa.Array
) -> pa.Array:
    sizes = np.column_stack(
        [np.diff(alignment.a_offsets), np.diff(alignment.b_offsets)]
    )
    is_a = np.tile([True, False], len(sizes)).repeat(sizes.ravel())
    text_offsets = a.offsets + b.offsets
    label_indices = np.empty(len(is_a), np.uint32)
    label_indices[np.flatnonzero(is_a)], label_indices[np.flatnonzero(~is_a)] = (
        a.ids,
        b.ids,
    )
    label_indices *= len(_SEPARATORS)
    label_indices[
        alignment.a_offsets[1:] + alignment.b_offsets[:-1] - 1
    ] += _SEPARATORS.index("|")
    label_indices[
        alignment.a_offsets[1:] + alignment.b_offsets[1:] - 1
    ] += _SEPARATORS.index(";")
    label_indices[np.unique(text_offsets)[1:] - 1] += _SEPARATORS.index(
        ""
    ) - _SEPARATORS.index(";")
    data, offsets = raw_bytes(labels.take(label_indices))
    return binary_column(data, offsets[text_offsets]).view(pa.string())


def _encode_link_keys(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one int64 key per link, with the B id in the upper 32 bits, and the row offsets into those keys."""
    data, offsets = raw_bytes(links)
    return data.view("<i8"), offsets // 8


def _link_scores(links: Column, counts: DataFrame) -> Column:
    table = counts.toArrow().sort_by("pair")
    # Append a sentinel entry for pairs that are missing from these counts.
    sentinels = {"pair": np.iinfo(np.int64).max, "is_best": False, "count": 0}
    columns = [
        np.append(numbers(table[name]), sentinel)
        for name, sentinel in sentinels.items()
    ]
    broadcast = counts.sparkSession.sparkContext.broadcast(columns)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sorted_keys, *value_cols = broadcast.value
        for pairs, offsets in map(
            _encode_link_keys, slice_column_batches(batches, _SCORE_BATCH_BYTES)
        ):
            encoded = pa.array(pairs).dictionary_encode()
            positions = sorted_keys.searchsorted(numbers(encoded.dictionary))
            positions[sorted_keys[positions] != numbers(encoded.dictionary)] = -1
            sums = [
                np.diff(
                    lengths_to_offsets(col[positions].take(numbers(encoded.indices)))[
                        offsets
                    ]
                )
                for col in value_cols
            ]
            yield pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return F.arrow_udf(score_batches, "n_best bigint, count_sum bigint")(links)
