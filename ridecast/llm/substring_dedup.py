"""Word-level substring deduplication with prefix-partitioned suffix trees, keeping the first occurrence.

The prefilter in :mod:`ridecast.llm.segments` only excludes text that cannot repeat. All remaining suffixes are grouped
by variable-length prefixes, as in ERA (Mansour et al.): a prefix is extended until its group fits in memory. Each group
forms one subtree. Its deep internal nodes are right-maximal repeats, and merging those that overlap in a document
extends them to the left into maximal repeats. These alone determine what is removed.

Equal windows have equal anchors, so a segment is normally shuffled whole, keyed by its anchor, and the receiving task
splits its suffixes by prefix. If an anchor is too frequent for one task, its suffixes are shuffled by prefix instead.

A segment with many copies is shuffled once, weighted by its copy count. One extra leaf in its subtree represents all
later copies, and the match found for that leaf is then propagated to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    list_column,
    map_partitions,
    numbers,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rebatch_by_key,
)
from ridecast.llm.rows import DOC_KEY, unpack_row
from ridecast.llm.scratch import ScratchDir, with_join_hint
from ridecast.llm.segments import Alphabet, find_repeat_candidates, prepare_texts
from ridecast.llm.spans import attach_spans, span_bounds, without
from ridecast.llm.suffix_trees import build_tree, sort_suffixes, split_by_prefix
from ridecast.llm.words import split_words, word_hashes
from ridecast.operators.joins import join_lookup

_POSITION_KEY = [*DOC_KEY, "start"]


def _word_excerpts(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    words, offsets = split_words(texts)
    return pc.binary_join(
        list_column(
            words.take(concat_ranges(offsets[rows] + starts, lengths)),
            lengths_to_offsets(lengths),
        ),
        " ",
    )


WORD_ALPHABET = Alphabet("string", 1 << 20, word_hashes, _word_excerpts)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, subtree_size: int = 20_000
) -> DataFrame:
    """Remove each word covered by a sequence of ``min_words`` words that also occurs earlier in ``docs``.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Words are compared without
    normalization. Every row (``doc_id, text, ...``) is returned with its ``text`` deduplicated, plus ``n_words``,
    ``n_removed`` and the removed word ``spans``, which overwrite existing columns of those names. Whitespace following
    a span is removed with it; all other whitespace is preserved.

    A null text stays null and has no words. Null ids sort last, and ties on id are broken by text hash. Duplicate rows
    count as one document, so neither precedes the other. Long texts are searched in full, in bounded chunks, and empty
    input gives empty output. ``subtree_size`` is the target suffix count per subtree and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    with ScratchDir(docs.sparkSession) as scratch:
        candidates = find_repeat_candidates(
            prepare_texts(docs, WORD_ALPHABET),
            WORD_ALPHABET,
            min_words,
            -(-min_words // 3),
            scratch,
            index_all=True,
        )
        suffixes = _partition_suffixes(
            candidates.contested, min_words, subtree_size, scratch
        )
        repeats = scratch.store(_find_repeated_spans(suffixes, min_words, subtree_size))
        docs_with_spans = attach_spans(
            docs, _propagate_to_copies(repeats, candidates.copies), scratch
        )

    remove_spans_udf = F.arrow_udf(_remove_word_spans, "text string, n_words bigint")
    return unpack_row(
        docs_with_spans.withColumn("cut", remove_spans_udf("row.text", "spans")),
        text=F.coalesce("cut.text", "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("n_removed"),
        spans=F.col("spans"),
    )


def _partition_suffixes(
    segments: DataFrame, window: int, limit: int, scratch: ScratchDir
) -> DataFrame:
    """Assign suffixes to groups by anchor, or by prefix for skewed anchors.

    Returns ``group, doc, variant, start, weight, text, whole``. A ``whole`` row represents all suffixes of its text.
    """
    is_skewed = F.col("rivals") > limit
    columns = (
        "anchor AS group",
        *DOC_KEY,
        "origin AS start",
        "copies AS weight",
        "text",
        "true AS whole",
    )
    by_anchor = segments.where(~is_skewed).selectExpr(*columns)
    if segments.where(is_skewed).isEmpty():
        return by_anchor
    by_prefix = _group_by_prefix(
        _explode_suffixes(segments.where(is_skewed), window), window, limit, scratch
    )
    return by_anchor.union(
        by_prefix.selectExpr("subtree", *_POSITION_KEY, "weight", "suffix", "false")
    )


def _explode_suffixes(segments: DataFrame, window: int) -> DataFrame:
    """Explode each segment into its suffixes of at least ``window`` words.

    Only the longest carries the segment's ``weight``, because in a copy it already covers all the shorter ones.
    """
    counted = segments.withColumn("words", F.size(F.split("text", " ")))
    exploded = counted.withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), F.col("words") - window))
    )
    suffix = F.expr("substring_index(text, ' ', skipped - words)")
    exprs = "origin + skipped AS start", "IF(skipped = 0, copies, 1) AS weight"
    return exploded.select(*DOC_KEY, *map(F.expr, exprs), suffix.alias("suffix"))


def _group_by_prefix(
    suffixes: DataFrame, window: int, limit: int, scratch: ScratchDir
) -> DataFrame:
    """Add ``subtree``, a hash of the shortest prefix of 1, 2, 4, ... words shared by at most ``limit`` suffixes."""
    size, prefix_len = F.count("*").alias("size"), 1
    grouped = suffixes.withColumns(
        {"subtree": F.xxhash64(F.substring_index("suffix", " ", 1)), "new": F.lit(True)}
    )
    while prefix_len < window:
        skewed_groups = scratch.store(
            grouped.where("new")
            .groupBy("subtree")
            .agg(size)
            .where(F.col("size") > limit)
        )
        if skewed_groups.isEmpty():
            return grouped.drop("new")
        prefix_len = min(2 * prefix_len, window)
        is_skewed = F.col("size").isNotNull()
        new_key = F.when(
            is_skewed, F.xxhash64(F.substring_index("suffix", " ", prefix_len))
        ).otherwise(F.col("subtree"))
        joined = join_lookup(grouped, skewed_groups, ["subtree"], "left")
        grouped = joined.withColumns({"subtree": new_key, "new": is_skewed}).drop(
            "size"
        )
    return _split_skewed_groups(grouped.drop("new"), limit, scratch)


def _split_skewed_groups(
    grouped: DataFrame, limit: int, scratch: ScratchDir
) -> DataFrame:
    """Salt oversized groups whose suffixes share a full window.

    The earliest suffix is replicated to every salt bucket, since all the others repeat it.
    """
    leaf = F.struct(*_POSITION_KEY, "weight", "suffix")
    bucket_counts = (
        grouped.groupBy("subtree")
        .agg(F.ceil(F.count("*") / limit).alias("parts"))
        .where("parts > 1")
    )
    joined = join_lookup(grouped, bucket_counts, ["subtree"], "left")
    earliest = scratch.store(
        joined.where("parts > 1")
        .groupBy("subtree", "parts")
        .agg(F.min(leaf).alias("leaf"))
    )

    salted = joined.select(
        "subtree",
        F.pmod(F.xxhash64(*_POSITION_KEY), "parts").alias("part"),
        leaf.alias("leaf"),
    )
    replicated = earliest.select(
        "subtree",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "leaf",
    )
    return salted.unionByName(replicated).select(
        F.xxhash64("subtree", "part").alias("subtree"), "leaf.*"
    )


def _find_repeated_spans(suffixes: DataFrame, window: int, limit: int) -> DataFrame:
    """Find spans that repeat earlier text. ``in_copies`` marks those that apply to a position's later copies."""

    def search_partition(batches: Batches) -> Iterator[list]:
        for texts in rebatch_by_key(batches, "group", limit):
            yield from _search_subtrees(texts, window, limit)

    partitioned = suffixes.repartition("group").sortWithinPartitions("group")
    return map_partitions(
        partitioned,
        search_partition,
        "doc bigint, variant bigint, start int, in_copies boolean, length int",
    )


def _search_subtrees(texts: pa.RecordBatch, window: int, limit: int) -> Iterator[list]:
    """Build one subtree at a time, from depth ``window`` down, and yield the leaves that have an earlier match."""
    words, offsets = split_words(texts["text"])
    symbols = numbers(words.dictionary_encode().indices)
    word_rows = owners(offsets)
    doc, variant, origin, weight, whole = (
        numbers(texts[name]) for name in (*_POSITION_KEY, "weight", "whole")
    )
    suffixes = concat_ranges(
        offsets[:-1], np.where(whole, np.diff(offsets) - window + 1, 1)
    )
    for group in split_by_prefix(symbols, suffixes, limit, window):
        starts = np.append(
            group,
            group[
                (group == offsets[word_rows[group]]) & (weight[word_rows[group]] > 1)
            ],
        )
        order, lcp = sort_suffixes(
            symbols, starts, offsets[word_rows[starts] + 1] - starts
        )
        repeated = np.flatnonzero(
            np.append(lcp >= window, False) | np.append(False, lcp >= window)
        )
        if len(repeated):
            leaves = order[repeated]
            rows = word_rows[starts[order[repeated]]]
            positions = (
                doc[rows],
                variant[rows],
                origin[rows] + starts[leaves] - offsets[rows],
                leaves >= len(group),
            )
            match_lengths = build_tree(lcp[repeated[:-1]]).earlier_matches(
                _dense_rank(np.stack(positions))
            )
            yield [
                column[match_lengths >= window]
                for column in (*positions, match_lengths)
            ]


def _propagate_to_copies(repeats: DataFrame, copies: DataFrame) -> DataFrame:
    """Expand each ``in_copies`` span to all later copies and union the result with the directly matched spans."""
    first = F.struct(*(F.col("first")[name].alias(name) for name in _POSITION_KEY))
    later_copies = copies.select(*_POSITION_KEY, first.alias("first")).where(
        F.struct(*_POSITION_KEY) != F.col("first")
    )
    copy_spans = repeats.where("in_copies").select(
        F.struct(*_POSITION_KEY).alias("first"), "length"
    )
    propagated = later_copies.join(with_join_hint(copy_spans), "first").drop("first")
    return repeats.where("NOT in_copies").drop("in_copies").unionByName(propagated)


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys[::-1])
    rank = np.empty(keys.shape[1], np.int64)
    rank[order] = lengths_to_offsets(np.diff(keys[:, order]).any(axis=0))
    return rank


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its word spans removed (null if it has no spans) and its original word count."""
    cleaned, word_counts = [], []
    for text, bounds in zip(texts.cast(pa.binary()), span_bounds(spans)):
        data = text.as_py() or b""
        codes = np.frombuffer(b" " + data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        is_start = is_space[:-1] > is_space[1:]
        word_counts.append(np.count_nonzero(is_start))
        cleaned.append(
            without(data, np.append(np.flatnonzero(is_start), len(data))[bounds])
            if len(bounds)
            else None
        )
    columns = [
        pa.array(cleaned, pa.binary()).view(pa.string()),
        pa.array(word_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
