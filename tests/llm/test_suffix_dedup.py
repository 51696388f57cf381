"""Test the multi-string Burrows-Wheeler transform, candidate segmentation and byte-level substring deduplication."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridecast.llm.batches import lengths_to_offsets
from ridecast.llm.bwt import build_indexes
from ridecast.llm.scratch import resolve_filesystem
from ridecast.llm.segments import iter_segment_batches
from ridecast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_preserved,
    collect_by_id,
    generate_text,
    generate_texts_with_duplicates,
    table,
)

STRINGS = st.lists(st.text("abc", max_size=24).map(str.encode), min_size=1, max_size=8)


def end_to_end(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(string) for string in strings]
    )


def assert_indexes_are_sorted_suffixes(collections, max_lcp, block_rows, scratch_dir):
    indexes = build_indexes(
        list(map(end_to_end, collections)), max_lcp, scratch_dir.as_uri(), block_rows
    )
    for texts, index in zip(collections, indexes, strict=True):
        expected = sorted(
            (text[offset:], -len(text), i, offset)
            for i, text in enumerate(texts)
            for offset in range(len(text) + 1)
        )
        assert list(zip(*index.suffixes(np.array(list(map(len, texts)))))) == [
            row[2:] for row in expected
        ]
        lcp_lengths = [
            len(os.path.commonprefix([prev[0], row[0]]))
            for prev, row in zip(expected, expected[1:])
        ]
        assert index.lcp.tolist() == [
            0,
            *(min(length, max_lcp) for length in lcp_lengths),
        ]
        n_passes = 1 + max(
            len(text) for collection in collections for text in collection
        )
        assert [file.name for file in scratch_dir.glob("*/*")] == [f"pass-{n_passes}"]
    assert not list(scratch_dir.iterdir())


@settings(deadline=None, max_examples=150)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 6), st.integers(1, 40))
def test_indexes_sharing_scratch_files_match_sorted_suffixes(
    tmp_path_factory, collections, max_lcp, block_rows
):
    assert_indexes_are_sorted_suffixes(
        collections, max_lcp, block_rows, tmp_path_factory.mktemp("passes")
    )


def test_index_handles_all_byte_values_and_long_common_prefixes(tmp_path):
    collections = [[bytes(range(256)) * 2, bytes(range(256)) + b"\0" * 60], [b"plain"]]
    assert_indexes_are_sorted_suffixes(collections, 300, 64, tmp_path)


def test_rejects_filesystem_that_requires_hadoop_config():
    with pytest.raises(ValueError, match="does not see Hadoop's settings"):
        resolve_filesystem("viewfs://cluster/work")


@settings(deadline=None, max_examples=300)
@given(STRINGS, st.integers(1, 4), st.integers(0, 5), st.integers(1, 200))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    strings, ngram_size, extra_bytes, step
):
    window_size = ngram_size + extra_bytes
    anchors = {}
    positions = []
    batches = iter_segment_batches(*end_to_end(strings), window_size, ngram_size, step)
    for row, start, length, anchor, _, may_repeat in (
        segment for batch in batches for segment in zip(*batch)
    ):
        starts = range(start, start + length - window_size + 1)
        windows = [strings[row][offset : offset + window_size] for offset in starts]
        positions += [(row, offset) for offset in starts]
        assert all(anchors.setdefault(content, anchor) == anchor for content in windows)
        assert may_repeat or len(set(windows)) == len(windows)
    assert positions == [
        (row, offset)
        for row, text in enumerate(strings)
        for offset in range(len(text) - window_size + 1)
    ]


@pytest.mark.parametrize(("window", "collection_size"), [(200, 4096), (40, 6)])
def test_dedup_matches_brute_force(spark, window, collection_size):
    texts = generate_texts_with_duplicates()
    result = collect_by_id(
        remove_repeated_bytes(table(spark, enumerate(texts)), window, collection_size)
    )
    assert len(result) == len(texts)
    for doc_id, mask in enumerate(brute_force.mark_duplicate_bytes(texts, window)):
        row, data = result[doc_id], np.frombuffer(
            (texts[doc_id] or "").encode(), np.uint8
        )
        assert (row["n_bytes"], row["n_removed"], row["kept"]) == (
            len(data),
            mask.sum(),
            data[~mask].tobytes(),
        )
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        assert [
            boundary for span in row["spans"] for boundary in span.values()
        ] == boundaries.tolist()
    assert_other_columns_preserved(result.values(), replaced=("spans", "kept"))


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    duplicate_text, unique_text, null_id_text, split_text = (
        generate_text(seed, 60) for seed in range(4)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, null_id_text),
        (2, split_text[:150]),
        (3, split_text[150:300]),
        (4, split_text),
    ]
    result = remove_repeated_bytes(table(spark, rows)).collect()
    assert len(result) == len(rows)
    assert all(
        row.n_removed == (row.n_bytes if row.text == duplicate_text else 0)
        for row in result
    )


def test_handles_empty_table(spark):
    assert remove_repeated_bytes(table(spark, [])).collect() == []
