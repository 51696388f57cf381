"""Test multikey quicksort, phrase counts and collocation scores against brute-force counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridecast.llm import collocations, phrases
from ridecast.llm.collocations import mine_collocations, top_collocations
from ridecast.llm.multikey_quicksort import END, frequent_prefixes
from ridecast.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    generate_texts_with_duplicates,
    table,
)

TEXT_SCHEMA = "lang string, text string"
SUFFIXES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 3)),
    min_size=1,
)


def corpus():
    repeated_text = (
        "New York CITY, new\tyork  times; ÉTÉ été\rété. new\x1cyork new york\x0bcity hall: a b? a b c! "
        * 9
    )
    rows = [
        (["aa", "b b", "", None, "und"][n % 5], text)
        for n, text in enumerate(generate_texts_with_duplicates())
    ]
    return [
        *rows,
        *((lang, repeated_text) for lang in ("aa", "aa", None)),
        *(("odd", text) for text in EDGE_CASE_TEXTS * 6),
    ]


@settings(deadline=None, max_examples=200)
@given(SUFFIXES, st.integers(1, 6), st.integers(0, 2))
def test_counts_each_frequent_or_exempt_prefix_once(suffixes, min_count, exempt_length):
    counts = Counter()
    for symbols, weight in suffixes:
        counts.update(
            {tuple(symbols[:stop]): weight for stop in range(1, len(symbols) + 1)}
        )
    rows = np.array([symbols + [END] * (4 - len(symbols)) for symbols, _ in suffixes])
    actual = frequent_prefixes(
        rows,
        np.array([weight for _, weight in suffixes]),
        np.full(len(rows), exempt_length),
        min_count,
    )
    expected = [
        (prefix, count)
        for prefix, count in counts.items()
        if count >= min_count or len(prefix) <= exempt_length
    ]
    assert sorted(
        (tuple(rows[suffix, :length]), count) for suffix, length, count in zip(*actual)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("max_words", "bucket_suffixes"), [(5, 1 << 19), (5, 400), (1, 400)]
)
def test_counts_are_exact_regardless_of_bucket_size(
    spark, monkeypatch, max_words, bucket_suffixes
):
    monkeypatch.setattr(phrases, "_SUFFIXES_PER_STEP", 7000)
    counts = brute_force.phrase_counts(corpus(), max_words)
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
        if count >= 4
    ]
    result_df = phrases.count_phrases(
        table(spark, corpus(), TEXT_SCHEMA), max_words, 4, bucket_suffixes
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_skewed_phrases_are_split_across_buckets(spark, monkeypatch):
    original_count_bucket = phrases._count_bucket

    def count_with_size_limit(bucket, *args):
        if sum(map(len, bucket["lengths"].to_pylist())) > 2000:
            raise MemoryError("a bucket is twice its size")
        return original_count_bucket(bucket, *args)

    monkeypatch.setattr(phrases, "_count_bucket", count_with_size_limit)
    rows = [
        ("aa", f"of the w{n} {generate_text(n, 2)}. all rights are reserved by us")
        for n in range(4000)
    ]
    result_df = phrases.count_phrases(
        table(spark, rows, TEXT_SCHEMA), 5, 100, bucket_suffixes=1000
    )
    counts = {row.phrase: row["count"] for row in result_df.collect()}
    assert (
        counts["of the"] == counts["all rights are reserved by"] == 4000
        and counts[""] == 44_000
    )


@pytest.mark.parametrize("nested_percent", [100, 60])
def test_scores_nesting_and_ranks_match_brute_force(spark, nested_percent):
    expected = brute_force.collocations(corpus(), 5, 5, nested_percent)
    result_df = mine_collocations(
        table(spark, corpus(), TEXT_SCHEMA), 5, 5, nested_percent
    )
    assert sorted(result_df.collect()) == sorted(expected)

    ranks, expected_top = Counter(), []
    for lang, *fields in expected:
        ranks[lang] += 1
        expected_top += [(lang, ranks[lang], *fields)] * (ranks[lang] <= 7)
    assert sorted(top_collocations(result_df, 7).collect()) == sorted(expected_top)
    assert len(expected_top) < len(expected)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    a = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 10**13 + 3
    n = 9 * 10**14 + 1
    rows = [
        ("aa", "", 0, n),
        ("aa", "x", 1, left),
        ("aa", "y", 1, right),
        ("aa", "x y", 2, a),
    ]
    counts_df = create_local_dataframe(
        spark, rows, "lang string, phrase string, words int, count bigint"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert mine_collocations(counts_df).collect() == [
        ("aa", "x y", a, left, right, n, 1000 * a * n // (left * right))
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("aa", ""), ("aa", " .\n")]],
    ids=["no rows", "no words"],
)
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert (
        top_collocations(
            mine_collocations(table(spark, rows, TEXT_SCHEMA), min_count=1), 5
        ).collect()
        == []
    )
