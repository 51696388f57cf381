"""Test per-source targets, exact budget allocation and the mixed corpus."""

from collections import Counter

import pytest

from ridecast.llm.mixing import plan_mix
from tests.helpers import physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    collect_by_id,
    generate_text,
    table,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def make_source_rows():
    """Build rows for sources of 1000, 6000, 1500, 0 and 1500 words, in code point order with null last."""
    sizes = {
        "Z": [50] * 20,
        "a": [10, 30, 80] * 50,
        "é": [1500],
        "😀": [0, 0],
        None: [25] * 60,
    }
    doc_specs = [
        (source, size) for source, lengths in sizes.items() for size in lengths
    ]
    return [
        (n, generate_text(n, size).replace(" k", "\n k"), source)
        for n, (source, size) in enumerate(doc_specs)
    ]


def test_redistributes_excess_from_capped_sources_and_meets_budgets_exactly(spark):
    rows = make_source_rows()
    mix = plan_mix(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA), (3, 1, 2), budget=1.5, max_epochs=2
    )
    allocation = collect_by_id(mix.allocation())
    targets = {"Z": 2000, "a": 7000, "é": 3000, "😀": 0, None: 3000}
    words_by_source = Counter()
    for doc_id, text, source in rows:
        row = allocation[doc_id]
        assert (row["size"], row["target"]) == (
            len(brute_force.words(text)),
            pytest.approx(targets[source]),
        )
        assert row["size"] <= row["taken"] <= 2 * row["size"]
        words_by_source[source] += row["taken"]
    assert dict(words_by_source) == targets
    reordered_mix = plan_mix(
        table(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA, partitions=5),
        (3, 1, 2),
        budget=1.5,
        max_epochs=2,
    )
    assert collect_by_id(reordered_mix.allocation()) == allocation


def test_mixed_corpus_matches_allocation(spark):
    rows = [*make_source_rows(), (-1, generate_text("long", 60_000), "long")]
    mix = plan_mix(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        {"a": 1, "Z": 0.4, None: 0.1, "long": 8.5},
        budget=0.5,
    )
    allocation = collect_by_id(mix.allocation())
    mixed_rows = mix.documents().toArrow().to_pylist()
    texts = {row[0]: row[1] for row in rows}
    words_by_doc = Counter()
    words_by_source = Counter()
    for row in mixed_rows:
        assert texts[row["doc_id"]].startswith(row["text"])
        words_by_doc[row["doc_id"]] += len(brute_force.words(row["text"]))
        words_by_source[row["source"]] += len(brute_force.words(row["text"]))
    assert words_by_doc == {
        doc_id: row["taken"] for doc_id, row in allocation.items() if row["taken"]
    }
    assert words_by_source == {"a": 3500, "Z": 1400, None: 350, "long": 29_750}
    assert len({(row["doc_id"], row["epoch"]) for row in mixed_rows}) == len(mixed_rows)
    assert_other_columns_preserved(mixed_rows)
    assert not any(
        keyword in physical_plan(mix.documents())
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_allocates_duplicate_rows_evenly_and_handles_edge_case_texts(spark):
    rows = [(None, "one two three four five six seven eight", "same")] * 10
    mix = plan_mix(table(spark, rows, SOURCE_DOCUMENT_SCHEMA), (1,), budget=1.5)
    assert [row.taken for row in mix.allocation().collect()] == [12] * 10
    edge_case_mix = plan_mix(
        table(
            spark,
            [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
            SOURCE_DOCUMENT_SCHEMA,
        ),
        (1,),
        budget=5,
    )
    sizes = [len(brute_force.words(text)) for text in EDGE_CASE_TEXTS]
    assert [
        row.taken for row in edge_case_mix.allocation().orderBy("doc_id").collect()
    ] == [2 * size for size in sizes]


def test_handles_empty_input(spark):
    mix = plan_mix(table(spark, [], SOURCE_DOCUMENT_SCHEMA), (3, 1, 2))
    assert mix.allocation().collect() == mix.documents().collect() == []
