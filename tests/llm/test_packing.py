"""Test per-word tokenization, best-fit bin packing and the document-to-sequence round trip."""

import functools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ridecast.llm.packing import assemble_sequences, best_fit, pack_documents
from ridecast.llm.tokens import TextEncoder, tokenizer_file
from ridecast.sources.tables import create_local_dataframe
from tests.helpers import session_settings
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, table

WORD_TOKENIZER = tokenizer_file("word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\x0b\x1c\x85 ́\u030caAJÉßΣİ'7.,!漢😀",
    "it's",
    "'ll",
    "<|endoftext|>",
    "words",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_best_fit_selects_fullest_bin_with_capacity():
    bins, offsets, loads = best_fit(np.array([1, 7, 5, 4, 3]), capacity=10)
    assert (bins.tolist(), offsets.tolist(), loads.tolist()) == (
        [1, 0, 1, 1, 0],
        [9, 0, 0, 5, 7],
        [10, 10],
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *(generate_text(n, n % 60) for n in range(300)),
        generate_text("long", 20_000),
        "a " * 255,
        "a " * 256,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = table(spark, enumerate(texts), partitions=7)
    pieces_df = pack_documents(
        docs_df, WORD_TOKENIZER, capacity=256, end_id=1, fan_in=2
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }

    reconstructed = [[] for _ in texts]
    for row in pieces_df.orderBy("doc_id", "piece").collect():
        assert row.start == 256 * row.piece == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert max(map(len, sequences.values())) <= 256
    assert len(sequences) <= 1.03 * sum(map(len, reconstructed)) / 256


def test_merges_underfull_bins_hierarchically(spark):
    docs_df = table(spark, [(None, "a b c")] * 8 + [(1, "a b c")] * 32, partitions=20)
    pieces_pdf = pack_documents(
        docs_df, WORD_TOKENIZER, capacity=128, end_id=1, fan_in=3
    ).toPandas()
    assert len(pieces_pdf) == 40
    assert pieces_pdf.sequence_id.nunique() == math.ceil(40 * 4 / 128)
    for _, offsets in pieces_pdf.groupby("sequence_id").offset:
        assert sorted(offsets) == list(range(0, 4 * len(offsets), 4))


def test_merging_many_underfull_bins_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    partitions = [
        rng.integers(17, 28, 1500),
        [4],
        [3, 2],
        rng.integers(1, 32, 200),
        [7],
        [20] * 1100 + [27],
        [5],
    ]
    partition_dfs = (
        create_local_dataframe(
            spark, [(0, "a " * (length - 1)) for length in lengths], DOCUMENT_SCHEMA
        )
        for lengths in partitions
    )
    docs_df = functools.reduce(
        DataFrame.union, (df.coalesce(1).checkpoint() for df in partition_dfs)
    )
    with session_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        pieces_pdf = pack_documents(
            docs_df, WORD_TOKENIZER, capacity=32, end_id=1, fan_in=2
        ).toPandas()
    loads = pieces_pdf.groupby("sequence_id")["length"].sum()
    assert sorted(loads) == brute_force.pack_hierarchically(
        partitions, capacity=32, full=32, fan_in=2
    )
    sorted_pdf = pieces_pdf.sort_values("offset")
    assert (sorted_pdf["offset"] + sorted_pdf["length"]).equals(
        sorted_pdf.groupby("sequence_id")["length"].cumsum()
    )


def test_apart_by_packs_groups_into_separate_sequences(spark):
    rows = [(n, generate_text(n, 5), epoch) for n in range(40) for epoch in (None, 1)]
    docs_df = table(spark, rows, f"{DOCUMENT_SCHEMA}, epoch int", partitions=9)
    pieces_pdf = pack_documents(
        docs_df, WORD_TOKENIZER, capacity=4096, end_id=1, fan_in=2, apart_by="epoch"
    ).toPandas()
    assert sorted(
        map(
            tuple,
            pieces_pdf.groupby("sequence_id")["epoch"]
            .agg(["min", "max", "size"])
            .values,
        )
    ) == [
        (0, 0, 40),
        (1, 1, 40),
    ]


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            table(spark, []), WORD_TOKENIZER, capacity=16, end_id=1
        ).collect()
        == []
    )
