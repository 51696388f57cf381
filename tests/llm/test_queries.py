"""Test the queries and pipeline on the sample tables, with edge-case rows and injected task failures."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from ridecast.llm import queries, queries_sql
from ridecast.llm.tokens import tokenizer_file
from ridecast.sources.tables import write_table
from tests.helpers import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    collect_by_id,
)


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    repetitive_text = "Row, row your boat gently down the stream. Down the hill! " * 120
    vector = pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"][1].as_py()
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate([*EDGE_CASE_TEXTS * 2, repetitive_text], 1)
        ],
        "pages": [
            {"page_id": -n, "html": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ],
        "embeddings": [
            {"vec_id": -20},
            *({"vec_id": -n, "embedding": [n * x for x in vector]} for n in (1, 2)),
        ],
    }
    for name, rows in edge_case_rows.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([sample, sample.from_pylist(rows, sample.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def failing_first_attempts(spark, monkeypatch):
    """Fail the first attempt of every mapInArrow task after it finishes its work, including file writes."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", failing_map_in_arrow)


@pytest.mark.usefixtures("failing_first_attempts")
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.jaccard_groups, queries_sql.JACCARD_COMPONENTS),
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.phrase_collocations, queries_sql.TOP_COLLOCATIONS),
    ],
    ids=["substrings", "jaccard", "warc", "collocations"],
)
def test_query_matches_sql_after_task_retries(spark, corpus_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        assert_matches_sql(query(spark, corpus_dir), conn, statement)


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


def test_suffix_array_dedup_matches_brute_force(spark, corpus_dir, texts):
    expected = []
    for (doc_id, text), mask in zip(
        texts.items(), brute_force.mark_duplicate_bytes(texts.values(), 200)
    ):
        retained_bytes = np.frombuffer((text or "").encode(), np.uint8)[~mask]
        n_spans = np.count_nonzero(np.diff(mask.astype(int), prepend=0) == 1)
        expected.append(
            (
                doc_id,
                len(mask),
                mask.sum(),
                n_spans,
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert sorted(queries.suffix_array_dedup(spark, corpus_dir).collect()) == sorted(
        expected
    )


def test_packing_preserves_token_ids_and_uses_no_more_sequences_than_best_fit(
    spark, corpus_dir, texts
):
    tokenizer, expected = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(token_ids, range(4096, len(token_ids), 4096)))
        expected += [
            (doc_id, piece, 4096 * piece, len(chunk), zlib.crc32(chunk))
            for piece, chunk in chunks
        ]
    pieces = queries.best_fit_packing(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in pieces) == sorted(expected)
    assert len({row.sequence_id for row in pieces}) <= len(
        brute_force.pack_best_fit_decreasing([row[3] for row in expected], 4096)
    )


def test_embedding_dedup_matches_pairwise_cosine_similarity(spark, corpus_dir):
    rows = (
        pq.read_table(f"{corpus_dir}/embeddings.parquet")
        .to_pandas()
        .dropna(subset="embedding")
    )
    vectors = np.stack(rows["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    components = brute_force.label_connected_components(
        rows["vec_id"], np.argwhere(adjacency)
    )
    expected = [
        (vec_id, degree, root, vec_id == root)
        for vec_id, degree, root in zip(
            rows["vec_id"], adjacency.sum(axis=1), components
        )
    ]
    assert adjacency.any()
    assert sorted(queries.embedding_near_dedup(spark, corpus_dir).collect()) == sorted(
        [*expected, (-20, 0, -20, True)]
    )


def test_lattice_scores_use_counts_from_training_split(spark, corpus_dir, texts):
    tokens_by_doc = {
        doc_id: [*brute_force.words(brute_force.lower_ascii(text)), None]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    result = collect_by_id(queries.lattice_scores(spark, corpus_dir))
    for doc_id, tokens in tokens_by_doc.items():
        base_score = np.log10(
            [(counts[token] + 1) / (total + len(counts) + 1) for token in tokens]
        ).sum()
        actual = [
            result[doc_id][name]
            for name in (
                "held_out",
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
            )
        ]
        assert actual == [
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(base_score),
        ]


def test_source_mixing_meets_per_source_targets(spark, corpus_dir, texts):
    mixture = queries.source_mixing(spark, corpus_dir).toPandas()
    assert dict(zip(mixture["doc_id"], mixture["size"])) == {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    sources = mixture.groupby("source", dropna=False).agg(
        {"size": "sum", "target": "mean", "taken": "sum"}
    )
    targets = brute_force.compute_mixture_targets(
        list(sources["size"]), np.resize([3, 1, 2], len(sources)), 1.5, 2
    )
    assert list(sources["target"]) == pytest.approx(targets)
    assert (
        list(sources["taken"]) == pytest.approx(targets, abs=0.51)
        and (mixture["taken"] <= 2 * mixture["size"]).all()
    )


def test_token_counts_match_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    counts = {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.token_counts(spark, corpus_dir).collect()) == sorted(expected)
    assert min(counts.values()) <= 2048 < max(counts.values())


@pytest.mark.usefixtures("failing_first_attempts")
def test_tokenizer_alignment_matches_brute_force(spark, corpus_dir, texts):
    expected = {}
    for doc_id, row in zip(texts, brute_force.rated_alignments(texts.values(), "end")):
        groups, _ = row.pop("groups"), row.pop("links")
        expected[doc_id] = {
            "doc_id": doc_id,
            **row,
            "groups_sha256": groups and hashlib.sha256(groups.encode()).hexdigest(),
        }
    assert collect_by_id(queries.tokenizer_alignment(spark, corpus_dir)) == expected


def test_language_id_is_accurate_on_held_out_documents(spark, corpus_dir):
    docs = collect_by_id(queries.read_table(spark, corpus_dir, "documents"))
    result = collect_by_id(queries.language_id(spark, corpus_dir))
    assert {doc_id: row["held_out"] for doc_id, row in result.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs
    }
    is_correct = [
        row["lang_pred"] == docs[doc_id]["lang"]
        for doc_id, row in result.items()
        if row["held_out"] and docs[doc_id]["lang"]
    ]
    assert np.mean(is_correct) >= 0.95


def test_approximate_neighbours_reach_90_percent_recall(spark, corpus_dir):
    embeddings = (
        pq.read_table(f"{corpus_dir}/embeddings.parquet")
        .to_pandas()
        .set_index("vec_id")["embedding"]
        .dropna()
    )
    vectors = np.stack(embeddings).astype(float)
    neighbours = queries.approximate_neighbours(spark, corpus_dir).collect()
    ranked = {
        vec_id: embeddings.index[np.argsort(-vectors @ embeddings[vec_id])].drop(vec_id)
        for vec_id in embeddings.index
        if vec_id % 20 == 0
    }
    assert Counter(row.query_id for row in neighbours) == dict.fromkeys(ranked, 20)
    assert (
        np.mean([row.vec_id in ranked[row.query_id][:20] for row in neighbours]) >= 0.9
    )


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, corpus_dir, tmp_path
):
    input_df = queries.read_table(spark, corpus_dir, "documents")
    docs = input_df.union(input_df.where("doc_id % 50 = 0")).selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    expected_dtypes = docs.dtypes
    snapshots = [docs.toArrow().to_pylist()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = write_table(stage(spark, docs, corpus_dir), str(tmp_path / name))
        snapshots.append(docs.orderBy("doc_id").toArrow().to_pylist())
    raw, lang_filtered, doc_deduped, span_deduped, mixed, pieces = snapshots

    labelled_ids = {row["doc_id"] for row in raw if row["lang"]}
    assert len(labelled_ids & {row["doc_id"] for row in lang_filtered}) >= 0.98 * len(
        labelled_ids
    )
    assert all(any(map(str.isalpha, row["text"])) for row in lang_filtered)

    similar_pairs = brute_force.find_jaccard_pairs(
        [brute_force.shingles(row["text"]) for row in lang_filtered]
    )
    components = brute_force.label_connected_components(
        [row["doc_id"] for row in lang_filtered], similar_pairs
    )
    assert [row["doc_id"] for row in doc_deduped] == sorted(set(components))

    retained_words = brute_force.remove_duplicate_spans(
        [row["text"] for row in doc_deduped], 20
    )
    assert [brute_force.words(row["text"]) for row in span_deduped] == retained_words
    assert span_deduped != doc_deduped

    assert sum(len(brute_force.words(row["text"])) for row in mixed) == pytest.approx(
        1.5 * sum(map(len, retained_words)), abs=11
    )
    assert max(Counter(row["doc_id"] for row in mixed).values()) == 2
    assert all(row["n_chars"] in (None, len(row["text"])) for row in mixed)
    assert_other_columns_preserved(mixed)

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    encoded = [
        np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4") for row in mixed
    ]
    checksums = [
        zlib.crc32(ids[offset : offset + 4096])
        for ids in encoded
        for offset in range(0, len(ids), 4096)
    ]
    assert Counter(row["ids_crc32"] for row in pieces) == Counter(checksums)
    assert (
        len({row["sequence_id"] for row in pieces}) <= sum(map(len, encoded)) / 4096 + 2
    )
    assert len({(row["doc_id"], row["epoch"], row["piece"]) for row in pieces}) == len(
        pieces
    )
    assert len({(row["doc_id"], row["sequence_id"]) for row in pieces}) == len(pieces)


def test_pipeline_handles_large_document_with_null_id(spark, corpus_dir, tmp_path):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    words = [
        word
        for row in docs.to_pylist()
        if row["lang"] == "en"
        for word in brute_force.words(row["text"])
    ]
    large_doc = {
        "text": " ".join(np.random.default_rng(0).choice(words, 150_000)),
        "source": "a source of its own",
    }
    pq.write_table(
        pa.concat_tables([docs, docs.from_pylist([large_doc], docs.schema)]),
        tmp_path / "documents.parquet",
    )
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .where("doc_id IS NULL AND epoch = 0")
        .orderBy("piece")
        .collect()
    )
    assert len(pieces) > 10 and [row.start for row in pieces] == list(
        range(0, 4096 * len(pieces), 4096)
    )


def test_pipeline_handles_empty_table(spark, corpus_dir, tmp_path):
    pq.write_table(
        pq.read_schema(f"{corpus_dir}/documents.parquet").empty_table(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
