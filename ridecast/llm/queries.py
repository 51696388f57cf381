"""Queries that run each operator on a full table with production settings, given a session and a data directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.alignment import align_tokens, count_links, score_links
from ridecast.llm.collocations import mine_collocations, top_collocations
from ridecast.llm.embedding_dedup import group_similar_embeddings
from ridecast.llm.jaccard_join import group_near_duplicates
from ridecast.llm.language_id import fit_language_model
from ridecast.llm.lattice import PieceVocabulary
from ridecast.llm.lm_scoring import score_documents
from ridecast.llm.mixing import MixPlan, plan_mix
from ridecast.llm.neighbours import nearest_neighbours
from ridecast.llm.packing import pack_documents
from ridecast.llm.scratch import ScratchDir
from ridecast.llm.substring_dedup import remove_repeated_passages
from ridecast.llm.suffix_dedup import remove_repeated_bytes
from ridecast.llm.token_counts import count_tokens
from ridecast.llm.tokens import tokenizer_file
from ridecast.llm.warc import read_warc, write_warc
from ridecast.llm.words import normalize_whitespace

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def held_out(folds: int) -> Column:
    """Return a predicate that selects the holdout fold, one of ``folds``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling 3, 1, 2 and at most two epochs per source."""
    return plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=MAX_EPOCHS)


def training_pieces(docs: DataFrame, apart_by: str | None = None) -> DataFrame:
    """Pack documents, each terminated by token id 1, into 4096-token sequences and checksum each piece's token ids."""
    pieces = pack_documents(
        docs,
        tokenizer_file(PACKING_TOKENIZER),
        capacity=4096,
        end_id=1,
        apart_by=apart_by,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    group_columns = [apart_by] if apart_by else []
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "ids",
        *group_columns,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus and return per-document statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its group, and whether it is the representative."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return group_similar_embeddings(embeddings, min_cosine=0.95).drop("embedding")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that occurred earlier in the corpus and return per-document statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksum = F.sha2(normalize_whitespace(F.coalesce("text", F.lit(""))), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(docs, min_words=20).select(
        "doc_id", "n_words", "n_removed", checksum
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under the word-frequency and subword-lattice models, with a 1/7 holdout."""
    vocabulary = PieceVocabulary.from_sentencepiece(tokenizer_file(SCORING_VOCABULARY))
    return score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, held_out(7)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, data_dir, "documents")).allocation()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(4).alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return model.predict(docs.drop("lang")).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to shared storage as WARC, read them back with verification, and return record metadata."""
    warc_dir = ScratchDir(spark).folder
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at Jaccard similarity >= 0.75."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs, threshold=0.75, shingle_words=5).drop("text")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    collocations = mine_collocations(
        read_table(spark, data_dir, "documents"),
        max_words=5,
        min_count=100,
        nested_percent=100,
    )
    return top_collocations(collocations, per_language=2000)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score token pairs that share an end offset by corpus frequency."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, *map(tokenizer_file, ALIGNED_TOKENIZERS), link="end")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    materialized = ScratchDir(spark).store(
        aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    )
    scored = score_links(materialized, count_links(materialized))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, tokenizer_file(PACKING_TOKENIZER))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit")
    )
