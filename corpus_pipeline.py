"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All but the last preserve the
input schema and update ``n_chars`` whenever ``text`` changes. Every stage accepts empty tables and null ids,
processes texts of any length in full, and passes through extra columns regardless of their names. See each stage's
docstring for how it otherwise handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.jaccard_join import drop_near_duplicates
from ridecast.llm.language_id import UNDETERMINED, fit_language_model
from ridecast.llm.mixing import with_epochs
from ridecast.llm.queries import MAX_EPOCHS, read_table, training_mix, training_pieces
from ridecast.llm.rows import pack_row, unpack_row
from ridecast.llm.scratch import ScratchDir
from ridecast.llm.substring_dedup import remove_repeated_passages

# A bilingual text still scores about 0.5 for one of its languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. Labels are optional, but if no row has one the result is empty.
    """
    scored = fit_language_model(docs).predict(_select_input_columns(docs, "text"))
    return unpack_row(
        scored.where(
            (F.col("lang_pred") != UNDETERMINED)
            & (F.col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and identical or near-identical texts, keeping the row with the smallest id."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that occurred earlier. All rows are kept, even if the text is null or ends up empty."""
    return _apply_text_edits(
        remove_repeated_passages(
            _select_input_columns(docs, "doc_id", "text"), min_words=20
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's share of words. Documents with no words are dropped."""
    return _apply_text_edits(
        training_mix(
            _select_input_columns(docs, "doc_id", "text", "source")
        ).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning token ids and a position per ``doc_id``, ``epoch`` and ``piece``.

    Epochs are packed separately, so no sequence repeats a document. A null or empty text yields only the end token.
    """
    return training_pieces(
        with_epochs(docs.select("doc_id", "text"), MAX_EPOCHS), apart_by="epoch"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to the shared scratch directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)


def _select_input_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Expose only an operator's input columns, so that its output cannot overwrite the other columns."""
    return pack_row(docs, **{name: F.col(name) for name in names})


def _apply_text_edits(edited: DataFrame) -> DataFrame:
    updates = {"text": F.col("text")}
    if "n_chars" in (row_schema := edited.schema["row"].dataType).names:
        new_length = F.length("text").cast(row_schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            F.col("text") != F.col("row.text"), new_length
        ).otherwise(F.col("row.n_chars"))
    return unpack_row(edited, **updates)
