"""Collocation mining: find frequent phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.phrases import count_phrases
from ridecast.operators.joins import join_lookup
from ridecast.sources.workspace import checkpoint_and_clean_shuffles

_PHRASE_KEY = ["lang", "phrase"]
_RANKING_SHARDS = 256


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    nested_percent: int = 100,
    scale: int = 1000,
    bucket_suffixes: int = 1 << 19,
) -> DataFrame:
    """Return ``lang, phrase, a, l, r, n, score`` for phrases of 2 to ``max_words`` words in ``docs`` (``text, lang``).

    ``a`` is the phrase count (at least ``min_count``) and ``n`` is the total word count of its language. Each two-way
    split has left and right counts ``l`` and ``r`` and the exact score ``floor(scale * a * n / (l * r))``. The
    lowest-scoring split is used, with ties going to the earliest. A phrase is dropped if a longer phrase containing
    it accounts for at least ``nested_percent`` percent of its occurrences.

    Tokenization and counting follow :func:`~ridecast.llm.phrases.count_phrases`: null or empty texts are ignored, a
    null language becomes ``und``, duplicate rows are all counted, and long texts are processed in full, in bounded
    chunks. Other columns, including IDs, are not read. Empty input returns no rows.
    """
    counts = checkpoint_and_clean_shuffles(
        count_phrases(docs, max_words, min_count, bucket_suffixes)
    )
    candidates = counts.where("words >= 2").withColumnRenamed("count", "a")

    # A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    subphrase = F.explode(
        F.array(_first_words(F.col("words") - 1), _words_after(F.lit(1)))
    ).alias("phrase")
    extension_counts = (
        candidates.select("lang", subphrase, "a")
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("a").alias("around"))
    )
    is_nested = _to_decimal("around") * 100 >= _to_decimal("a") * nested_percent
    non_nested = candidates.join(extension_counts, _PHRASE_KEY, "left").where(
        F.isnull("around") | ~is_nested
    )

    splits = non_nested.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    for count_col, part in {
        "l": _first_words(F.col("k")),
        "r": _words_after(F.col("k")),
    }.items():
        part_counts = counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(count_col)
        )
        splits = splits.withColumn("part", part).join(part_counts, ["lang", "part"])
    splits = join_lookup(
        splits,
        counts.where("words = 0").select("lang", F.col("count").alias("n")),
        ["lang"],
    )
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * scale,
        _to_decimal("l") * _to_decimal("r"),
    )
    min_splits = splits.groupBy(*_PHRASE_KEY, "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    return min_splits.select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return the top collocations per language with a 1-based ``rank``, by score, then count, then phrase byte order.

    Phrases are ranked within hash shards first, so no single task sorts all phrases of the largest language.
    """
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    ranked = collocations
    for partition_cols in (
        ["lang", F.pmod(F.hash("phrase"), F.lit(_RANKING_SHARDS))],
        ["lang"],
    ):
        rank = (
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order))
            .cast("bigint")
        )
        ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= per_language)
    return ranked.select("lang", "rank", *collocations.drop("lang", "rank").columns)


def _first_words(count: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _words_after(count: Column) -> Column:
    return F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), count - F.col("words")
    )


def _to_decimal(count: str) -> Column:
    """Cast a count column to decimal, since products of counts can overflow 64 bits."""
    return F.col(count).cast("decimal(19, 0)")
