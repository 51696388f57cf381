"""Mix sources to target weights using only built-in Spark functions.

Every document gets a hash key, which gives each source a random but deterministic order. A source's budget is a number
of full epochs plus a remainder; prefix sums of word counts in key order find the document at which the remainder is
exhausted. The plan needs only this one cutoff per source, so applying it does not sort any text.

Null text has zero words, and a null source is treated as a separate source, ordered last. Ids are only used in the
hash key, so they may be null or non-unique. Duplicate rows are each counted; if the cutoff falls on them, they split
the remaining words equally, rounded down. Long texts are counted in full and may be truncated at the cutoff. Empty
input produces an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.rows import alias_columns, pack_row, unpack_row
from ridecast.llm.words import NOT_SPACE, SPACE, word_count
from ridecast.operators.joins import join_lookup
from ridecast.operators.ordering import number_rows
from ridecast.sources.workspace import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for ``docs``: per-document word counts and per-source cutoffs."""

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per input row. ``taken`` includes repeats."""
        words_taken = _full_copy_count() * F.col("size") + _partial_word_count()
        joined = join_lookup(self.sizes, self.cuts, ["origin"])
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy of an input row, with a zero-based ``epoch``.

        The document at a source's cutoff is truncated to fit the word budget. Documents without words are dropped.
        An existing ``epoch`` column is overwritten.
        """
        non_empty = pack_row(
            self.docs.where(F.col("text").rlike(NOT_SPACE)),
            **_placement_columns(self.seed),
        )
        joined = join_lookup(non_empty, self.cuts, ["origin"])
        copies = _full_copy_count() + (_partial_word_count() > 0).cast("bigint")
        exploded = joined.where(copies > 0).withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), copies - 1))
        )
        prefix_pattern = F.format_string(
            f"^(?:{SPACE}*+{NOT_SPACE}++){{%d}}+", "cut_words"
        )
        truncated = F.regexp_substr("row.text", prefix_pattern)
        text = F.when(F.col("epoch") < _full_copy_count(), F.col("row.text")).otherwise(
            truncated
        )
        return unpack_row(exploded, text=text, epoch=F.col("epoch").cast("int"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the word count of ``docs`` (``doc_id, text, source``) across sources by weight.

    ``weights`` is either a mapping by source, where unlisted sources get zero weight, or a sequence that is cycled over
    the sources in code point order. Each source is capped at ``max_epochs`` times its word count; any shortfall is
    redistributed to the other sources by weight.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_epochs) < 0:
        raise ValueError(
            "a mix needs at least one weight, and no negative weight, budget or number of epochs"
        )
    sizes = checkpoint(
        docs.select(
            "doc_id",
            word_count("text").alias("size"),
            *alias_columns(_placement_columns(seed)),
        )
    )

    key_sizes = sizes.groupBy("origin", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    partitioned = checkpoint(
        key_sizes.repartitionByRange("origin", "key").withColumn(
            "range", F.spark_partition_id()
        )
    )
    range_sizes = checkpoint(
        partitioned.groupBy("origin", "range").agg(F.sum("words").alias("words"))
    )
    sources = _with_targets(
        _assign_source_weights(range_sizes, weights), budget, max_epochs
    )

    words = F.round("target").cast("bigint")
    epoch_words = F.greatest("source_size", F.lit(1))
    sources = sources.withColumns(
        {
            "epochs": F.call_function("div", words, epoch_words),
            "left": words % epoch_words,
        }
    )
    cutoff_range = _find_budget_cutoffs(
        range_sizes, sources.select("origin", "left"), "range"
    )
    cutoff_key = _find_budget_cutoffs(
        partitioned, cutoff_range.select("origin", "range", "left"), "key"
    )
    cutoff = cutoff_key.select(
        "origin",
        F.col("key").alias("cut_key"),
        F.expr("left DIV copies").alias("cut_words"),
    )
    cuts = sources.select("origin", "source_size", "target", "epochs").join(
        cutoff, "origin", "left"
    )
    return MixPlan(docs, sizes, cuts, seed)


def with_epochs(mixed: DataFrame, epochs: int) -> DataFrame:
    """Restore the ``epoch`` of a mixed corpus (``doc_id, text``) that was stored without it.

    Copies of a document share a prefix, and a truncated copy sorts next to the full ones, so up to ``epochs`` copies
    get distinct epochs. This also holds for null or non-unique ids, where partitioning by the first word limits skew.
    """
    window = Window.partitionBy(
        "doc_id", F.regexp_substr("text", F.lit(f"{NOT_SPACE}+"))
    ).orderBy(F.desc("text"))
    return mixed.withColumn("epoch", (F.row_number().over(window) - 1) % epochs)


def _placement_columns(seed: int) -> dict[str, Column]:
    """Return the source, wrapped in a struct as a null-safe join key, and the hash key that orders rows within it."""
    return {
        "origin": F.struct("source"),
        "key": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }


def _assign_source_weights(range_sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = range_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources = number_rows(totals, [F.asc_nulls_last("origin.source")]).rows
    if isinstance(weights, Mapping):
        source_col = F.col("origin.source")
        weight_cases = [
            F.when(source_col.eqNullSafe(source), float(value))
            for source, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_index = (F.col("position") % len(weights)).cast("int")
    return sources.withColumn(
        "weight", F.lit([float(value) for value in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add targets by water-filling: raise words per unit weight until uncapped sources cover the remaining budget."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _find_budget_cutoffs(
    word_counts: DataFrame, budgets: DataFrame, order_col: str
) -> DataFrame:
    """Return each source's row where the prefix sum of ``words`` first exceeds ``left``, with the budget left for it.

    Each window partition holds either one row per range or the rows of a single range, never a whole source.
    """
    join_keys = [name for name in budgets.columns if name != "left"]
    window = (
        Window.partitionBy("origin")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    words_before = F.sum("words").over(window) - F.col("words")
    with_remaining = join_lookup(word_counts, budgets, join_keys).withColumn(
        "left", F.col("left") - words_before
    )
    return with_remaining.where((F.col("left") >= 0) & (F.col("left") < F.col("words")))


def _full_copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("key") < F.col("cut_key"), 1).otherwise(0)


def _partial_word_count() -> Column:
    return F.when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
