"""Data quality checks for row-level rule violations, duplicate keys and category levels unseen in training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.operators.joins import join_lookup
from ridecast.operators.ordering import cumulative_counts
from ridecast.sources.workspace import checkpoint

BROKEN_RULES = "broken_rules"


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], id_col: str, flag_col: str
) -> DataFrame:
    """Flag rows that have the same keys as a row with a lower id. Rows with a null key are never flagged.

    Only duplicated keys are joined back, so a table with few duplicates is shuffled only to count them.
    """
    counts_df = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(id_col).alias(flag_col), F.count("*").alias("n"))
    )
    joined_df = join_lookup(df, counts_df.where("n > 1").drop("n"), keys, "left")
    return joined_df.select(
        *df.columns,
        F.coalesce(F.col(id_col) > F.col(flag_col), F.lit(False)).alias(flag_col),
    )


def find_failing_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that match any rule's failure condition, listing the violated rules in ``broken_rules``."""
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return df.where(F.greatest(F.lit(False), *rules.values())).withColumn(
        BROKEN_RULES, violated_rules
    )


def count_violations(
    failing_df: DataFrame, rules: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per ``rule`` with its ``violations`` count (even if 0) and lowest failing id, ``first_<id_col>``."""

    def summarise_rule(rule: str) -> Column:
        is_violated = F.array_contains(BROKEN_RULES, rule)
        first_id = F.min(F.when(is_violated, F.col(id_col))).alias(f"first_{id_col}")
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_violated).alias("violations"),
            first_id,
        )

    return failing_df.agg(F.array(*map(summarise_rule, rules)).alias("tallies")).select(
        F.inline("tallies")
    )


def compare_levels(
    train_df: DataFrame, scoring_df: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Count ``training_rows`` and ``scoring_rows`` for each ``feature`` and ``level``.

    ``features`` maps names to SQL expressions of the same type. ``level_no`` is the level's zero-based index among
    the feature's training levels, or null if the level appears only in the scoring data.
    """
    pairs = sql.array(
        f"struct({sql.literal(name)} AS feature, {expr} AS level)"
        for name, expr in features.items()
    )
    counts_df = (
        train_df.selectExpr(f"inline({pairs})", "true AS trains")
        .unionByName(scoring_df.selectExpr(f"inline({pairs})", "false AS trains"))
        .dropna(subset=["level"])
        .groupBy("feature", "level")
        .agg(
            F.count_if("trains").alias("training_rows"),
            F.count_if(~F.col("trains")).alias("scoring_rows"),
        )
    )
    counts_df = checkpoint(counts_df)
    ranks_df = cumulative_counts(
        counts_df.where("training_rows > 0"), "feature", "level"
    )
    indexed_df = ranks_df.select(
        "feature", "level", F.col("below").cast("int").alias("level_no")
    )
    return indexed_df.join(counts_df, ["feature", "level"], "right")
