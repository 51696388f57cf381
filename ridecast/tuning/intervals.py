"""Prediction intervals from held-out residuals, using split conformal prediction per group (Vovk et al., 2005)."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators.joins import join_lookup
from ridecast.operators.ordering import cumulative_counts


def residual_bounds(
    held_out_df: DataFrame,
    residual_col: str,
    group_cols: Sequence[str],
    coverage: float,
) -> DataFrame:
    """Return each group's residual count ``n`` and its k-th smallest (``low``) and k-th largest (``high``) residual.

    ``k = floor((n + 1) * (1 - coverage) / 2)``, so a new residual from the group falls within the bounds with
    probability at least ``coverage``. The bounds are null if k is 0. Ranking is exact and distributed across tasks,
    so groups can be of any size. Tied residuals are counted individually, and nulls are ignored.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    tail_prob = (1 - Fraction(coverage).limit_denominator(10**6)) / 2
    # Divide first to avoid 64-bit overflow; decimal arithmetic would cost more than the ranking itself.
    numerator, denominator = tail_prob.as_integer_ratio()
    k = F.expr(
        f"(total + 1) DIV {denominator} * {numerator} + (total + 1) % {denominator} * {numerator} DIV {denominator}"
    )
    ranked_df = cumulative_counts(
        held_out_df.select(F.struct(*group_cols).alias("_group"), residual_col),
        "_group",
        residual_col,
    )
    return (
        ranked_df.groupBy("_group")
        .agg(
            F.max("total").alias("n"),
            F.max(F.when(F.col("below") < k, F.col(residual_col))).alias("low"),
            F.min(
                F.when(
                    F.col("total") - F.col("below") - F.col("n") < k,
                    F.col(residual_col),
                )
            ).alias("high"),
        )
        .select("_group.*", "n", "low", "high")
    )


def with_intervals(
    scored_df: DataFrame, bounds_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add interval bounds ``low`` and ``high`` and the group's residual count ``n`` (0 for unmatched groups).

    All three columns are null when ``prediction`` is null.
    """
    prediction = F.col("prediction")
    interval_cols = {
        "n": F.when(F.isnotnull(prediction), F.nvl("n", F.lit(0))),
        "low": prediction + F.col("low"),
        "high": prediction + F.col("high"),
    }
    return join_lookup(scored_df, bounds_df, group_cols, "left").withColumns(
        interval_cols
    )
