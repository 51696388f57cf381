"""Aggregations for exploratory charts. Their size depends on the chart resolution, not the input row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ridecast.functions import sql
from ridecast.operators.joins import join_lookup
from ridecast.operators.ordering import cumulative_counts, quantile

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Box-plot outlier fences lie this many interquartile ranges below Q1 and above Q3.
WHISKER_IQR_MULTIPLIER = 1.5


def row_counts(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Return the row count ``n`` for each observed combination of ``group_cols``."""
    return df.groupBy(*group_cols).agg(F.count("*").alias("n"))


def box_summary(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact box-plot statistics per group: ``n``, interpolated quartiles, whiskers and the ``outliers`` count.

    The input is scanned once and aggregated to counts per distinct value. Rows with a null group or value are dropped.
    """
    distribution = cumulative_counts(df, group_col, value_col)
    quartiles_df = distribution.groupBy(group_col).agg(
        *(quantile(value_col, q).alias(name) for name, q in QUARTILES.items())
    )
    is_inlier = _distance_beyond_fence(value_col) <= 0
    return (
        distribution.join(quartiles_df, group_col)
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("outliers"),
        )
    )


def box_outliers(
    df: DataFrame, box_stats_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return rows outside the :func:`box_summary` fences, with the distance to the nearest fence as ``excess``."""
    joined_df = join_lookup(df, box_stats_df.select(group_col, "q1", "q3"), [group_col])
    return joined_df.select(
        *df.columns, _distance_beyond_fence(value_col).alias("excess")
    ).where("excess > 0")


def approximate_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quartiles and the exact ``n``, ``minimum`` and ``maximum`` per group.

    The rank error is at most ``n / accuracy``. Each partition reduces a group to a bounded-size sketch, so the
    aggregation tolerates data skew.
    """
    quartiles = F.percentile_approx(value_col, list(QUARTILES.values()), accuracy)
    return (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.min(value_col).alias("minimum"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(value_col).alias("maximum"),
        )
    )


def histogram_by_width(df: DataFrame, widths: Mapping[str, float]) -> DataFrame:
    """Count rows in bins of a given width per column; ``<column>_from`` is the bin's lower edge."""

    def lower_edge(name: str, width: float) -> Column:
        if isinstance(df.schema[name].dataType, IntegralType) and isinstance(
            width, int
        ):
            return F.col(name) - F.pmod(name, F.lit(width))
        # floor returns a 64-bit integer; doubles large enough to overflow it are already whole numbers.
        scaled = F.col(name) / width
        return (
            F.when(F.abs(scaled) < 2.0**53, F.floor(scaled)).otherwise(scaled) * width
        )

    finite_df = df.where(
        " AND ".join(sql.is_finite(sql.quote(name)) for name in widths)
    )
    return row_counts(
        finite_df,
        *(
            lower_edge(name, width).alias(f"{name}_from")
            for name, width in widths.items()
        ),
    )


def histogram_by_bin_count(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count rows in a given number of equal-width bins, ``<column>_bin``, spanning each integer column's range.

    The arithmetic is exact. The maximum falls in the last bin, and a constant column has only bin 0.
    """
    non_null_df = df.dropna(subset=list(bins))
    bounds = non_null_df.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in bins)
    ).first()

    def assign_bin(name: str, num_bins: int) -> Column:
        low, high = (bound or 0 for bound in bounds[name])
        sql_type = "BIGINT" if (high - low) * num_bins < 2**63 else "DECIMAL(20, 0)"
        bin_sql = f"(CAST({sql.quote(name)} AS {sql_type}) - ({low})) * {num_bins} DIV {max(high - low, 1)}"
        return F.expr(f"int(least({bin_sql}, {num_bins - 1}))")

    return row_counts(
        non_null_df,
        *(
            assign_bin(name, num_bins).alias(f"{name}_bin")
            for name, num_bins in bins.items()
        ),
    )


def _distance_beyond_fence(value_col: str) -> Column:
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.greatest(
        F.col("q1") - margin - F.col(value_col),
        F.col(value_col) - (F.col("q3") + margin),
    )
