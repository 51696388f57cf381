"""Exact row numbers and quantiles without a window over an entire table or group."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.sources.workspace import checkpoint

# monotonically_increasing_id stores the partition id in its upper bits and the row offset in the lower 33.
_ROW_OFFSET_BITS = 33

# Number of equal-width buckets used to find gaps between values. This bounds the rows collected to the driver.
_RANGE_BUCKETS = 2**14


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str = "position"
) -> NumberedRows:
    """Sort ``df`` and add consecutive, zero-based row numbers. The result stays sorted.

    Each range partition numbers its own rows; only the partition sizes are collected, to compute offsets.
    The checkpoint fixes the range boundaries, which Spark would resample on a second evaluation.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *itertools.accumulate(
            sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)
        ),
    ]
    row_number = F.expr(sql.literal(offsets))[partition_id] + F.col(
        output_col
    ).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return NumberedRows(sorted_df.withColumn(output_col, row_number), offsets[-1])


def covering_ranges(df: DataFrame, key: str, most: int = 32) -> Column:
    """Build a predicate of up to ``most`` ranges that covers every value of the integer ``key`` in ``df``.

    The ranges exclude the widest gaps between values, so a scan of data clustered by the key can skip those gaps.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.expr(f"{sql.quote(key)} DIV {(max_key - min_key) // _RANGE_BUCKETS + 1}")
    bucket_bounds = (
        df.dropna(subset=[key]).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [
        (prev[2], curr[1]) for prev, curr in itertools.pairwise(sorted(bucket_bounds))
    ]
    bounds = [
        min_key,
        *itertools.chain(
            *sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most - 1])
        ),
        max_key,
    ]
    return F.expr(
        " OR ".join(
            f"{sql.quote(key)} BETWEEN {a}L AND {b}L"
            for a, b in zip(bounds[::2], bounds[1::2])
        )
    )


def cumulative_counts(df: DataFrame, group_col: str, value: str) -> DataFrame:
    """Compute the exact distribution of a column within each group, with one row per group and distinct value.

    ``n`` counts the group's rows with that value and ``below`` those with a smaller one; ``total`` and
    ``distinct_values`` are per-group counts. Values are range-partitioned, so a large group's running total is split
    across tasks, each offset by the sizes of the preceding partitions. Rows with a null group or value are dropped.
    """
    counts_df = df.groupBy(group_col, value).agg(F.count("*").alias("n"))
    partitioned_df = checkpoint(
        counts_df.repartitionByRange(group_col, value).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Filter after the checkpoint, or Spark would push it down to the scan and recompute the value from inlined inputs.
    non_null_df = partitioned_df.dropna(subset=[group_col, value])

    group_window = Window.partitionBy(group_col)
    sizes_df = non_null_df.groupBy(group_col, "_range").agg(
        F.sum("n").alias("_size"), F.count("*").alias("_values")
    )
    offsets_df = sizes_df.select(
        group_col,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("total"),
        F.sum("_values").over(group_window).alias("distinct_values"),
    )
    running_total = F.sum("n").over(
        Window.partitionBy(group_col, "_range").orderBy(value)
    )
    count_below = F.col("_offset") + running_total - F.col("n")
    joined_df = non_null_df.join(offsets_df, [group_col, "_range"])
    return joined_df.select(
        group_col, value, "n", count_below.alias("below"), "total", "distinct_values"
    )


def quantile(value: str, probability: float) -> Column:
    """Aggregate :func:`cumulative_counts` output to the interpolated value at rank ``(total - 1) * probability``."""
    rank = (F.col("total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col(value))).cast("double")

    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return lower + F.max(rank - F.floor(rank)) * (upper - lower)
