"""Pairwise comparison of two DataFrames within each cell, splitting skewed cells into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridecast.operators.joins import materialize_lookup

_TILE_KEY = ["cell", "resident_part", "visitor_part"]


def compare_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
    tile_rows: int,
    weight: Column | None = None,
    symmetric: bool = False,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every pair of left and right rows in the same ``cell`` exactly once.

    A cell with more than ``tile_rows`` rows on either side is split by a hash of ``key`` into a grid of tiles, so no
    call receives much more than that per side, regardless of cell size. If given, ``weight`` makes a large row count as
    multiple rows. ``compare`` must return the columns of ``schema``. If both sides hold the same rows and the
    comparison is ``symmetric``, only the tiles on and above the diagonal are generated.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    cell_size = F.count("*") if weight is None else F.sum(weight)

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            pa.table(list(compare(left, right)), schema=arrow_schema)
            if len(left) and len(right)
            else arrow_schema.empty_table()
        )

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.least(F.ceil(cell_size / tile_rows), F.count("*")).alias(name)
        )

    grid = materialize_lookup(
        count_buckets(left_df, "resident_part").join(
            count_buckets(right_df, "visitor_part"), "cell"
        )
    )

    def assign_tiles(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = df.join(grid, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64(key), salt_col)
        )
        replicated = salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return (
            replicated.where("resident_part <= visitor_part")
            if symmetric
            else replicated
        ).toDF(*salted.columns)

    left = assign_tiles(left_df, "resident_part", "visitor_part").groupBy(*_TILE_KEY)
    right = assign_tiles(right_df, "visitor_part", "resident_part").groupBy(*_TILE_KEY)
    return left.cogroup(right).applyInArrow(compare_tile, schema)
