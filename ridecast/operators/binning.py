"""Predictor binning and aggregation into weighted cells, the input to all tree models.

Tree splits only compare values with thresholds, so rows with the same bin for every predictor are
interchangeable and are aggregated into one cell before any shuffle. The number of cells is bounded by the
number of bin combinations, regardless of row count or data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.operators.folds import FOLD
from ridecast.operators.matrices import lists_to_matrix
from ridecast.operators.ordering import cumulative_counts
from ridecast.operators.recipe import Recipe

# The cell key column: an array with one bin code per predictor.
CELL = "_cell"
MAX_BINS = 2**15


class Cells(NamedTuple):
    """In-memory cells within a task: bin codes, fold, and the count, sum and sum of squares of the labels."""

    codes: np.ndarray
    fold: np.ndarray
    n: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> Cells:
        """Build cells from a non-empty Arrow table or batch of :meth:`Binning.cells` output."""
        label_stats = (
            table[name].to_numpy().astype(float) for name in ("n", "total", "squares")
        )
        return cls(
            lists_to_matrix(table[CELL], -1), table[FOLD].to_numpy(), *label_stats
        )

    def ordered(self) -> Cells:
        """Sort by bin codes and fold, so that input order cannot affect the model."""
        return self.where(np.lexsort((self.fold, *self.codes.T[::-1])))

    def where(self, indexer: np.ndarray) -> Cells:
        return Cells(*(column[indexer] for column in self))


class Binning(NamedTuple):
    """Bins for each predictor: one per level if categorical, or intervals with upper edges ``cuts`` if numeric."""

    recipe: Recipe
    cuts: dict[str, list[float]]

    @classmethod
    def learn(cls, df: DataFrame, recipe: Recipe, max_bins: int) -> Binning:
        """Bin each numeric predictor by distinct value, or by exact quantiles if it has more than ``max_bins`` values.

        Bin edges are independent of labels and partitioning. Categorical predictors come first in the resulting recipe.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}")
        numeric = recipe.numbers
        cuts: dict[str, list[float]] = {name: [] for name in numeric.names}
        if numeric:
            values_df = df.selectExpr(
                f"posexplode({sql.array(numeric.checked_codes)}) AS (predictor, value)"
            )
            crosses_quantile = (
                f"(below + n) * {max_bins} DIV total > below * {max_bins} DIV total"
            )
            edges_df = cumulative_counts(values_df, "predictor", "value").where(
                f"below + n < total AND (distinct_values <= {max_bins} OR {crosses_quantile})"
            )
            for index, value in sorted(edges_df.select("predictor", "value").collect()):
                cuts[numeric[index].name].append(value)
        return cls(recipe.categories.plus(*numeric), cuts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per predictor."""
        return np.array(
            [
                len(p.levels) if p.nominal else len(self.cuts[p.name]) + 1
                for p in self.recipe
            ]
        )

    @property
    def nominal(self) -> np.ndarray:
        return np.array([predictor.nominal for predictor in self.recipe])

    def bin(self, encoded: np.ndarray) -> np.ndarray:
        """Return the bin codes for a matrix whose leading columns are the encoded predictors."""
        columns = [
            (
                values
                if predictor.nominal
                else np.searchsorted(self.cuts[predictor.name], values)
            )
            for predictor, values in zip(self.recipe, encoded.T)
        ]
        return np.column_stack(columns).astype(np.int16)

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add the cell key column, computed in the JVM. It is null if a predictor is invalid or has an unseen level."""
        code_pairs = list(zip(self.recipe, self.recipe.code_cols))
        cuts = {
            code: self.cuts[predictor.name]
            for predictor, code in code_pairs
            if self.cuts.get(predictor.name)
        }
        encoded_df = self.recipe.with_codes(df)
        if cuts:
            # Shift the edges up: Bucketizer intervals are left-closed, but these bins are right-closed.
            splits = [
                [-np.inf, *np.nextafter(edges, np.inf).tolist(), np.inf]
                for edges in cuts.values()
            ]
            bin_cols = [f"{code}_bin" for code in cuts]
            encoded_df = Bucketizer(
                splitsArray=splits, inputCols=list(cuts), outputCols=bin_cols
            ).transform(encoded_df)
        bins = (
            f"{code}_bin" if code in cuts else code if predictor.nominal else "0"
            for predictor, code in code_pairs
        )
        is_valid = (
            " AND ".join(f"{code} IS NOT NULL" for _, code in code_pairs) or "true"
        )
        cell_expr = (
            f"IF({is_valid}, {sql.array(f'smallint({code})' for code in bins)}, NULL)"
        )
        return encoded_df.selectExpr(
            *map(sql.quote, df.columns), f"{cell_expr} AS {CELL}"
        )

    def cells(
        self, df: DataFrame, label_col: str, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate valid rows with a fold column into ``(_cell, fold, keys..., n, total, squares)``."""
        y = F.col(label_col).cast("double")
        return (
            self.with_cell(df)
            .groupBy(CELL, FOLD, *keys)
            .agg(
                F.count("*").alias("n"),
                deterministic_sum(y).alias("total"),
                deterministic_sum(y * y).alias("squares"),
            )
        )


def merge_folds(cells_df: DataFrame) -> DataFrame:
    """Re-aggregate the output of :meth:`Binning.cells` across folds, assigning every cell to fold 0."""
    sums = (deterministic_sum(F.col(name)).alias(name) for name in ("total", "squares"))
    return cells_df.groupBy(CELL, F.lit(0).alias(FOLD)).agg(
        F.sum("n").alias("n"), *sums
    )


def deterministic_sum(value: Column) -> Column:
    """Sum independently of row order, so that rounding differences cannot break ties between splits.

    The high and low bits are summed separately, leaving enough precision to add millions of similar values exactly.
    """
    high_part = value.cast("float").cast("double")
    return F.sum(high_part) + F.sum(value - high_part)
