"""Sufficient statistics for linear models: row counts, means and centred cross-products.

Moments can be merged exactly, so computing them per fold in one pass gives each fold's scaling, its fit at
any penalty and its held-out squared error, regardless of how many parameter sets are evaluated.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridecast.functions import sql
from ridecast.operators import reduction
from ridecast.operators.folds import FOLD
from ridecast.operators.matrices import lists_to_matrix, to_matrix
from ridecast.operators.recipe import Recipe

# Maximum cells (combinations of fold and categorical levels) and numeric predictors for aggregating moments in SQL.
MAX_SQL_CELLS = 1_000_000
MAX_SQL_NUMBERS = 9

# Cells are collected and merged on the driver while cells * terms is within this limit, and on executors otherwise.
MAX_COLLECTED_VALUES = 500_000

# Uncentred sums of products lose too much precision if a column's standard deviation is below this share of its mean.
MIN_SQL_SPREAD = 1e-3


@dataclass(frozen=True, eq=False)
class Moments:
    """Moments of a numeric table whose last column is the label. A constant column has exactly zero scatter."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_cols: int) -> Moments:
        return cls(0.0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))

    @classmethod
    def of_rows(cls, rows: np.ndarray, weights: np.ndarray | None = None) -> Moments:
        """Compute the moments of a matrix with optional per-row frequency ``weights``, which must be positive."""
        if not len(rows):
            return cls.empty(rows.shape[1])
        weights = np.ones(len(rows)) if weights is None else weights.astype(float)
        centred = rows - rows[0]
        shift = weights @ centred / weights.sum()
        centred -= shift
        centred *= np.sqrt(weights)[:, None]
        return cls(weights.sum(), rows[0] + shift, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        """Merge moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(n, self.mean + delta * (other.n / n), scatter)

    def select(self, columns: Sequence[int]) -> Moments:
        """Return the moments of the given predictor columns and the label."""
        indices = [*columns, -1]
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def sd(self, ddof: int = 0) -> np.ndarray:
        """Return the standard deviation of each column, or zeros if ``n <= ddof``."""
        if self.n <= ddof:
            return np.zeros(len(self.mean))
        return np.sqrt(np.maximum(self.scatter.diagonal(), 0.0) / (self.n - ddof))

    def mean_squared_error(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each linear model's MSE on this data. Each row of ``coefficients`` holds an intercept and slopes."""
        intercepts = coefficients[..., 0]
        slopes = coefficients[..., 1:]
        bias = intercepts + slopes @ self.mean[:-1] - self.mean[-1]
        pred_scatter, cross_scatter = self._spread(slopes)
        return (
            np.maximum(self.scatter[-1, -1] - 2 * cross_scatter + pred_scatter, 0.0)
            / self.n
            + bias**2
        )

    def squared_correlation(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the squared correlation of the label with each model's predictions, or NaN if either is constant."""
        pred_scatter, cross_scatter = self._spread(coefficients[..., 1:])
        denominator = pred_scatter * self.scatter[-1, -1]
        return cross_scatter**2 / np.where(denominator > 0, denominator, np.nan)

    def _spread(self, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (slopes @ self.scatter[:-1, :-1] * slopes).sum(
            -1
        ), slopes @ self.scatter[:-1, -1]


def total(partials: Sequence[Moments]) -> Moments:
    """Merge partial moments into a single result."""
    return functools.reduce(operator.add, partials)


def merge_other_folds(partials: Sequence[Moments], fold: int) -> Moments:
    """Merge the moments of all folds except ``fold``. Subtracting it instead could leak it through rounding error."""
    return total([moments for index, moments in enumerate(partials) if index != fold])


def training_moments(partials: Sequence[Moments], by_fold: bool) -> list[Moments]:
    """Return the training moments for each fit: one per held-out fold if ``by_fold``, otherwise one for all folds."""
    return (
        [merge_other_folds(partials, fold) for fold in range(len(partials))]
        if by_fold
        else [total(partials)]
    )


def pack_moments(partials: Sequence[Moments]) -> np.ndarray:
    """Pack a sequence of moments into one array for transfer between tasks."""
    return np.stack(
        [np.vstack([np.full(len(m.mean), m.n), m.mean, m.scatter]) for m in partials]
    )


def unpack_moments(packed: np.ndarray) -> list[Moments]:
    return [Moments(float(block[0, 0]), block[1], block[2:]) for block in packed]


def merge_packed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pack_moments(
        [a + b for a, b in zip(unpack_moments(left), unpack_moments(right))]
    )


def encode_rows(df: DataFrame, recipe: Recipe, label: str, *keep: str) -> DataFrame:
    """Encode training rows as ``(x0..xk, y, fold, keep...)``. The rows must be valid and have a fold assigned."""
    return df.selectExpr(
        *(f"{predictor.code} AS x{index}" for index, predictor in enumerate(recipe)),
        f"double({sql.quote(label)}) AS y",
        FOLD,
        *map(sql.quote, keep),
    )


def fold_moments(
    df: DataFrame, recipe: Recipe, label: str, count: int
) -> list[Moments]:
    """Compute the moments of the recipe's terms and the label for each of ``count`` folds in one pass.

    Narrow recipes are aggregated in the JVM by :func:`cell_sums`. Wide recipes would need too many cells or
    aggregate expressions, so they use centred matrix products on Arrow batches, as do poorly scaled columns.
    """
    encoded_df = encode_rows(df, recipe, label)

    def reduce_moments(
        input_df: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray]
    ) -> list[Moments]:
        packed = reduction.reduce_batches(input_df, summarize, merge_packed)
        return (
            [Moments.empty(len(recipe.terms) + 1)] * count
            if packed is None
            else unpack_moments(packed)
        )

    def merge_cells(cells: pa.RecordBatch | pa.Table) -> np.ndarray:
        fold_ids = cells[FOLD].to_numpy()
        return pack_moments(
            [
                moments_from_cells(cells.filter(fold_ids == fold), recipe)
                for fold in range(count)
            ]
        )

    if (
        _cell_count(recipe, count) <= MAX_SQL_CELLS
        and len(recipe.numbers) <= MAX_SQL_NUMBERS
    ):
        sums_df = cell_sums(encoded_df, recipe)
        partials = (
            unpack_moments(merge_cells(sums_df.toArrow()))
            if can_collect_cells(recipe, count)
            else reduce_moments(sums_df, merge_cells)
        )
        overall = total(partials)
        if np.all(
            (overall.scatter.diagonal() == 0)
            | (overall.sd() > MIN_SQL_SPREAD * np.abs(overall.mean))
        ):
            return partials
    return reduce_moments(
        encoded_df, lambda batch: _packed_fold_moments(to_matrix(batch), recipe, count)
    )


def can_collect_cells(recipe: Recipe, folds: int) -> bool:
    """Return whether the result of :func:`cell_sums` is guaranteed to be small enough to collect to the driver."""
    within_limit = (
        _cell_count(recipe, folds) * len(recipe.terms) <= MAX_COLLECTED_VALUES
    )
    return within_limit and len(recipe.numbers) <= MAX_SQL_NUMBERS


def cell_sums(encoded_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Aggregate batch or streaming :func:`encode_rows` output to one row per cell (fold and combination of levels).

    Indicators are constant within a cell, so only the few numeric columns need sums and products.
    """
    keys, measures = _cell_columns(recipe)
    pairs = itertools.combinations_with_replacement(measures, 2)
    return encoded_df.groupBy(FOLD, *keys).agg(
        F.count("*").alias("n"),
        F.expr(sql.array(f"min({name})" for name in measures)).alias("lows"),
        F.expr(sql.array(f"max({name})" for name in measures)).alias("highs"),
        F.expr(sql.array(f"sum({name})" for name in measures)).alias("sums"),
        F.expr(sql.array(f"sum({a} * {b})" for a, b in pairs)).alias("products"),
    )


def moments_from_cells(cells: pa.RecordBatch | pa.Table, recipe: Recipe) -> Moments:
    """Compute moments from :func:`cell_sums` output by adding the between-cell and within-cell scatter."""
    if not cells.num_rows:
        return Moments.empty(len(recipe.terms) + 1)
    keys, measures = _cell_columns(recipe)
    cells = cells.sort_by([(name, "ascending") for name in (FOLD, *keys)])
    i, j = np.triu_indices(len(measures))
    n = cells["n"].to_numpy()
    mins, maxs, sums = (
        lists_to_matrix(cells[name], len(measures))
        for name in ("lows", "highs", "sums")
    )
    is_constant = mins == maxs
    means = np.where(is_constant, mins, sums / n[:, None])

    centres = dict(zip(measures, means.T)) | {
        name: cells[name].to_numpy() for name in keys
    }
    encoded = np.column_stack(
        [*(centres[f"x{index}"] for index in range(len(recipe))), centres["y"]]
    )
    between = Moments.of_rows(recipe.expand(encoded), n)

    products = lists_to_matrix(cells["products"], len(i)) - sums[:, i] * means[:, j]
    products[is_constant[:, i] | is_constant[:, j]] = 0.0
    measure_idx = np.flatnonzero([*(term.place is None for term in recipe.terms), True])
    within = np.zeros_like(between.scatter)
    within[measure_idx[i], measure_idx[j]] = within[measure_idx[j], measure_idx[i]] = (
        products.sum(axis=0)
    )
    return Moments(between.n, between.mean, between.scatter + within)


def apply_to_groups(
    df: DataFrame,
    recipe: Recipe,
    label: str,
    count: int,
    group_col: str,
    id_col: str,
    finalize: Callable[[list[Moments]], list[tuple]],
    schema: str,
) -> DataFrame:
    """Compute :func:`fold_moments` for each group and call ``finalize`` on them on an executor.

    The result has the group column plus the rows returned by ``finalize``, which must match ``schema``. Input is
    range-partitioned by group and id: small groups stay together and yield one summary, while large groups are
    split across as many tasks as needed. Nothing is collected to the driver, so the number of groups is unlimited.
    """
    group_field = df.schema[group_col]
    result_schema = StructType([group_field, *StructType.fromDDL(schema)])
    partial_schema = StructType(
        [group_field, *StructType.fromDDL("part bigint, summary binary")]
    )
    result_arrow_schema = to_arrow_schema(result_schema)
    partial_arrow_schema = to_arrow_schema(partial_schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in _iter_groups(batch, group_col))
        for key, blocks in itertools.groupby(runs, key=operator.itemgetter(0)):
            packed = functools.reduce(
                merge_packed,
                (_packed_fold_moments(block, recipe, count) for _, block in blocks),
            )
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch(
                [[key], [partition_id], [reduction.to_bytes(packed)]],
                partial_arrow_schema,
            )

    def finalize_group(partials: pa.Table) -> pa.Table:
        key = partials[group_col][0].as_py()
        rows = finalize(
            unpack_moments(reduction.merge_partials(partials, merge_packed))
        )
        return pa.Table.from_pylist(
            [dict(zip(result_arrow_schema.names, (key, *row))) for row in rows],
            result_arrow_schema,
        )

    partitioned_df = encode_rows(
        df, recipe, label, group_col, id_col
    ).repartitionByRange(group_col, id_col)
    partials_df = (
        partitioned_df.sortWithinPartitions(group_col, id_col)
        .drop(id_col)
        .mapInArrow(summarize_partition, partial_schema)
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged_df = reduction.tree_merge(
        partials_df, [group_col], n_partitions, merge_packed
    )
    return merged_df.groupBy(group_col).applyInArrow(finalize_group, result_schema)


def _cell_count(recipe: Recipe, folds: int) -> int:
    return folds * math.prod(len(predictor.levels) for predictor in recipe.categories)


def _cell_columns(recipe: Recipe) -> tuple[list[str], list[str]]:
    keys = [f"x{index}" for index, predictor in enumerate(recipe) if predictor.nominal]
    measures = [
        f"x{index}" for index, predictor in enumerate(recipe) if not predictor.nominal
    ]
    return keys, [*measures, "y"]


def _packed_fold_moments(encoded: np.ndarray, recipe: Recipe, count: int) -> np.ndarray:
    rows = recipe.expand(encoded[:, :-1])
    fold_ids = encoded[:, -1]
    return pack_moments(
        [Moments.of_rows(rows[fold_ids == fold]) for fold in range(count)]
    )


def _iter_groups(
    batch: pa.RecordBatch, group_col: str
) -> Iterator[tuple[object, np.ndarray]]:
    """Split a batch sorted by ``group_col`` into pairs of group key and matrix of the remaining columns."""
    runs = pc.run_end_encode(batch[group_col])
    blocks = np.split(
        to_matrix(batch.drop_columns(group_col)), runs.run_ends.to_numpy()[:-1]
    )
    return zip(runs.values.to_pylist(), blocks)
