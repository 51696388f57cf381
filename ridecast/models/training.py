"""Training rows, and the summaries of them that models are fitted from."""

from __future__ import annotations

import functools
import math
import threading
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.operators.binning import Binning, merge_folds, deterministic_sum
from ridecast.operators.folds import FOLD, Folds, with_fold
from ridecast.operators.moments import Moments, fold_moments
from ridecast.operators.recipe import Recipe
from ridecast.session import ensure_parallelism
from ridecast.sources.workspace import checkpoint

# The fold that a model fitted on all rows holds out.
NO_FOLD = -1


class Labels(NamedTuple):
    """The count, sum and sum of squares of some labels."""

    n: int
    total: float
    squares: float

    def exact_unit(self, copies: int = 1) -> float:
        """A power of two in whose multiples this many copies of the labels can be summed exactly, as 64-bit integers.

        Up to billions of rows it is below a ten-millionth of a typical label, and up to a trillion a ten-thousandth.
        """
        typical = math.frexp(math.sqrt(self.squares / self.n))[1]
        growth = (self.n * copies).bit_length()
        return 2.0 ** (typical - min(max(51 - growth, 25), 61 - growth))


class StoredCells(NamedTuple):
    """A checkpoint of ``total`` cells with ``width`` bin codes each, and the labels of every fold that has any."""

    rows: DataFrame
    total: int
    width: int
    by_fold: bool
    folds: dict[int, Labels]

    @classmethod
    def of(cls, cells: DataFrame, width: int, by_fold: bool) -> StoredCells:
        rows = checkpoint(cells)
        sums = (
            F.count("*"),
            F.sum("n"),
            deterministic_sum(F.col("total")),
            deterministic_sum(F.col("squares")),
        )
        found = sorted(rows.groupBy(FOLD).agg(*sums).collect())
        require_rows(len(found) > by_fold)
        folds = {fold: Labels(*labels) for fold, _, *labels in found}
        return cls(
            ensure_parallelism(rows),
            sum(row[1] for row in found),
            width,
            by_fold,
            folds,
        )

    def held_out_folds(self) -> list[int]:
        """What each of the models to be fitted leaves out."""
        return list(self.folds) if self.by_fold else [NO_FOLD]

    def outside(self, held_out: int) -> Labels:
        return Labels(
            *map(
                sum,
                zip(
                    *(labels for fold, labels in self.folds.items() if fold != held_out)
                ),
            )
        )


def _once(summary: Callable) -> Callable:
    """Compute a summary of a training set when it is first needed, however many threads need it at that moment."""

    @functools.wraps(summary)
    def remembered(data: TrainingSet, *arguments: object) -> Any:
        key = summary.__name__, *arguments
        with data.locks.setdefault(key, threading.Lock()):
            if key not in data.summaries:
                data.summaries[key] = summary(data, *arguments)
            return data.summaries[key]

    return remembered


class TrainingSet:
    """Rows with valid predictors, a finite label and a ``fold``, which is 0 if there are no ``folds``.

    Every summary costs a pass over the rows, and is computed when first needed and only once. Cross-validation
    and the refit that follows it therefore share their passes, and so do families with the same recipe.
    """

    def __init__(
        self, rows: DataFrame, recipe: Recipe, label: str, folds: Folds | None
    ):
        self.rows = with_fold(rows, folds)
        self.label = label
        self.folds = folds
        self.fold_count = folds.count if folds else 1
        self.summaries: dict[tuple, Any] = {}
        self.locks: dict[tuple, threading.Lock] = {}
        self._given = recipe

    @property
    @_once
    def recipe(self) -> Recipe:
        """The recipe with its declared levels, and the levels that occur for its other categories."""
        return self._given.learn_levels(self.rows)

    @property
    @_once
    def trained_recipe(self) -> Recipe:
        """The recipe with only the levels that occur."""
        return self._given.learn_levels(self.rows, keep_declared=False)

    @property
    @_once
    def moments(self) -> list[Moments]:
        """Each fold's moments of all terms of :attr:`recipe` and the label."""
        return fold_moments(self.rows, self.recipe, self.label, self.fold_count)

    @property
    @_once
    def fingerprint(self) -> tuple:
        """A summary of everything that a model reads, independent of the order of the rows."""
        ids = [self.folds.id_col] if self.folds else []
        digest = F.xxhash64(
            *map(sql.quote, [*ids, self.label]),
            *(F.expr(p.expression) for p in self._given),
        )
        return tuple(
            self.rows.agg(F.count("*"), F.sum(digest.cast("decimal(28, 0)"))).first()
        )

    @_once
    def binning(self, max_bins: int) -> Binning:
        return Binning.learn(self.rows, self.trained_recipe, max_bins)

    def cells(self, max_bins: int, by_fold: bool) -> StoredCells:
        """The cells of :meth:`binning`, stored. Unless ``by_fold``, all are in fold 0."""
        return self._cells(max_bins, by_fold)

    @_once
    def _cells(self, max_bins: int, by_fold: bool) -> StoredCells:
        if folded := self.summaries.get(("_cells", max_bins, True)):
            cells = merge_folds(folded.rows)
        else:
            cells = self.binning(max_bins).cells(
                self.rows if by_fold else with_fold(self.rows, None), self.label
            )
        return StoredCells.of(cells, len(self._given), by_fold)


def require_rows(count: float) -> None:
    """Refuse to fit a model on nothing."""
    if not count:
        raise ValueError("no training row has valid predictors and a finite label")
