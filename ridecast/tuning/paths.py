"""Elastic net regularization paths with data-derived penalties, all fitted from a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ridecast.models import solvers
from ridecast.models.linear import ElasticNet, LinearModel, design_moments
from ridecast.models.training import require_rows
from ridecast.operators.folds import Folds
from ridecast.operators.moments import merge_other_folds, total
from ridecast.sources.tables import create_local_dataframe

PATH_SCHEMA = "mixture double, step int, penalty double, mse double, std_err double, is_best boolean, is_one_se boolean"


class Path(NamedTuple):
    """Pooled cross-validation MSE and its standard error for one mixture, in descending order of penalty."""

    mixture: float
    penalties: np.ndarray
    mse: np.ndarray
    std_err: np.ndarray

    @property
    def best(self) -> int:
        return int(self.mse.argmin())

    @property
    def within_one_standard_error(self) -> int:
        """The first step (the simplest model) whose MSE is within one standard error of the minimum."""
        return int(np.argmax(self.mse <= self.mse[self.best] + self.std_err[self.best]))


class RegularizationPathSearch:
    """Cross-validates a path of 100 penalties for each mixture, standardising separately within each fold."""

    def __init__(
        self,
        regressor: ElasticNet,
        df: DataFrame,
        folds: Folds,
        mixtures: Sequence[float],
    ):
        self._spark = df.sparkSession
        self._study = regressor.study(df, folds)
        _, self._parts = design_moments(
            self._study.data.recipe, self._study.data.moments
        )
        require_rows(total(self._parts).n)
        self.paths = [self._validate(float(mixture)) for mixture in mixtures]

    @property
    def selected(self) -> list[dict[str, float]]:
        """Each mixture with its best penalty."""
        return [
            {"mixture": path.mixture, "penalty": float(path.penalties[path.best])}
            for path in self.paths
        ]

    def table(self) -> DataFrame:
        """Return the cross-validation results with one row per mixture and step."""
        records = (
            (
                path.mixture,
                step,
                *values,
                step == path.best,
                step == path.within_one_standard_error,
            )
            for path in self.paths
            for step, values in enumerate(zip(path.penalties, path.mse, path.std_err))
        )
        return create_local_dataframe(self._spark, records, PATH_SCHEMA)

    def refit(self) -> LinearModel:
        """Refit on the full dataset with the ``selected`` parameters, without rescanning it."""
        return self._study.fit(self.selected)

    def _validate(self, mixture: float) -> Path:
        penalties = solvers.penalty_path(total(self._parts), mixture)
        grid = [(penalty, mixture) for penalty in penalties]
        fold_moments = {
            fold: moments for fold, moments in enumerate(self._parts) if moments.n
        }
        fold_coefs = {
            fold: solvers.elastic_net(merge_other_folds(self._parts, fold), grid)
            for fold in fold_moments
        }
        fold_mse = np.array(
            [
                moments.mean_squared_error(fold_coefs[fold])
                for fold, moments in fold_moments.items()
            ]
        )
        fold_sizes = [moments.n for moments in fold_moments.values()]
        mse = np.average(fold_mse, axis=0, weights=fold_sizes)
        variance = np.average((fold_mse - mse) ** 2, axis=0, weights=fold_sizes)
        return Path(mixture, penalties, mse, np.sqrt(variance / (len(self._parts) - 1)))
