"""Poisson regression with a log link."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.models import solvers
from ridecast.models.base import ParamSets
from ridecast.models.linear import DesignSpec, LinearRegressor, design_moments
from ridecast.models.training import TrainingSet
from ridecast.operators.matrices import to_matrix
from ridecast.operators.moments import (
    Moments,
    encode_rows,
    fold_moments,
    training_moments,
)
from ridecast.operators.recipe import Recipe
from ridecast.operators.reduction import reduce_batches
from ridecast.session import ensure_parallelism
from ridecast.sources.workspace import cached

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 25

# Both limits apply to standardised coefficients. Newton's method converges quadratically, so a final step of 1e-6
# leaves an error near 1e-12. Large steps are damped to avoid overshooting from a poor initial estimate.
_TOLERANCE = 1e-6
_MAX_STEP_SIZE = 2.0


class Poisson(LinearRegressor):
    """Maximum-likelihood Poisson regression that predicts the mean of a non-negative label.

    Each Newton iteration updates the models of all folds in a single pass over the data.
    """

    inverse_link = "exp"

    def training_rows(self, df: DataFrame) -> DataFrame:
        return super().training_rows(df).where(F.col(self.settings.label_col) >= 0)

    def _coefficients(
        self, data: TrainingSet, param_sets: ParamSets, by_fold: bool
    ) -> tuple[DesignSpec, np.ndarray]:
        design, moments_by_fold = design_moments(data.recipe, initial_log_moments(data))
        coefs = maximise_likelihood(
            data, design.columns, training_moments(moments_by_fold, by_fold)
        )
        return design, np.repeat(coefs[:, None], len(param_sets), axis=1)


def initial_log_moments(data: TrainingSet) -> list[Moments]:
    """Compute per-fold moments of ``log(label + 0.5)`` for the initial OLS estimate. The offset allows zero labels."""
    log_df = data.rows.withColumn("_rough_log", F.log(F.col(data.label) + 0.5))
    return fold_moments(log_df, data.recipe, "_rough_log", data.fold_count)


def maximise_likelihood(
    data: TrainingSet, columns: Sequence[int], train_moments: Sequence[Moments]
) -> np.ndarray:
    """Fit coefficients for ``columns``, on all rows or per held-out fold, initialised from the log-label moments."""
    coefs = np.array([_initial_coefficients(moments) for moments in train_moments])
    if not any(moments.n for moments in train_moments):
        return coefs
    bases = np.array([_standardising_basis(moments) for moments in train_moments])
    with cached(
        ensure_parallelism(encode_rows(data.rows, data.recipe, data.label))
    ) as df:
        partitions = df.rdd.getNumPartitions()
        for _ in range(MAX_ITERATIONS):
            systems = reduce_batches(
                df,
                _newton_systems(data.recipe, columns, bases, coefs),
                partitions=partitions,
            )
            steps = np.array(
                [
                    np.linalg.lstsq(system[:-1], system[-1], rcond=None)[0]
                    for system in systems
                ]
            )
            step_sizes = np.abs(steps).max(axis=1, keepdims=True)
            coefs = coefs + np.einsum(
                "fij,fj->fi",
                bases,
                steps / np.maximum(step_sizes / _MAX_STEP_SIZE, 1.0),
            )
            if step_sizes.max() < _TOLERANCE:
                break
        else:
            # A level with only zero counts has a coefficient that diverges to -inf, but the likelihood still converges.
            if np.einsum("fi,fi->f", steps, systems[:, -1]).max() > _TOLERANCE * max(
                m.n for m in train_moments
            ):
                raise ArithmeticError(
                    f"the Poisson fit did not converge in {MAX_ITERATIONS} iterations"
                )
            logger.warning(
                "some level has only zero counts; its coefficient is arbitrarily low"
            )
    return coefs


def _initial_coefficients(moments: Moments) -> np.ndarray:
    coefs = solvers.least_squares(moments)
    if moments.n:
        coefs[0] += moments.mean_squared_error(coefs) / 2
    return coefs


def _standardising_basis(moments: Moments) -> np.ndarray:
    """Return the matrix that maps ``[1, terms]`` to ``[1, standardised terms]``, with zeros for aliased terms."""
    independent = solvers.independent_columns(moments)
    scale = moments.sd()[independent]
    basis = np.zeros((len(moments.mean), len(moments.mean)))
    basis[0, 0] = 1.0
    basis[0, independent + 1] = -moments.mean[independent] / scale
    basis[independent + 1, independent + 1] = 1 / scale
    return basis


def _newton_systems(
    recipe: Recipe, columns: Sequence[int], bases: np.ndarray, coefs: np.ndarray
) -> Callable:
    """Build a per-batch function that returns each model's Fisher information with the score vector as the last row."""

    def compute_batch_systems(batch: pa.RecordBatch) -> np.ndarray:
        rows = recipe.expand(to_matrix(batch))
        design_matrix = np.column_stack([np.ones(len(rows)), rows[:, columns]])
        y = rows[:, -2]
        fold_ids = rows[:, -1]
        systems = []
        for fold, (basis, fold_coefs) in enumerate(zip(bases, coefs)):
            train_mask = fold_ids != fold if len(coefs) > 1 else slice(None)
            x_train = design_matrix[train_mask]
            x_scaled = x_train @ basis
            mean = np.exp(x_train @ fold_coefs)
            systems.append(
                np.vstack(
                    [
                        x_scaled.T @ (x_scaled * mean[:, None]),
                        (y[train_mask] - mean) @ x_scaled,
                    ]
                )
            )
        return np.array(systems)

    return compute_batch_systems
