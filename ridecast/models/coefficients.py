"""Coefficient tables for linear models.

Unlike a fitted model, these tables list every recipe term, including those that cannot be estimated from the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ridecast.models import solvers
from ridecast.models.linear import ElasticNet, LeastSquares, LinearRegressor
from ridecast.models.poisson import Poisson, maximise_likelihood, initial_log_moments
from ridecast.operators.matrices import nan_to_null
from ridecast.operators.moments import Moments
from ridecast.operators.recipe import Recipe
from ridecast.sources.tables import create_local_dataframe

INTERCEPT = "intercept"


def least_squares_table(regressor: LeastSquares, df: DataFrame) -> DataFrame:
    """Return each ``term`` with its ``estimate`` and classical ``std_error``; both are null for an aliased term."""
    recipe, moments = _contrast_moments(regressor, df)
    estimates = _mask_aliased(solvers.least_squares(moments), moments)
    records = zip(
        [INTERCEPT, *recipe.contrast_names],
        estimates,
        nan_to_null(solvers.standard_errors(moments)),
    )
    return create_local_dataframe(
        df.sparkSession, records, "term string, estimate double, std_error double"
    )


def poisson_table(regressor: Poisson, df: DataFrame) -> DataFrame:
    """Return each ``term`` with its ``estimate`` and ``rate_ratio``; both are null for an aliased term."""
    data = regressor.study(df).data
    moments = initial_log_moments(data)[0].select(data.recipe.contrasts)
    (coefficients,) = maximise_likelihood(data, data.recipe.contrasts, [moments])
    records = zip(
        [INTERCEPT, *data.recipe.contrast_names], _mask_aliased(coefficients, moments)
    )
    estimates = create_local_dataframe(
        df.sparkSession, records, "term string, estimate double"
    )
    return estimates.selectExpr("*", "exp(estimate) AS rate_ratio")


def coefficient_path_table(regressor: ElasticNet, df: DataFrame) -> DataFrame:
    """Return the standardized ``slope`` of each ``predictor`` at every ``step`` of the regularization path."""
    recipe, moments = _contrast_moments(regressor, df)
    mixture = regressor.settings.mixture
    penalties = solvers.penalty_path(moments, mixture)
    slopes = (
        solvers.elastic_net(moments, [(penalty, mixture) for penalty in penalties])[
            :, 1:
        ]
        * moments.sd()[:-1]
    )
    names = recipe.contrast_names
    records = (
        (step, names[i], penalties[step], slope)
        for (step, i), slope in np.ndenumerate(slopes)
    )
    return create_local_dataframe(
        df.sparkSession,
        records,
        "step int, predictor string, penalty double, slope double",
    )


def _contrast_moments(
    regressor: LinearRegressor, df: DataFrame
) -> tuple[Recipe, Moments]:
    data = regressor.study(df).data
    return data.recipe, data.moments[0].select(data.recipe.contrasts)


def _mask_aliased(coefficients: np.ndarray, moments: Moments) -> list[float | None]:
    estimable_indices = (
        {0, *(solvers.independent_columns(moments) + 1)} if moments.n else set()
    )
    return [
        value if i in estimable_indices else None
        for i, value in enumerate(coefficients.tolist())
    ]
