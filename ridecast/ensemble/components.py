"""Forecast a total as the sum of separately modelled components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from ridecast.functions import sql
from ridecast.functions.targets import log_target
from ridecast.models.base import RegressionModel, Regressor
from ridecast.session import run_concurrently


def fit_components(
    regressor: Regressor,
    df: DataFrame,
    components: Sequence[str],
    offset: float,
    total_col: str = "prediction",
    correction: float | None = None,
) -> PipelineModel:
    """Fit a copy of the regressor to ``ln(component + offset)`` for each component, using its non-negative values.

    The pipeline sets each component's column to ``exp`` of its prediction, and ``total_col`` to their sum plus
    ``correction``, which by default subtracts the offsets.
    """

    def fit_component(component: str) -> RegressionModel:
        estimator = regressor.copy().configure(
            label_col=component, prediction_col=component
        )
        return estimator.fit(
            df.drop(*set(components) - {component}).withColumn(
                component, log_target(component, offset)
            )
        )

    names = [sql.quote(component) for component in components]
    projections = ", ".join(f"exp({name}) AS {name}" for name in names)
    constant = -offset * len(components) if correction is None else correction
    total = " + ".join([*(f"exp({name})" for name in names), sql.literal(constant)])
    statement = f"SELECT * EXCEPT ({', '.join(names)}), {total} AS {sql.quote(total_col)}, {projections} FROM __THIS__"
    return PipelineModel(
        [
            *run_concurrently(df.sparkSession, fit_component, components),
            SQLTransformer(statement=statement),
        ]
    )
