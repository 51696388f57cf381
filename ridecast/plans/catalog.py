"""Catalog of named rental models that can be fitted on any labelled hourly data."""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.ensemble.components import fit_components
from ridecast.ensemble.stacking import fit_stack
from ridecast.models.base import Regressor
from ridecast.operators.folds import Folds
from ridecast.plans import families
from ridecast.plans.recipes import COMPONENT_OFFSET, TOTAL_CORRECTION, with_log_count
from ridecast.plans.tables import COMPONENTS
from ridecast.sources.tables import write_table
from ridecast.tuning.search import tune
from ridecast.tuning.units import ModelFamily


class Forecaster(NamedTuple):
    """A fitted model, its conversion from predictions to rental counts and, if tuned, its cross-validated log RMSE."""

    model: Transformer
    rentals: Callable[[Column], Column] = F.exp
    cv_rmse: float | None = None

    def forecast(self, hours: DataFrame) -> DataFrame:
        """Add the predicted ``count``, which is null for rows with an invalid predictor or an unseen category."""
        return self.model.transform(hours).select(
            *hours.columns, self.rentals(F.col("prediction")).alias("count")
        )


def forecasters() -> dict[str, Callable[[DataFrame, str], Forecaster]]:
    """Return the fit function for each model name.

    Each function takes labelled hourly data with a ``row_id`` column, and a directory for tuning artifacts.
    """
    bart = families.bayesian_trees_family().regressor
    fixed_models = {**families.linear_models(), "bart": families.CountModel(bart)}
    return {
        **{
            name: functools.partial(_fit_fixed, model)
            for name, model in fixed_models.items()
        },
        **{
            f"tuned_{name}": functools.partial(_fit_tuned, *search)
            for name, search in families.grid_searches().items()
        },
        "ols_components": functools.partial(_fit_components, families.main_model()),
        "bart_components": functools.partial(_fit_components, bart),
        "stack": _fit_stacked,
    }


def _fit_fixed(model: families.CountModel, hours: DataFrame, folder: str) -> Forecaster:
    return Forecaster(
        model.regressor.fit(with_log_count(hours).where("count >= 0")), model.rentals
    )


def _fit_tuned(
    family: ModelFamily, folds: Folds, hours: DataFrame, folder: str
) -> Forecaster:
    tuning_result = tune(family.regressor, with_log_count(hours), folds, family.grid)
    write_table(tuning_result.metrics.coalesce(1), posixpath.join(folder, "metrics"))
    return Forecaster(tuning_result.model, cv_rmse=tuning_result.score)


def _fit_components(regressor: Regressor, hours: DataFrame, folder: str) -> Forecaster:
    model = fit_components(
        regressor,
        hours.drop("count"),
        COMPONENTS,
        COMPONENT_OFFSET,
        correction=TOTAL_CORRECTION,
    )
    return Forecaster(model, lambda total: total)


def _fit_stacked(hours: DataFrame, folder: str) -> Forecaster:
    return Forecaster(
        fit_stack(
            with_log_count(hours), families.stack_families(), families.TEN_FOLDS, folder
        ).model
    )
