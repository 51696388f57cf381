"""Resumable grid search that saves its results after each step."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.models.base import ParamGrid, Regressor
from ridecast.operators.folds import Folds
from ridecast.tuning.store import ResultStore


def resumable_fold_metrics(
    regressor: Regressor,
    df: DataFrame,
    folds: Folds,
    grid: ParamGrid,
    folder: str,
    settings_per_step: int = 25,
) -> DataFrame:
    """Like :meth:`GridEvaluator.fold_metrics`, but compute only the steps not already saved in ``folder``."""
    store = ResultStore(df.sparkSession, folder)
    evaluator = regressor.study(df, folds)
    step_metrics = []
    for offset in range(0, len(grid), settings_per_step):
        subgrid = grid[offset : offset + settings_per_step]
        metrics = store.table(
            "metrics",
            evaluator.identity(subgrid),
            functools.partial(evaluator.fold_metrics, subgrid),
        )
        step_metrics.append(metrics.withColumn("setting", F.col("setting") + offset))
    return functools.reduce(DataFrame.union, step_metrics)
