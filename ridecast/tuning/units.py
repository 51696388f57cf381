"""Cross-validation of multiple model families, split into work units and scheduled by descending cost."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.models.base import DEFAULT_PARAM_GRID, ParamGrid, Regressor, GridEvaluator
from ridecast.operators.evaluation import FOLD_METRICS_SCHEMA
from ridecast.operators.folds import Folds
from ridecast.session import run_concurrently
from ridecast.sources.tables import create_local_dataframe
from ridecast.tuning.store import ResultStore

# Most units are sequences of Spark jobs that leave cores idle, so run several concurrently.
MAX_CONCURRENT_UNITS = 8


class ModelFamily(NamedTuple):
    """A named regressor and its parameter grid. Each grid point is a candidate model."""

    name: str
    regressor: Regressor
    grid: ParamGrid = DEFAULT_PARAM_GRID


class WorkUnit(NamedTuple):
    """A subset of a family's grid evaluated with shared passes over the data. ``places`` holds the grid indices."""

    family: ModelFamily
    study: GridEvaluator
    places: Sequence[int]
    cost: float

    @property
    def points(self) -> ParamGrid:
        return [self.family.grid[index] for index in self.places]

    def identity(self) -> tuple:
        return self.study.identity(self.points)


def filter_common_training_rows(
    df: DataFrame, families: Sequence[ModelFamily]
) -> DataFrame:
    """Keep the rows that are valid training data for every family, so that their metrics are comparable."""
    if len({family.name for family in families}) < len(families):
        raise ValueError("family names repeat")
    if len({family.regressor.settings.label_col for family in families}) != 1:
        raise ValueError("the families must predict the same label")
    return functools.reduce(
        lambda acc, family: family.regressor.training_rows(acc), families, df
    )


def plan_work_units(
    df: DataFrame, families: Sequence[ModelFamily], folds: Folds
) -> list[WorkUnit]:
    """Return work units over the common training rows, sorted by descending cost.

    Families with the same recipe share their summary statistics.
    """
    training_df = filter_common_training_rows(df, families)
    data_by_recipe = {}
    units = []
    for family in families:
        evaluator = family.regressor.study(training_df, folds)
        evaluator = evaluator._replace(
            data=data_by_recipe.setdefault(
                family.regressor.settings.recipe, evaluator.data
            )
        )
        units += [
            WorkUnit(family, evaluator, *part) for part in evaluator.parts(family.grid)
        ]
    return sorted(units, key=lambda unit: -unit.cost)


def score_work_units(
    units: Sequence[WorkUnit], folder: str | None = None, scale: str | None = None
) -> DataFrame:
    """Like :meth:`GridEvaluator.fold_metrics`, with a leading ``family`` column.

    Each unit's errors are aggregated on the executors. If ``folder`` is given, a unit's metrics are saved as soon as
    it finishes and reused by later runs with the same data and parameters.
    """
    spark = units[0].study.data.rows.sparkSession
    store = folder and ResultStore(spark, folder)

    def score_unit(unit: WorkUnit) -> list[tuple]:
        compute = functools.partial(unit.study.fold_metrics, unit.points, scale=scale)
        metrics = (
            store.table("metrics", (unit.identity(), scale), compute)
            if store
            else compute()
        )
        grid_index = F.expr(sql.literal(list(unit.places)))[F.col("setting")]
        return [
            (unit.family.name, *row)
            for row in metrics.withColumn("setting", grid_index).collect()
        ]

    rows = sorted(
        row
        for unit_rows in run_concurrently(
            spark, score_unit, units, MAX_CONCURRENT_UNITS
        )
        for row in unit_rows
    )
    return create_local_dataframe(
        spark, rows, f"family string, {FOLD_METRICS_SCHEMA}"
    ).coalesce(1)
