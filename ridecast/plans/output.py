"""Helpers for formatting and writing forecasts."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.calendar import format_timestamp
from ridecast.models.base import PREDICTIONS
from ridecast.sources.csv import write_csv
from ridecast.sources.tables import write_table
from ridecast.tuning.search import Tuned

FORECAST_FOLDER = "forecast"

# Preserves the input order of the scoring rows.
DEFAULT_ORDER_BY = ("row_id",)


def as_forecast(
    scored_df: DataFrame,
    key_cols: Sequence[str | Column] = ("row_id",),
    count: Column | None = None,
) -> DataFrame:
    """Select the keys, formatted ``datetime`` and ``count`` (default: ``exp(prediction)``, without bias correction)."""
    count_col = F.exp("prediction") if count is None else count
    return scored_df.select(
        *key_cols,
        format_timestamp("datetime").alias("datetime"),
        count_col.alias("count"),
    )


def explode_predictions(
    scored_df: DataFrame, settings: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Explode the ``predictions`` array into one row per setting, adding the setting's values as columns."""
    setting_cols = (
        [F.lit(value).alias(name) for name, value in setting.items()]
        for setting in settings
    )
    structs = (
        F.struct(*cols, F.col(PREDICTIONS)[i].alias("prediction"))
        for i, cols in enumerate(setting_cols)
    )
    return scored_df.select("*", F.inline_outer(F.array(*structs))).drop(PREDICTIONS)


def write_forecast(
    forecast_df: DataFrame,
    job_dir: str,
    order_by: Sequence[str] = (),
    extra: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Write any ``extra`` columns followed by ``datetime,count`` as CSV to ``<job_dir>/forecast``.

    Existing output is overwritten. With ``order_by``, rows are sorted by those columns across part files, in file
    name order. With ``split_by``, the output is partitioned into subdirectories by those columns.
    """
    output_df = forecast_df.orderBy(*split_by, *order_by) if order_by else forecast_df
    write_csv(
        output_df.select(*split_by, *extra, "datetime", "count"),
        posixpath.join(job_dir, FORECAST_FOLDER),
        split_by,
    )
    return forecast_df


def write_tuned_forecast(
    tuned: Tuned, scoring_df: DataFrame, job_dir: str, count: Column | None = None
) -> DataFrame:
    """Write a tuned model's forecast and a ``metrics`` table covering all hyperparameter combinations.

    Each returned row includes the best hyperparameters as snake_case columns and their mean cross-validation error,
    ``cv_rmse``.
    """
    write_table(tuned.metrics.coalesce(1), posixpath.join(job_dir, "metrics"))
    tuning_cols = {
        re.sub("(?=[A-Z])", "_", name).lower(): F.lit(value)
        for name, value in tuned.point.items()
    }
    tuning_cols["cv_rmse"] = F.lit(tuned.score)
    forecast_df = as_forecast(
        tuned.model.transform(scoring_df), count=count
    ).withColumns(tuning_cols)
    return write_forecast(
        write_table(forecast_df, posixpath.join(job_dir, "rows")),
        job_dir,
        DEFAULT_ORDER_BY,
    )
