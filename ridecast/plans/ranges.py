"""Forecasts with prediction intervals for capacity planning."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.models.base import PREDICTIONS
from ridecast.plans import families
from ridecast.plans.output import FORECAST_FOLDER, as_forecast
from ridecast.plans.recipes import LOG_COUNT, read_history
from ridecast.plans.tables import SCORING_HOURS
from ridecast.registry import job
from ridecast.sources.csv import write_csv
from ridecast.sources.workspace import job_folder
from ridecast.tuning.intervals import residual_bounds, with_intervals

# Grouping keys for the residuals used to calibrate the intervals.
COMPARISON_KEYS = ("workingday", "hour")


@job
def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.9,
) -> DataFrame:
    """Add prediction intervals (90% by default) to the main forecast, using grouped out-of-fold residuals.

    ``n`` is the number of residuals in the row's ``(workingday, hour)`` group. ``count_low`` and ``count_high`` are
    null if there are too few for the requested ``coverage``. Where the model is biased, as it is during rush hours,
    the interval may not contain the point forecast ``count``.
    """
    study = families.main_model().study(
        read_history(spark, data_dir), families.TEN_FOLDS
    )
    hour = F.hour("datetime")
    residuals_df = study.held_out().withColumns(
        {"hour": hour, "residual": F.col(LOG_COUNT) - F.col(PREDICTIONS)[0]}
    )
    scored_df = (
        study.fit()
        .transform(SCORING_HOURS.read(spark, data_dir))
        .withColumn("hour", hour)
    )
    intervals_df = with_intervals(
        scored_df,
        residual_bounds(residuals_df, "residual", COMPARISON_KEYS, coverage),
        COMPARISON_KEYS,
    )

    forecast_df = as_forecast(
        intervals_df,
        [
            "row_id",
            "n",
            F.exp("low").alias("count_low"),
            F.exp("high").alias("count_high"),
        ],
    )
    path = posixpath.join(
        job_folder(spark, "forecast_intervals", output_dir), FORECAST_FOLDER
    )
    write_csv(forecast_df.select("datetime", "count", "count_low", "count_high"), path)
    return forecast_df.select(
        "row_id", "datetime", "count", "n", "count_low", "count_high"
    )
