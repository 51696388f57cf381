"""Monthly backfill of historical forecasts. Each month's model is trained without data from later months."""

from __future__ import annotations

import itertools
import json
import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.models import solvers
from ridecast.models.linear import LinearModel, design_moments, linear_predictor
from ridecast.operators.folds import FOLD
from ridecast.operators.matrices import nan_to_null
from ridecast.operators.moments import fold_moments
from ridecast.plans.families import main_model
from ridecast.plans.output import as_forecast
from ridecast.plans.recipes import LOG_COUNT, read_history
from ridecast.plans.tables import SCORING_HOURS
from ridecast.registry import job
from ridecast.sources.tables import create_local_dataframe, read_or_empty
from ridecast.sources.workspace import job_folder

# Months are collected to the driver and their models broadcast, so runs with over a century of months raise an error.
MAX_MONTHS = 1200

_MODEL_SCHEMA = "n_train bigint, recipe string, effects array<double>, month date"


@job
def backfill_monthly_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Forecast each month with the main model trained on data up to the end of that month.

    The ``models`` and ``forecasts`` tables are partitioned by month. If ``month`` is given, only that partition is
    recomputed and overwritten. Rows with a null timestamp belong to no month and get no forecast.
    """
    job_dir = job_folder(spark, "backfill_monthly_forecasts", output_dir)
    scoring_df = SCORING_HOURS.read(spark, data_dir).withColumn("month", _month())
    if month:
        scoring_df = scoring_df.where(F.col("month") == month.replace(day=1))
    months = sorted(
        row.month
        for row in scoring_df.select("month")
        .dropna()
        .distinct()
        .limit(MAX_MONTHS + 1)
        .collect()
    )
    if len(months) > MAX_MONTHS:
        raise ValueError(f"the hours to forecast span more than {MAX_MONTHS} months")

    def overwrite_partitions(df: DataFrame, table_name: str) -> DataFrame:
        path = posixpath.join(job_dir, table_name)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if month else "static"
        )
        writer.partitionBy("month").parquet(path)
        stored_df = read_or_empty(spark, path, df.schema).select(*df.columns)
        return stored_df.where(F.col("month").isin(months)) if month else stored_df

    models_df = _fit_monthly(read_history(spark, data_dir), months)
    overwrite_partitions(models_df.coalesce(1), "models")
    recipe = main_model().settings.recipe
    prediction = F.expr(linear_predictor(recipe, recipe.checked_codes, "effects"))
    scored_df = scoring_df.join(F.broadcast(models_df), "month", "left").withColumn(
        "prediction", prediction
    )
    return overwrite_partitions(
        as_forecast(scored_df, ["row_id", "month", "n_train"]).hint(
            "rebalance", "month"
        ),
        "forecasts",
    )


def load_monthly_model(
    spark: SparkSession, output_dir: str, month: date
) -> LinearModel:
    """Load the model that a backfill saved under ``output_dir`` for ``month``."""
    path = posixpath.join(
        job_folder(spark, "backfill_monthly_forecasts", output_dir), "models"
    )
    model_row = (
        read_or_empty(spark, path, _MODEL_SCHEMA)
        .where(F.col("month") == month.replace(day=1))
        .first()
    )
    if model_row is None:
        raise ValueError(f"no model was kept for {month:%Y-%m}")
    return LinearModel(json.loads(model_row.recipe), effects=[model_row.effects])


def _month() -> Column:
    return F.trunc(F.col("datetime").cast("date"), "month")


def _fit_monthly(history_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Fit an expanding-window model for each month in a single pass.

    Each row is assigned to the earliest month that may train on it, and moments are summed cumulatively across months.
    """
    spark = history_df.sparkSession
    regressor = main_model()
    recipe, model_rows = regressor.settings.recipe, []
    if months:
        month_index = F.coalesce(
            *(F.when(F.col("month") <= month, i) for i, month in enumerate(months))
        )
        train_df = (
            regressor.training_rows(history_df)
            .withColumn("month", _month())
            .where(F.col("month") <= months[-1])
        )
        monthly_moments = fold_moments(
            train_df.withColumn(FOLD, month_index), recipe, LOG_COUNT, len(months)
        )
        for month, cumulative_moments in zip(
            months, itertools.accumulate(monthly_moments)
        ):
            design, (moments,) = design_moments(recipe, [cumulative_moments])
            effects = nan_to_null(design.effects(solvers.least_squares(moments)))
            model_rows.append(
                (int(cumulative_moments.n), json.dumps(recipe), effects, month)
            )
    return create_local_dataframe(spark, model_rows, _MODEL_SCHEMA)
