"""Forecast jobs for models with fixed hyperparameters.

Each job trains on ``rental_hours``, writes a CSV forecast and returns one row for every row of
``scoring_hours``. ``count`` is null where a predictor is invalid or has a level not seen during training.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.ensemble.components import fit_components
from ridecast.functions.calendar import format_timestamp
from ridecast.models.base import Regressor
from ridecast.models.grouped import GroupedElasticNet
from ridecast.models.linear import ElasticNet
from ridecast.plans import families
from ridecast.plans.output import (
    DEFAULT_ORDER_BY,
    as_forecast,
    write_forecast,
    explode_predictions,
)
from ridecast.plans.recipes import (
    COMPONENT_OFFSET,
    HOURLY,
    LOG_COUNT,
    TOTAL_CORRECTION,
    read_history,
)
from ridecast.plans.tables import COMPONENTS, RENTAL_HOURS, SCORING_HOURS
from ridecast.registry import job
from ridecast.sources.tables import write_table
from ridecast.sources.workspace import job_folder


@job
def forecast_ols_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with a baseline OLS model of the raw count (no hour feature), clamping predictions at zero."""
    return _linear_forecast(spark, data_dir, output_dir, "ols_raw")


@job
def forecast_poisson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the mean count with a baseline Poisson regression (no hour feature)."""
    return _linear_forecast(spark, data_dir, output_dir, "poisson")


@job
def forecast_ols_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with a baseline OLS model of the log count (no hour feature)."""
    return _linear_forecast(spark, data_dir, output_dir, "ols_log")


@job
def forecast_ols_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with the main OLS model of the log count, using hour, weekday, weather and a time trend."""
    return _linear_forecast(spark, data_dir, output_dir, "ols_hourly")


@job
def forecast_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with ridge regression of the log count on the 40 encoded, standardised predictors."""
    return _linear_forecast(spark, data_dir, output_dir, "ridge")


@job
def forecast_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with lasso regression of the log count on the 40 encoded, standardised predictors."""
    return _linear_forecast(spark, data_dir, output_dir, "lasso")


@job
def forecast_elastic_nets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three elastic nets in one pass and write their forecasts partitioned by the 1-based ``setting`` index."""
    model = (
        ElasticNet(HOURLY, label_col=LOG_COUNT)
        .study(read_history(spark, data_dir))
        .fit(families.ELASTIC_NETS)
    )
    settings = [
        {"setting": index} for index, _ in enumerate(families.ELASTIC_NETS, start=1)
    ]
    scored_df = explode_predictions(
        model.predict_all(SCORING_HOURS.read(spark, data_dir)), settings
    )
    job_dir = job_folder(spark, "forecast_elastic_nets", output_dir)
    return write_forecast(
        as_forecast(scored_df, ["setting", "row_id"]), job_dir, split_by=["setting"]
    )


@job
def forecast_per_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with one ridge model per service area, trained only on that area's rows."""
    ridge = GroupedElasticNet(HOURLY, LOG_COUNT, "area_id")
    models = ridge.fit(read_history(spark, data_dir), families.RIDGE["penalty"])
    forecast_df = as_forecast(
        ridge.predict(models, SCORING_HOURS.read(spark, data_dir)),
        ["row_id", "area_id"],
    )
    return write_forecast(
        forecast_df,
        job_folder(spark, "forecast_per_area", output_dir),
        extra=["area_id"],
    )


@job
def forecast_bart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with the posterior mean of 1,000 Bayesian additive regression trees on calendar, year and weather."""
    model = families.bayesian_trees_family().regressor.fit(
        read_history(spark, data_dir)
    )
    scored_df = model.transform(SCORING_HOURS.read(spark, data_dir))
    job_dir = job_folder(spark, "forecast_bart", output_dir)
    return write_forecast(
        write_table(as_forecast(scored_df), posixpath.join(job_dir, "rows")),
        job_dir,
        DEFAULT_ORDER_BY,
    )


@job
def forecast_ols_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast casual and registered rentals separately with the main model, then sum them."""
    forecast_df = _sum_of_components(spark, data_dir, families.main_model())
    return write_forecast(
        forecast_df, job_folder(spark, "forecast_ols_components", output_dir)
    )


@job
def forecast_bart_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast casual and registered rentals separately with Bayesian additive regression trees, then sum them."""
    forecast_df = _sum_of_components(
        spark, data_dir, families.bayesian_trees_family().regressor
    )
    job_dir = job_folder(spark, "forecast_bart_components", output_dir)
    return write_forecast(
        write_table(forecast_df, posixpath.join(job_dir, "rows")),
        job_dir,
        DEFAULT_ORDER_BY,
    )


def _linear_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_name: str
) -> DataFrame:
    regressor, to_count = families.linear_models()[model_name]
    model = regressor.fit(read_history(spark, data_dir).where("count >= 0"))
    forecast_df = as_forecast(
        model.transform(SCORING_HOURS.read(spark, data_dir)),
        count=to_count(F.col("prediction")),
    )
    return write_forecast(
        forecast_df, job_folder(spark, f"forecast_{model_name}", output_dir)
    )


def _sum_of_components(
    spark: SparkSession, data_dir: str, regressor: Regressor
) -> DataFrame:
    history_df = RENTAL_HOURS.read(spark, data_dir).drop("count")
    model = fit_components(
        regressor, history_df, COMPONENTS, COMPONENT_OFFSET, "count", TOTAL_CORRECTION
    )
    scored_df = model.transform(SCORING_HOURS.read(spark, data_dir))
    return scored_df.select(
        "row_id", format_timestamp("datetime").alias("datetime"), *COMPONENTS, "count"
    )
