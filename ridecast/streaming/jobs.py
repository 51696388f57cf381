"""Incremental rental jobs. They take the same arguments as the jobs in :mod:`ridecast.plans`.

Rerun a job with the same ``output_dir`` to resume it or to process new files. ``files_per_batch`` limits the
size of a micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.models.linear import ElasticNet
from ridecast.plans.deliveries import load_or_fit_main_model
from ridecast.plans.families import RIDGE
from ridecast.plans.output import FORECAST_FOLDER, as_forecast
from ridecast.plans.recipes import HOURLY, LOG_COUNT, read_labelled, with_log_count
from ridecast.plans.tables import (
    CANDIDATE_PREDICTIONS,
    RENTAL_HOURS,
    RENTAL_LINES,
    SCORING_HOURS,
    STATION_HOUR,
    TRAINING_FIELDS,
)
from ridecast.registry import job
from ridecast.sources.csv import CSV_OPTIONS, read_csv
from ridecast.sources.keyed_table import KeyedTable
from ridecast.sources.workspace import job_folder
from ridecast.streaming.batches import run_available_now
from ridecast.streaming.ingest import ingest_lines
from ridecast.streaming.monitoring import monitor_errors
from ridecast.streaming.refit import refit_on_stream


@job
def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest labelled CSV lines into a typed table, quarantine invalid lines and maintain running totals per file."""
    lines = RENTAL_LINES.stream(spark, data_dir, files_per_batch)
    folder = job_folder(spark, "stream_csv_ingest", output_dir)
    return ingest_lines(lines, TRAINING_FIELDS, "file_name", "count", folder)


@job
def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming hourly records with the saved main model and append the forecasts to a CSV directory."""
    folder = job_folder(spark, "stream_forecasts", output_dir)
    model = load_or_fit_main_model(spark, data_dir, folder)
    path = posixpath.join(folder, FORECAST_FOLDER)
    forecast = as_forecast(
        model.transform(SCORING_HOURS.stream(spark, data_dir, files_per_batch))
    )
    run_available_now(
        forecast.writeStream.format("csv").options(**CSV_OPTIONS, path=path), folder
    )
    return read_csv(spark, path, forecast.schema)


@job
def stream_latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest forecast per station and hour as revised weather forecasts arrive."""
    folder = job_folder(spark, "stream_latest_forecasts", output_dir)
    hourly_df = SCORING_HOURS.stream(spark, data_dir, files_per_batch).dropna(
        subset=["datetime"]
    )
    scored_df = load_or_fit_main_model(spark, data_dir, folder).transform(hourly_df)
    forecast = scored_df.select(
        *STATION_HOUR, "row_id", F.exp("prediction").alias("count")
    )
    table = KeyedTable(spark, folder, forecast.schema, STATION_HOUR, "row_id")
    run_available_now(
        forecast.writeStream.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        folder,
    )
    return table.read()


@job
def stream_ridge_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the ridge model's coefficients as labelled hourly records arrive."""
    hourly_df = with_log_count(RENTAL_HOURS.stream(spark, data_dir, files_per_batch))
    ridge = ElasticNet(HOURLY, label_col=LOG_COUNT, **RIDGE)
    return refit_on_stream(
        ridge, hourly_df, job_folder(spark, "stream_ridge_refit", output_dir)
    )


@job
def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily rental totals per service area, including late-arriving rows.

    The streaming state has one entry per area and day. Each batch writes only the totals that it changed.
    """
    folder = job_folder(spark, "stream_daily_demand", output_dir)
    totals = (
        RENTAL_HOURS.stream(spark, data_dir, files_per_batch)
        .dropna(subset=["datetime", "count"])
        .groupBy("area_id", F.col("datetime").cast("date").alias("rental_date"))
        .agg(
            F.count("*").alias("n"),
            F.sum("count").alias("total_count"),
            F.avg("count").alias("mean_count"),
            F.max("count").alias("max_count"),
        )
    )
    # A day's row count increases monotonically, so it serves as the version column.
    table = KeyedTable(spark, folder, totals.schema, ["area_id", "rental_date"], "n")
    run_available_now(
        totals.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        ),
        folder,
    )
    return table.read()


@job
def stream_candidate_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running error metrics per candidate as held-out predictions are logged."""
    predictions = CANDIDATE_PREDICTIONS.stream(spark, data_dir, files_per_batch)
    folder = job_folder(spark, "stream_candidate_metrics", output_dir)
    return monitor_errors(
        predictions, read_labelled(spark, data_dir), LOG_COUNT, folder
    )
