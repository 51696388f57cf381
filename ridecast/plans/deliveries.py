"""Forecasting from raw CSV files that may contain malformed lines."""

from __future__ import annotations

import functools
import logging
import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.models.linear import LinearModel
from ridecast.operators import records
from ridecast.operators.joins import join_lookup
from ridecast.operators.ordering import number_rows
from ridecast.plans.catalog import forecasters
from ridecast.plans.families import main_model
from ridecast.plans.output import as_forecast, write_forecast
from ridecast.plans.recipes import read_history, with_log_count
from ridecast.plans.tables import (
    RENTAL_LINES,
    SCORING_FIELDS,
    SCORING_LINES,
    TRAINING_FIELDS,
)
from ridecast.registry import job
from ridecast.session import run_concurrently
from ridecast.sources.csv import read_lines
from ridecast.sources.tables import write_table
from ridecast.sources.workspace import cached, is_flag_set, job_folder, set_flag

# Estimated size of a long file path, expressed as the length of an equally large numeric array.
_PATH_VALUES = 32

logger = logging.getLogger(__name__)


class FileForecast(NamedTuple):
    """A forecast and the number of invalid lines skipped in each input, including headers."""

    forecast: DataFrame
    skipped_training_lines: int
    skipped_scoring_lines: int


def forecast_files(
    spark: SparkSession, training_path: str, scoring_path: str, output_path: str
) -> FileForecast:
    """Fit the main model on labelled CSV files, and forecast the records in unlabelled ones.

    Each input is a CSV file, directory or glob, or a ``.parquet`` table of archived raw lines. The forecast
    overwrites ``<output_path>/forecast``. Both its row order and ``record_no`` follow the input order.
    """
    with cached(
        _read_input(spark, training_path, TRAINING_FIELDS).drop("place")
    ) as training_df:
        skipped_training = training_df.where(~records.is_valid_record()).count()
        model = main_model().fit(with_log_count(records.accepted(training_df)))
    with cached(_read_input(spark, scoring_path, SCORING_FIELDS)) as scoring_df:
        skipped_scoring = scoring_df.where(~records.is_valid_record()).count()
        numbered_df, _ = number_rows(
            as_forecast(model.transform(records.accepted(scoring_df)), ["place"]),
            ["place"],
        )
    logger.info(
        "skipped %d labelled and %d unlabelled lines", skipped_training, skipped_scoring
    )
    forecast_df = numbered_df.select(
        (F.col("position") + 1).alias("record_no"), "datetime", "count"
    )
    return FileForecast(
        write_forecast(forecast_df, output_path), skipped_training, skipped_scoring
    )


def forecast_files_by_model(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    output_path: str,
    models: Sequence[str],
) -> FileForecast:
    """Forecast like :func:`forecast_files`, using each named model from :func:`~ridecast.plans.catalog.forecasters`.

    Each forecast overwrites ``<output_path>/<model>/forecast``. The result has one row per model and record, with
    lineage columns identifying the source line; ``cv_rmse`` is null unless the model was tuned.
    """
    fit_functions = forecasters()
    model_names = list(dict.fromkeys(models))
    if not model_names or set(model_names) - set(fit_functions):
        raise ValueError(f"name one or more of the models {', '.join(fit_functions)}")
    training_df = _read_with_lineage(spark, training_path, TRAINING_FIELDS)
    scoring_df = _read_with_lineage(spark, scoring_path, SCORING_FIELDS)
    skipped_counts = [
        df.where(~records.is_valid_record()).count() for df in (training_df, scoring_df)
    ]
    logger.info("skipped %d labelled and %d unlabelled lines", *skipped_counts)
    history_df = records.accepted(training_df).withColumnRenamed("line_id", "row_id")
    hours_df = number_rows(records.accepted(scoring_df), ["line_id"]).rows.withColumn(
        "record_no", F.col("position") + 1
    )

    def run_model(name: str) -> DataFrame:
        model_dir = posixpath.join(output_path, name)
        forecaster = fit_functions[name](history_df, model_dir)
        key_cols = [
            F.lit(name).alias("model"),
            "record_no",
            "line_id",
            "file_name",
            "line_no",
        ]
        forecast_df = as_forecast(
            forecaster.forecast(hours_df), key_cols, F.col("count")
        )
        result_df = forecast_df.withColumn(
            "cv_rmse", F.lit(forecaster.cv_rmse).cast("double")
        )
        return write_forecast(
            write_table(result_df, posixpath.join(model_dir, "rows")),
            model_dir,
            ["record_no"],
        )

    return FileForecast(
        functools.reduce(
            DataFrame.union, run_concurrently(spark, run_model, model_names)
        ),
        *skipped_counts,
    )


@job
def forecast_models_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = ("poisson", "tuned_elastic_net", "tuned_tree", "bart"),
) -> DataFrame:
    """Fit each model on raw CSV lines and write its forecast file, preserving input order and line-level lineage."""
    job_dir = job_folder(spark, "forecast_models_from_csv", output_dir)
    input_paths = RENTAL_LINES.path(data_dir), SCORING_LINES.path(data_dir)
    return forecast_files_by_model(spark, *input_paths, job_dir, models).forecast


@job
def forecast_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main pipeline end to end, from archived raw CSV lines to a forecast file."""
    job_dir = job_folder(spark, "forecast_from_csv", output_dir)
    return forecast_files(
        spark, RENTAL_LINES.path(data_dir), SCORING_LINES.path(data_dir), job_dir
    ).forecast


@job
def score_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw lines with the saved main model, and write every line's status to the ``scored_lines`` table.

    ``status`` is ``unreadable``, ``invalid`` (invalid predictor), ``untrained_level`` or ``scored``.
    """
    job_dir = job_folder(spark, "score_new_files", output_dir)
    model = load_or_fit_main_model(spark, data_dir, job_dir)
    status = (
        F.when(~records.is_valid_record(), "unreadable")
        .when(F.isnotnull("prediction"), "scored")
        .when(model.settings.recipe.is_valid(), "untrained_level")
        .otherwise("invalid")
    )
    predicted_count = F.when(records.is_valid_record(), F.exp("prediction"))
    scored_df = model.transform(
        records.parse_lines(SCORING_LINES.read(spark, data_dir), SCORING_FIELDS)
    )
    result_df = scored_df.select(
        "line_id", status.alias("status"), predicted_count.alias("count")
    )
    return write_table(result_df, posixpath.join(job_dir, "scored_lines"))


def load_or_fit_main_model(
    spark: SparkSession, data_dir: str, job_dir: str
) -> LinearModel:
    """Load the recipe and model from ``<job_dir>/model``, fitting on the history only if none is saved there."""
    model_path = posixpath.join(job_dir, "model")
    marker_path = posixpath.join(model_path, "_SAVED")
    if not is_flag_set(spark, marker_path):
        main_model().fit(read_history(spark, data_dir)).write().session(
            spark
        ).overwrite().save(model_path)
        set_flag(spark, marker_path, True)
    return LinearModel.read().session(spark).load(model_path)


def _read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read and parse each line, returning its typed fields, ``reason`` and ``place``."""
    if _is_parquet_path(path):
        lines_df = (
            spark.read.schema("line_id bigint, line string")
            .parquet(path)
            .withColumnRenamed("line_id", "place")
        )
    else:
        lines_df = read_lines(spark, path).drop("file_name")
    return records.parse_lines(lines_df, schema).drop(records.LINE, records.BAD_COLUMN)


def _read_with_lineage(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse each line and materialise its typed fields, ``reason``, ``line_id``, ``file_name`` and ``line_no``.

    Every model scans the lines several times. Parquet allows column pruning and vectorised reads, whereas
    a checkpoint would be deserialised in full, row by row.
    """
    if _is_parquet_path(path):
        lines_df = spark.read.schema(RENTAL_LINES.schema).parquet(path)
    else:
        numbered_df = number_rows(read_lines(spark, path), ["place"]).rows
        file_offsets_df = numbered_df.groupBy("file_name").agg(
            F.min("position").alias("first")
        )
        lines_df = join_lookup(
            numbered_df, file_offsets_df, ["file_name"], array_length=_PATH_VALUES
        ).selectExpr(
            "position + 1 AS line_id",
            "file_name",
            "int(position - first + 1) AS line_no",
            "line",
        )
    parsed_df = records.parse_lines(lines_df, schema).drop(
        records.LINE, records.BAD_COLUMN
    )
    return write_table(parsed_df, job_folder(spark, "parsed_lines"))


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
