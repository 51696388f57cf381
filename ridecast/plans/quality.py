"""Data quality checks that validate the training and scoring data against model assumptions."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.calendar import is_full_hour
from ridecast.operators import checks
from ridecast.operators.recipe import Predictor, Recipe
from ridecast.plans.recipes import (
    FULL_WEATHER,
    HOLIDAY,
    HOURLY,
    WEATHER_MEASUREMENTS,
    SEASON,
    WORKINGDAY,
    YEAR,
)
from ridecast.plans.tables import RENTAL_HOURS, SCORING_HOURS, STATION_HOUR
from ridecast.registry import job
from ridecast.sources.tables import write_table
from ridecast.sources.workspace import job_folder


@job
def training_row_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each of ten rules and write failing rows, with their failed rules, to ``quarantine``."""
    flagged_df = checks.flag_duplicates(
        RENTAL_HOURS.read(spark, data_dir), STATION_HOUR, "row_id", "repeated"
    )
    rules = {
        "datetime_missing": F.isnull("datetime"),
        "off_the_hour": ~is_full_hour("datetime"),
        "season_invalid": _any_invalid(SEASON),
        "weather_invalid": _any_invalid(FULL_WEATHER),
        "flag_invalid": _any_invalid(HOLIDAY, WORKINGDAY),
        "reading_missing": _any_invalid(*WEATHER_MEASUREMENTS),
        "count_invalid": F.expr("(count >= 1) IS NOT TRUE"),
        "component_invalid": F.expr("(casual >= 0 AND registered >= 0) IS NOT TRUE"),
        "sum_mismatch": F.col("count")
        != F.col("casual").cast("decimal(20, 0)") + F.col("registered"),
        "hour_repeated": F.col("repeated"),
    }
    path = posixpath.join(
        job_folder(spark, "training_row_checks", output_dir), "quarantine"
    )
    quarantine_df = write_table(
        checks.find_failing_rows(flagged_df, rules).drop("repeated"), path
    )
    return checks.count_violations(quarantine_df, list(rules), "row_id")


@job
def category_level_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category levels in the training and scoring data. Levels unseen in training have a null ``level_no``."""
    features = {
        category.name: category.expression for category in HOURLY.categories.plus(YEAR)
    }
    return checks.compare_levels(
        RENTAL_HOURS.read(spark, data_dir),
        SCORING_HOURS.read(spark, data_dir),
        features,
    )


def _any_invalid(*predictors: Predictor) -> Column:
    return F.expr(f"({Recipe(predictors).valid}) IS NOT TRUE")
