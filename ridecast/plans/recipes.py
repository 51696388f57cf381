"""Predictor and label definitions for the rental models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.functions import sql
from ridecast.functions.targets import log_target
from ridecast.operators.recipe import Recipe, interaction, nominal, numeric
from ridecast.plans.tables import RENTAL_HOURS, SEASONS, WEATHER

LOG_COUNT = "log_count"

# Added to each component before the log transform, because many hours have zero casual rentals.
COMPONENT_OFFSET = 0.0001

# Added to the sum of the component forecasts so that the total is never zero.
TOTAL_CORRECTION = 0.0002

TREND = numeric("datetime", sql.epoch_seconds("datetime"))
WEATHER_MEASUREMENTS = Recipe(
    numeric(name) for name in ("temp", "atemp", "humidity", "windspeed")
)
SEASON = nominal("season", levels=SEASONS)
HOLIDAY = nominal("holiday", levels=(0, 1))
WORKINGDAY = nominal("workingday", levels=(0, 1))
FULL_WEATHER = nominal("weather", levels=WEATHER)
COARSE_WEATHER = nominal(
    "weather", sql.merge_level("weather", 4, into=3), levels=(1, 2, 3)
)
WEEKDAY = nominal("weekday", "dayofweek(datetime)", levels=range(1, 8))
HOUR = nominal("hour", "hour(datetime)", levels=range(24))
YEAR = nominal("year", "year(datetime)")
WORKING_HOUR = interaction("working_hour", WORKINGDAY, HOUR)
WORKING_HOUR_SEASON = interaction("working_hour_season", WORKINGDAY, HOUR, SEASON)

# The baseline models use day-level calendar features and omit the hour of day.
DAILY = Recipe(
    [TREND, *WEATHER_MEASUREMENTS, SEASON, HOLIDAY, WORKINGDAY, FULL_WEATHER, WEEKDAY]
)

# 40 columns after encoding; HOURLY_TREND and TWO_WAY have 41, and THREE_WAY has 42.
HOURLY = WEATHER_MEASUREMENTS.plus(
    SEASON, HOLIDAY, WORKINGDAY, COARSE_WEATHER, WEEKDAY, HOUR
)
HOURLY_TREND = Recipe([TREND, *HOURLY])
TWO_WAY = WEATHER_MEASUREMENTS.plus(WORKING_HOUR, *HOURLY.categories)
THREE_WAY = WEATHER_MEASUREMENTS.plus(
    WORKING_HOUR, WORKING_HOUR_SEASON, *HOURLY.categories
)

# Tree models omit holiday and measured temperature, which are redundant with other predictors.
TREES = TWO_WAY.without("holiday", "temp")
TREES_YEAR = TREES.plus(YEAR)


def with_log_count(df: DataFrame) -> DataFrame:
    """Add the ``log_count`` label used by most models.

    Rows without a positive ``count`` get a null label and are excluded from training.
    """
    return df.withColumn(LOG_COUNT, log_target("count"))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full rental history and add ``log_count``."""
    return with_log_count(RENTAL_HOURS.read(spark, data_dir))


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rental history rows that have a non-null ``log_count``."""
    return read_history(spark, data_dir).where("count > 0")
