"""The tables behind four charts of the history: hours by weather, and rentals by temperature, time and season.

They describe the rows as delivered, repeats and impossible counts included.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.calendar import epoch_seconds
from ridecast.functions.categories import label_category
from ridecast.functions.targets import is_finite
from ridecast.operators import summaries
from ridecast.operators.smoothing import smooth_trend
from ridecast.plans.recipes import TREND
from ridecast.plans.tables import RENTAL_HOURS, SEASONS, WEATHER
from ridecast.registry import job
from ridecast.session import run_concurrently
from ridecast.sources.tables import write_table
from ridecast.sources.workspace import job_folder

UNKNOWN = "Unknown"


@job
def weather_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of recorded hours per type of weather."""
    label = label_category("weather", WEATHER, UNKNOWN).alias("weather_label")
    return summaries.row_counts(RENTAL_HOURS.read(spark, data_dir), label)


@job
def season_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of hourly rentals per season."""
    return summaries.box_summary(
        _read_hours_with_season(spark, data_dir), "season_label", "count"
    )


@job
def season_outlier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours whose rentals lie beyond the box-plot fences of their season, and by how much."""
    return _outliers(spark, data_dir, season_box_summary(spark, data_dir))


@job
def area_season_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles of hourly rentals for every area and season, within 0.1% of their true rank."""
    quartiles = summaries.approximate_quartiles(
        _read_hours_with_season(spark, data_dir), ["area_id", "season_label"], "count"
    )
    return quartiles.withColumnsRenamed(
        {"minimum": "min_count", "maximum": "max_count"}
    )


@job
def temperature_count_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scatter of rentals against temperature, as row counts in cells of one degree by 25 rentals."""
    return summaries.histogram_by_width(
        RENTAL_HOURS.read(spark, data_dir), {"temp": 1.0, "count": 25}
    )


@job
def time_count_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scatter of rentals over time, as row counts on a grid of 80 by 40 cells."""
    points = RENTAL_HOURS.read(spark, data_dir).select(
        epoch_seconds("datetime").alias("time"), "count"
    )
    return summaries.histogram_by_bin_count(points, {"time": 80, "count": 40})


@job
def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smooth curve of mean rentals against temperature, at 80 points."""
    return smooth_trend(RENTAL_HOURS.read(spark, data_dir), "temp", "count")


@job
def time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smooth curve of mean rentals over time, in seconds since 1970, at 80 points."""
    points = RENTAL_HOURS.read(spark, data_dir).selectExpr(
        f"{TREND.code} AS time", "count"
    )
    return smooth_trend(points, "time", "count")


@job
def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables of all four charts to one folder, and tell how many rows each ``panel`` uses and skips."""
    folder = job_folder(spark, "exploration_report", output_dir)

    def write(table: Callable[[SparkSession, str], DataFrame]) -> None:
        written = write_table(
            table(spark, data_dir), posixpath.join(folder, table.__name__)
        )
        if table is season_box_summary:
            write_table(
                _outliers(spark, data_dir, written),
                posixpath.join(folder, season_outlier_hours.__name__),
            )

    tables = [
        season_box_summary,
        temperature_trend,
        time_trend,
        temperature_count_grid,
        time_count_grid,
    ]
    run_concurrently(spark, write, [*tables, weather_row_counts])

    counted = F.isnotnull("count")
    panels = {
        "weather": F.lit(True),
        "temperature": counted & is_finite("temp"),
        "time": counted & F.isnotnull("datetime"),
        "season": counted,
    }
    usage = F.array(*(_panel_usage(panel, used) for panel, used in panels.items()))
    return (
        RENTAL_HOURS.read(spark, data_dir)
        .agg(usage.alias("usage"))
        .select(F.inline("usage"))
    )


def _read_hours_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return RENTAL_HOURS.read(spark, data_dir).withColumn(
        "season_label", label_category("season", SEASONS, UNKNOWN)
    )


def _outliers(spark: SparkSession, data_dir: str, boxes: DataFrame) -> DataFrame:
    hours = _read_hours_with_season(spark, data_dir).select(
        "row_id", "season_label", "count"
    )
    return summaries.box_outliers(hours, boxes, "season_label", "count")


def _panel_usage(panel: str, used: Column) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        F.count_if(used).alias("rows_used"),
        (F.count("*") - F.count_if(used)).alias("rows_skipped"),
        F.min(F.when(used, F.col("count"))).alias("min_count"),
        F.max(F.when(used, F.col("count"))).alias("max_count"),
    )
