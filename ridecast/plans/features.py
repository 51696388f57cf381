"""Feature engineering jobs: recoded columns, labels, design matrices and fold assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.calendar import format_timestamp, weekday_name, epoch_seconds
from ridecast.functions.categories import label_category
from ridecast.functions.targets import log_target
from ridecast.operators.encoding import DesignMatrix, LevelIndexer, scaling_by_fold
from ridecast.plans.families import FIVE_FOLDS, TEN_FOLDS
from ridecast.plans.recipes import (
    COMPONENT_OFFSET,
    HOURLY,
    LOG_COUNT,
    THREE_WAY,
    TREES_YEAR,
    TWO_WAY,
    read_history,
    read_labelled,
)
from ridecast.plans.tables import (
    COMPONENTS,
    MERGED_WEATHER,
    RENTAL_HOURS,
    SCORING_HOURS,
    SEASONS,
    WEATHER,
)
from ridecast.registry import job


@job
def labelled_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add season, weather and weekday names to the history, dropping the count components to avoid target leakage."""
    return RENTAL_HOURS.read(spark, data_dir).select(
        "row_id",
        "datetime",
        label_category("season", SEASONS).alias("season_label"),
        "holiday",
        "workingday",
        label_category("weather", WEATHER).alias("weather_label"),
        label_category("weather", MERGED_WEATHER).alias("weather_merged"),
        weekday_name("datetime").alias("weekday"),
        *HOURLY.numbers.names,
        "count",
    )


@job
def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features, the time trend and working-day interactions for the scoring data."""
    working_hour = F.col("workingday").cast("long") * F.hour("datetime")
    return SCORING_HOURS.read(spark, data_dir).select(
        "row_id",
        format_timestamp("datetime").alias("datetime_text"),
        F.year("datetime").alias("datetime_year"),
        weekday_name("datetime").alias("datetime_dow"),
        F.hour("datetime").alias("datetime_hour"),
        epoch_seconds("datetime").alias("epoch_seconds"),
        working_hour.alias("working_hour"),
        F.try_multiply(working_hour, "season").alias("working_hour_season"),
    )


@job
def log_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the count and its two components for use as training targets."""
    component_cols = (
        log_target(name, COMPONENT_OFFSET).alias(f"log_{name}") for name in COMPONENTS
    )
    return read_history(spark, data_dir).select("row_id", LOG_COUNT, *component_cols)


@job
def normalization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling statistics for 41 encoded predictors on all training rows (fold -1) and each training split."""
    return scaling_by_fold(read_labelled(spark, data_dir), TWO_WAY, TEN_FOLDS)


@job
def training_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training design matrix: 40 encoded, standardised predictors followed by the label."""
    training_df = read_labelled(spark, data_dir).where(HOURLY.is_valid())
    encoder = DesignMatrix(HOURLY).fit(training_df)
    return encoder.transform(training_df).select(
        "row_id", *encoder.output_cols, LOG_COUNT
    )


@job
def scoring_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring design matrix: 42 predictors, including interactions, scaled with training statistics."""
    encoder = DesignMatrix(THREE_WAY).fit(read_labelled(spark, data_dir))
    return encoder.transform(SCORING_HOURS.read(spark, data_dir)).select(
        "row_id", *encoder.output_cols
    )


@job
def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten unscaled predictors for the training and scoring data, with ordinal-encoded categories."""
    labelled_df = read_labelled(spark, data_dir).withColumn(
        "source", F.lit(RENTAL_HOURS.name)
    )
    training_df = labelled_df.where(TREES_YEAR.is_valid())
    scoring_df = SCORING_HOURS.read(spark, data_dir).withColumn(
        "source", F.lit(SCORING_HOURS.name)
    )
    indexer = LevelIndexer(TREES_YEAR).fit(training_df)
    indexed_df = indexer.transform(
        training_df.unionByName(scoring_df, allowMissingColumns=True)
    )
    features_df = indexed_df.withColumn(
        "working_hour", F.col("working_hour").cast("int")
    )
    return features_df.select("source", "row_id", *indexer.output_cols, LOG_COUNT)


@job
def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a fold in the 5-fold and 10-fold splits shared by all cross-validation jobs."""
    fold_cols = (
        folds.column().alias(f"fold_{folds.count}") for folds in (FIVE_FOLDS, TEN_FOLDS)
    )
    return RENTAL_HOURS.read(spark, data_dir).select("row_id", *fold_cols)


@job
def balanced_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into ten reproducible random folds whose sizes differ by at most one row."""
    return TEN_FOLDS.deal(RENTAL_HOURS.read(spark, data_dir).select("row_id"))
