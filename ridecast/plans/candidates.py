"""Jobs that evaluate, audit and blend externally trained models using their logged out-of-fold predictions.

Logged predictions are deduplicated, and used only if they are finite and the observed rental count is positive.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.ensemble import candidates
from ridecast.ensemble.blending import best_blend, fit_blends
from ridecast.ensemble.candidates import CANDIDATE_ID, PREDICTION, StackTable
from ridecast.functions import sql
from ridecast.functions.metrics import error_metrics, mae, rmse
from ridecast.models.base import PREDICTIONS
from ridecast.plans.recipes import LOG_COUNT, read_labelled
from ridecast.plans.tables import CANDIDATE_PREDICTIONS, CANDIDATES
from ridecast.registry import job
from ridecast.sources.tables import create_local_dataframe, write_table
from ridecast.sources.workspace import job_folder
from ridecast.tuning.search import summarize_metrics

# Mean errors within this tolerance are tied, as they may differ only due to floating-point summation order.
TIE_TOLERANCE = 1e-9


@job
def candidate_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and squared correlation for each candidate and logged fold."""
    return (
        _read_labelled_predictions(spark, data_dir)
        .groupBy(CANDIDATE_ID, "fold")
        .agg(*error_metrics(LOG_COUNT, PREDICTION))
    )


@job
def candidate_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each candidate's metrics across folds; candidates with no predictions have ``n`` = 0."""
    metrics_df = CANDIDATES.read(spark, data_dir).join(
        candidate_fold_metrics(spark, data_dir), CANDIDATE_ID, "left"
    )
    summary_df = summarize_metrics(metrics_df, [CANDIDATE_ID, "family"])
    return summary_df.select(CANDIDATE_ID, "metric", "family", "n", "mean", "std_err")


@job
def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate with the lowest mean fold RMSE in each family, breaking ties by lowest id."""
    grouped_metrics = candidate_fold_metrics(spark, data_dir).groupBy(CANDIDATE_ID)
    family_window = Window.partitionBy("family")
    is_tied_for_best = (
        F.col("mean_rmse") - F.min("mean_rmse").over(family_window) <= TIE_TOLERANCE
    )
    candidates_df = CANDIDATES.read(spark, data_dir).drop("remark")
    return (
        candidates_df.join(
            grouped_metrics.agg(
                F.count("*").alias("folds"), F.avg("rmse").alias("mean_rmse")
            ),
            CANDIDATE_ID,
        )
        .withColumn("contender", F.when(is_tied_for_best, F.col(CANDIDATE_ID)))
        .withColumn("winner", F.min("contender").over(family_window))
        .where(F.col(CANDIDATE_ID) == F.col("winner"))
        .select("family", *candidates_df.drop("family").columns, "folds", "mean_rmse")
    )


@job
def candidate_errors_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per candidate and service area, with actual and forecast totals to reveal underforecasting."""
    return (
        _read_labelled_predictions(spark, data_dir)
        .withColumn("forecast", F.exp(PREDICTION))
        .groupBy("area_id", CANDIDATE_ID)
        .agg(
            F.count("*").alias("n"),
            rmse(LOG_COUNT, PREDICTION).alias("log_rmse"),
            mae("count", "forecast").alias("count_mae"),
            F.sum("count").alias("actual_total"),
            F.sum("forecast").alias("forecast_total"),
        )
    )


@job
def candidate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all candidates predicted the same rows on the same folds, and flag duplicate candidates."""
    return candidates.audit(
        CANDIDATE_PREDICTIONS.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )


@job
def stack_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the blend's training table: the observed log count and the predictions of all distinct candidates."""
    stack_df, ids = _build_stack_table(spark, data_dir)
    candidate_ids = (
        F.expr(sql.literal(ids)).cast("array<bigint>").alias("candidate_ids")
    )
    return stack_df.select("row_id", LOG_COUNT, candidate_ids, PREDICTIONS)


@job
def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-negative blending weights at each penalty ``10^-penalty_no``, for ``penalty_no`` from 1 to 6."""
    stack = _build_stack_table(spark, data_dir)
    records = (
        (penalty_no, candidate_id, weight, blend.intercept, blend.rmse)
        for penalty_no, blend in enumerate(
            fit_blends(stack, LOG_COUNT, bootstraps=0), start=1
        )
        for candidate_id, weight in zip(stack.candidates, blend.weights)
    )
    schema = "penalty_no int, candidate_id bigint, weight double, intercept double, rmse double"
    return create_local_dataframe(spark, records, schema)


@job
def blend_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-bag error of each blending penalty over 25 shared bootstrap resamples."""
    blends = fit_blends(_build_stack_table(spark, data_dir), LOG_COUNT)
    records = (
        (
            penalty_no,
            blend.n,
            blend.rmse,
            blend.oob_rmse,
            blend.std_err,
            blend is best_blend(blends),
        )
        for penalty_no, blend in enumerate(blends, start=1)
    )
    schema = "penalty_no int, n bigint, fit_rmse double, oob_rmse double, std_err double, is_best boolean"
    return create_local_dataframe(spark, records, schema)


@job
def blended_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict hourly rentals with the best blend, and write its intercept and weights to the ``members`` table."""
    stack = _build_stack_table(spark, data_dir)
    blends = fit_blends(stack, LOG_COUNT)
    if not blends:
        return create_local_dataframe(
            spark, [], "row_id bigint, actual bigint, penalty double, blended double"
        )
    blend = best_blend(blends)
    weights = [
        (candidate_id, weight)
        for candidate_id, weight in zip(stack.candidates, blend.weights)
        if weight > 0
    ]
    terms = [
        ("intercept", None, blend.intercept),
        *(("member", *pair) for pair in weights),
    ]
    members_df = create_local_dataframe(
        spark, terms, "term string, candidate_id bigint, weight double"
    )
    write_table(
        members_df.coalesce(1),
        posixpath.join(job_folder(spark, "blended_predictions", output_dir), "members"),
    )
    return stack.rows.select(
        "row_id",
        F.col("count").alias("actual"),
        F.lit(blend.penalty).alias("penalty"),
        F.exp(blend.prediction()).alias("blended"),
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.pair_with_labels(
        CANDIDATE_PREDICTIONS.read(spark, data_dir), read_labelled(spark, data_dir)
    )


def _build_stack_table(spark: SparkSession, data_dir: str) -> StackTable:
    labels_df = read_labelled(spark, data_dir).select("row_id", "count", LOG_COUNT)
    return candidates.line_up(CANDIDATE_PREDICTIONS.read(spark, data_dir), labels_df)
