"""Held-out error metrics, computed for many parameter sets at once."""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.metrics import error_metrics
from ridecast.operators.folds import FOLD
from ridecast.operators.matrices import lists_to_matrix, nan_to_null
from ridecast.operators.reduction import reduce_batches
from ridecast.sources.tables import create_local_dataframe

FOLD_METRICS_SCHEMA = (
    "setting int, fold int, n bigint, rmse double, mae double, rsq double"
)

# Above this many parameter sets, matrix arithmetic is cheaper than exploding and aggregating the predictions.
MAX_EXPLODED_SETTINGS = 8


def require_predictions(predictions: Column) -> Column:
    """Return the held-out predictions, failing the job on null because skipping rows would inflate a model's score."""
    return F.coalesce(predictions, F.raise_error("a held-out row got no prediction"))


def metrics_by_param_set(
    df: DataFrame, label_col: str, pred_col: str, n_param_sets: int, n_folds: int
) -> DataFrame:
    """Compute per-fold metrics for each parameter set. ``setting`` is its index in the predictions array."""
    pred_df = df.select(
        FOLD,
        F.col(label_col).cast("double").alias("y"),
        require_predictions(F.col(pred_col)).alias(pred_col),
    )
    if n_param_sets <= MAX_EXPLODED_SETTINGS:
        exploded_df = pred_df.select(
            FOLD, "y", F.posexplode_outer(pred_col).alias("setting", "p")
        )
        return exploded_df.groupBy("setting", FOLD).agg(*error_metrics("y", "p"))
    return metrics_in_batches(
        pred_df, lambda batch: lists_to_matrix(batch[pred_col], n_param_sets), n_folds
    )


def metrics_in_batches(
    df: DataFrame, predict: Callable[[pa.RecordBatch], np.ndarray], n_folds: int
) -> DataFrame:
    """Compute metrics per ``fold`` against the label ``y``. ``predict`` maps a batch to a column per parameter set."""

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        fold_ids = batch[FOLD].to_numpy()
        y = batch["y"].to_numpy()
        y_pred = predict(batch)
        return np.stack(
            [
                _error_sums(y[fold_ids == fold], y_pred[fold_ids == fold])
                for fold in range(n_folds)
            ],
            axis=1,
        )

    return _metrics_from_summaries(df, summarize)


def metrics_from_error_sums(partials_df: DataFrame, n_param_sets: int) -> DataFrame:
    """Compute per-fold metrics from a single binary column of per-fold sums serialised by ``ErrorSums.java``."""

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        sums = (
            np.frombuffer(blob, ">f8").astype(float).reshape(-1, n_param_sets, 8)
            for blob in batch[0].to_pylist()
        )
        return functools.reduce(
            _merge_error_sums, (partial.transpose(2, 0, 1) for partial in sums)
        )

    return _metrics_from_summaries(partials_df, summarize)


def _metrics_from_summaries(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    sums = reduce_batches(df, summarize, _merge_error_sums)
    if sums is None:
        return metrics_table(df.sparkSession, {})
    scores = {
        fold: (
            n[0],
            np.sqrt(squared_error / n),
            absolute_error / n,
            yp**2 / np.where(yy * pp > 0, yy * pp, np.nan),
        )
        for fold, (n, squared_error, absolute_error, yy, yp, pp, _, _) in enumerate(
            sums.swapaxes(0, 1)
        )
        if n[0]
    }
    return metrics_table(df.sparkSession, scores)


def metrics_table(spark: SparkSession, scores: dict[int, tuple]) -> DataFrame:
    """Build a DataFrame from each fold's row count and RMSE, MAE and squared correlation arrays. NaN becomes null."""
    records = (
        (param_set_index, fold, int(n), *metric_values)
        for fold, (n, *metrics) in scores.items()
        for param_set_index, metric_values in enumerate(
            nan_to_null(np.column_stack(metrics))
        )
    )
    return create_local_dataframe(spark, records, FOLD_METRICS_SCHEMA)


def _error_sums(y: np.ndarray, y_pred: np.ndarray) -> np.ndarray:
    """Return the count, squared and absolute error sums, three centred products and two means per ``y_pred`` column.

    The first row is subtracted beforehand, so the products of a constant column are exactly zero.
    """
    if not len(y):
        return np.zeros((8, y_pred.shape[1]))
    errors = y_pred - y[:, None]
    dy = y - y[0]
    dp = y_pred - y_pred[0]
    n = len(y)
    avg_dy = dy.mean()
    avg_dp = dp.mean(axis=0)
    products = (
        dy @ dy - n * avg_dy**2,
        dy @ dp - n * avg_dy * avg_dp,
        np.einsum("ij,ij->j", dp, dp) - n * avg_dp**2,
    )
    totals = n, np.einsum("ij,ij->j", errors, errors), np.abs(errors).sum(axis=0)
    return np.array(
        np.broadcast_arrays(*totals, *products, y[0] + avg_dy, y_pred[0] + avg_dp)
    )


def _merge_error_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = left + right
    right_weight = right[0] / np.maximum(left[0] + right[0], 1)
    delta_y, delta_p = deltas = right[6:] - left[6:]
    merged[3:6] += (
        left[0]
        * right_weight
        * np.array([delta_y * delta_y, delta_y * delta_p, delta_p * delta_p])
    )
    merged[6:] = left[6:] + right_weight * deltas
    return merged
