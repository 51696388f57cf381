"""Running error metrics for candidate models, computed from a stream of held-out predictions."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.ensemble.candidates import CANDIDATE_ID, PREDICTION, ROW_ID
from ridecast.functions.targets import is_finite
from ridecast.operators.ordering import covering_ranges
from ridecast.sources.tables import read_or_empty, write_table
from ridecast.sources.workspace import cached, setting
from ridecast.streaming.batches import BatchTable, run_available_now

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CROSS_PRODUCTS = ("yy", "yp", "pp")


def monitor_errors(
    predictions: DataFrame, labelled_df: DataFrame, label_col: str, folder: str
) -> DataFrame:
    """Overwrite ``<folder>/metrics`` with each candidate's cumulative error metrics after every micro-batch.

    Duplicates can arrive arbitrarily late, so all seen keys stay in the on-disk state store, where each batch looks
    up only its own keys. A batch reads labels only for the row ID ranges it covers, so a late row costs one extra
    row group rather than every row group since. Its aggregates are then merged into the previous batch's totals.
    """
    spark = predictions.sparkSession
    path = posixpath.join(folder, "metrics")
    labels = labelled_df.select(ROW_ID, F.col(label_col).cast("double").alias("y"))
    deduped_df = predictions.where(is_finite(PREDICTION)).dropDuplicates(
        [CANDIDATE_ID, ROW_ID]
    )
    totals = BatchTable(
        spark,
        posixpath.join(folder, "totals"),
        _batch_sums(deduped_df.join(labels, ROW_ID)).schema,
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sums = _batch_sums(
                batch_df.join(labels.where(covering_ranges(batch_df, ROW_ID)), ROW_ID)
            )
            running_totals = totals.write(
                _merge_sums(sums.unionByName(totals.read_batch(batch_id - 1))), batch_id
            )
        write_table(_metrics_from_sums(running_totals), path)

    with setting(spark, _STATE_STORE, _ROCKSDB):
        run_available_now(deduped_df.writeStream.foreachBatch(update_metrics), folder)
    return read_or_empty(spark, path, _metrics_from_sums(totals.read_batch(-1)).schema)


def _batch_sums(labelled_predictions: DataFrame) -> DataFrame:
    """Compute sufficient statistics per candidate. Sums of squares are centred to preserve very small variances."""
    agg_exprs = {
        "n": "count(*)",
        "squared": "sum((y - p) * (y - p))",
        "absolute": "sum(abs(y - p))",
        **{
            f"{column}_{name}": f"{name}({column})"
            for column in "yp"
            for name in ("min", "max", "mean")
        },
        **{f"scatter_{a}{b}": f"regr_sxy({a}, {b})" for a, b in _CROSS_PRODUCTS},
    }
    by_candidate = labelled_predictions.withColumnRenamed(PREDICTION, "p").groupBy(
        CANDIDATE_ID
    )
    return by_candidate.agg(
        *(F.expr(expression).alias(name) for name, expression in agg_exprs.items())
    )


def _merge_sums(sums: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per candidate, adding within-group and between-group scatter."""
    window = Window.partitionBy(CANDIDATE_ID)
    mean_deviations = {
        f"{column}_gap": F.col(f"{column}_mean")
        - F.expr(f"sum(n * {column}_mean)").over(window) / F.sum("n").over(window)
        for column in "yp"
    }
    agg_exprs = {
        **{name: f"sum({name})" for name in ("n", "squared", "absolute")},
        **{
            f"{column}_{name}": f"{name}({column}_{name})"
            for column in "yp"
            for name in ("min", "max")
        },
        **{f"{column}_mean": f"sum(n * {column}_mean) / sum(n)" for column in "yp"},
        **{
            f"scatter_{a}{b}": f"sum(scatter_{a}{b} + n * {a}_gap * {b}_gap)"
            for a, b in _CROSS_PRODUCTS
        },
    }
    by_candidate = sums.withColumns(mean_deviations).groupBy(CANDIDATE_ID)
    return by_candidate.agg(
        *(F.expr(expression).alias(name) for name, expression in agg_exprs.items())
    )


def _metrics_from_sums(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        CANDIDATE_ID,
        "n",
        "sqrt(squared / n) AS rmse",
        "absolute / n AS mae",
        "IF(y_min < y_max AND p_min < p_max, try_divide(pow(scatter_yp, 2), scatter_yy * scatter_pp), NULL) AS rsq",
    )
