"""Regression metrics as aggregate expressions, for ``agg`` in batch and streaming queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("rmse", "mae", "rsq")


def rmse(label: str, prediction: str) -> Column:
    """Return the root mean squared error."""
    error = F.col(label) - F.col(prediction)
    return F.sqrt(F.avg(error * error))


def mae(label: str, prediction: str) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col(label) - F.col(prediction)))


def rsq(label: str, prediction: str) -> Column:
    """Return the squared Pearson correlation (not explained variance), or null if either column is constant.

    Constant columns are detected with min and max, because merging partial variances can introduce rounding error.
    """
    both_vary = (F.min(label) < F.max(label)) & (F.min(prediction) < F.max(prediction))
    covariance = F.covar_pop(label, prediction)
    return F.when(
        both_vary,
        F.try_divide(covariance * covariance, F.var_pop(label) * F.var_pop(prediction)),
    )


def error_metrics(label: str, prediction: str) -> list[Column]:
    """Return the aggregate columns ``n``, ``rmse``, ``mae`` and ``rsq``."""
    return [
        F.count("*").alias("n"),
        rmse(label, prediction).alias("rmse"),
        mae(label, prediction).alias("mae"),
        rsq(label, prediction).alias("rsq"),
    ]


def standard_error(column: str) -> Column:
    """Return the standard error of the mean of the non-null values, or null if there are fewer than two."""
    return F.try_divide(F.stddev_samp(column), F.sqrt(F.count(column)))
