"""Tests for the query plans and exact rank arithmetic behind prediction intervals."""

from pyspark.sql import functions as F

from ridecast.models.linear import LeastSquares
from ridecast.operators import ordering
from ridecast.operators.folds import Folds
from ridecast.tuning.intervals import residual_bounds
from tests import shops
from tests.helpers import physical_plan


def test_held_out_residuals_are_computed_once_and_ranked_without_decimals(
    shop_table, monkeypatch
):
    original_checkpoint = ordering.checkpoint
    plans = []
    monkeypatch.setattr(
        ordering,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or original_checkpoint(df),
    )
    held_out_df = LeastSquares(shops.RECIPE).study(shop_table, Folds(3)).held_out()
    residuals_df = held_out_df.withColumn(
        "error", F.col("label") - F.col("predictions")[0]
    )
    bounds_df = residual_bounds(residuals_df, "error", ["town"], 0.9)
    assert [plan.count("md5(") for plan in plans] == [1]
    assert "decimal" not in physical_plan(bounds_df)


def test_rank_is_exact_for_high_precision_coverage(spark):
    residuals_df = spark.range(1, 1000).selectExpr("0 AS kind", "double(id) AS error")
    assert residual_bounds(residuals_df, "error", ["kind"], 0.123457).collect() == [
        (0, 999, 438.0, 562.0)
    ]
