"""Test forecasting with arbitrary schemas, third-party regressors and prediction intervals."""

import shutil
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from ridecast.models.linear import LeastSquares
from ridecast.models.roles import TableModel, TableRegressor
from ridecast.operators.folds import Folds
from ridecast.plans import ranges
from ridecast.sources.tables import create_local_dataframe
from ridecast.tuning.intervals import residual_bounds
from tests import brute_force as bf
from tests import shops
from tests.helpers import collect_sorted, read_csv_folder, session_settings


def fit_tweedie(x, y, power: float) -> bf.LinearModel:
    """Fit a Tweedie GLM with a log link using iteratively reweighted least squares."""
    model, y = bf.LinearModel(x), np.asarray(y)
    independent_cols = bf.find_independent_columns(model.design(x))
    design = model.design(x)[:, independent_cols]
    mean = y
    for _ in range(60):
        sqrt_weights = mean ** (1 - power / 2)
        model.coefficients[independent_cols] = np.linalg.lstsq(
            design * sqrt_weights[:, None], (np.log(mean) + y / mean - 1) * sqrt_weights
        )[0]
        mean = np.exp(model(x))
    return model


@pytest.fixture(scope="module")
def awkward_table(spark):
    """Build a DataFrame with every supported type, using column names that clash with internal ones or need quoting."""
    schema = "`a.key` string, fold decimal(5, 1), label boolean, prediction string, x0 date, `t 0` timestamp, y double"
    rows = []
    for n in range(200):
        day = date(2024, 3, 1 + n % 7)
        timestamp = datetime(2024, 3, 10, 8 + n % 4, tzinfo=UTC)
        y = (
            n % 9 / 10
            + (n % 5 == 0)
            + 2 * (n % 3 == 1)
            + day.day**2 / 10
            - timestamp.hour % 3
        )
        rows.append(
            (f"key {n:03}", Decimal(n % 9), n % 5 == 0, "aAé"[n % 3], day, timestamp, y)
        )
    return create_local_dataframe(spark, rows, schema).withColumn(
        "prediction", F.collate("prediction", "UTF8_LCASE")
    )


def test_column_roles_are_fixed_at_fit_time_and_saved_with_model(
    spark, awkward_table, tmp_path
):
    regressor = TableRegressor(
        LeastSquares(), id_col="a.key", outcome_col="y", log_outcome=False
    )
    regressor.fit(awkward_table).save(str(tmp_path / "model"))
    model = TableModel.load(str(tmp_path / "model"))
    assert list(model.settings.roles.values()) == [
        "number",
        "category",
        "category",
        "time",
        "day",
    ]

    reordered_df = awkward_table.selectExpr(
        "'new' AS extra", *(f"`{name}`" for name in awkward_table.columns[-2::-1])
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        forecast = collect_sorted(model.transform(reordered_df), "id")["forecast"]
    assert_allclose(forecast, collect_sorted(awkward_table, "a.key")["y"], atol=1e-9)
    for incompatible_df in (
        reordered_df.drop("x0"),
        reordered_df.withColumn("fold", F.col("fold").cast("string")),
    ):
        with pytest.raises(ValueError, match="missing, or are of another kind"):
            model.transform(incompatible_df)


def test_rejects_unknown_columns_and_unsupported_types(shop_table):
    regressor = TableRegressor(LeastSquares(), id_col="row_id", outcome_col="label")
    with pytest.raises(ValueError, match="no columns .'signl'"):
        regressor.copy().configure(ignored=["signl"]).fit(shop_table)
    with pytest.raises(ValueError, match="'tags'. are of types"):
        regressor.fit(shop_table.withColumn("tags", F.array("town")))


def test_rmse_is_infinite_when_log_of_prediction_is_undefined(shop_table):
    exponential_df = shop_table.withColumn("label", F.exp(3 * F.col("price")))
    metrics = (
        LeastSquares(shops.RECIPE)
        .study(exponential_df, Folds(2))
        .fold_metrics(scale="ln")
        .collect()
    )
    assert [row.rmse for row in metrics] == [np.inf, np.inf]


def test_prediction_intervals_use_order_statistics_of_held_out_residuals(
    spark, data_dir, history, upcoming, tmp_path
):
    result = collect_sorted(
        ranges.forecast_intervals(spark, data_dir, str(tmp_path)), "row_id"
    )
    train_rows = bf.training(history, bf.HOURLY_TREND_FEATURES)
    scoring_rows = bf.predictors(upcoming)
    y = np.log(train_rows["count"])
    residuals = y - bf.held_out(
        train_rows, bf.HOURLY_TREND_FEATURES, y, bf.assign_folds(train_rows, 10)
    )
    residuals_by_group = {
        key: np.sort(group)
        for key, group in residuals.groupby(
            [train_rows["workingday"], train_rows["hour"]]
        )
    }
    expected = []
    for count, *key in zip(
        np.exp(bf.forecast(train_rows, upcoming, bf.HOURLY_TREND_FEATURES, y)),
        scoring_rows["workingday"],
        scoring_rows["hour"],
    ):
        group = residuals_by_group.get(tuple(key), [])
        k = (len(group) + 1) // 20
        bounds = count * np.exp([group[k - 1], group[-k]]) if k else [np.nan] * 2
        expected.append([count, len(group) if count > 0 else np.nan, *bounds])
    assert_allclose(
        result[["count", "n", "count_low", "count_high"]], expected, rtol=1e-6
    )
    csv_output = read_csv_folder(tmp_path / "forecast_intervals" / "forecast")
    assert list(csv_output) == ["datetime", "count", "count_low", "count_high"] and len(
        csv_output
    ) == len(result)


@pytest.mark.parametrize(
    ("coverage", "tied"), [(0.9, (39, -9.0, 8.0)), (0.5, (39, 0.0, 0.0))]
)
def test_residual_bounds_rank_ties_separately_and_are_null_for_small_groups(
    spark, coverage, tied
):
    residuals = {"tied": [-9.0, -9.0, *[0.0] * 35, 8.0, 9.0, None], "few": [1.0, 2.0]}
    df = create_local_dataframe(
        spark,
        ((name, value) for name in residuals for value in residuals[name]),
        "kind string, error double",
    )
    bounds = {
        kind: tuple(rest)
        for kind, *rest in residual_bounds(df, "error", ["kind"], coverage).collect()
    }
    assert bounds == {"tied": tied, "few": (2, None, None)}
