"""Tests that compare the linear model jobs against brute-force reference fits."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ridecast.plans import forecasts
from tests import brute_force as bf
from tests.helpers import collect_sorted, read_csv_folder


def log_forecast(history, upcoming, names, fit=bf.least_squares, **params):
    train = bf.training(history, names)
    return np.exp(
        bf.forecast(train, upcoming, names, np.log(train["count"]), fit, **params)
    )


def log_fold_metrics(history, names, fit=bf.least_squares, **params):
    train = bf.training(history, names)
    y = np.log(train["count"])
    folds = bf.assign_folds(train, 10)
    return bf.fold_metrics(y, bf.held_out(train, names, y, folds, fit, **params), folds)


@pytest.mark.parametrize(
    ("job", "names", "settings"),
    [
        (forecasts.forecast_ols_log, bf.DAILY_FEATURES, {}),
        (forecasts.forecast_ols_hourly, bf.HOURLY_TREND_FEATURES, {}),
        (
            forecasts.forecast_ridge,
            bf.HOURLY_FEATURES,
            {"fit": bf.elastic_net, "penalty": 0.06053913, "mixture": 0},
        ),
        (
            forecasts.forecast_lasso,
            bf.HOURLY_FEATURES,
            {"fit": bf.elastic_net, "penalty": 0.00056459, "mixture": 1},
        ),
    ],
)
def test_log_linear_forecast(spark, data_dir, history, upcoming, job, names, settings):
    result = collect_sorted(job(spark, data_dir), "row_id")
    assert result["row_id"].equals(upcoming["row_id"])
    assert (
        result["datetime"]
        .fillna("")
        .equals(upcoming["datetime"].dt.strftime("%Y-%m-%d %H:%M:%S").fillna(""))
    )
    assert_allclose(
        result["count"], log_forecast(history, upcoming, names, **settings), rtol=1e-7
    )


def test_rerun_overwrites_forecast_file(spark, data_dir, sample_dir, tmp_path):
    forecasts.forecast_ols_hourly(spark, data_dir, str(tmp_path))
    result = collect_sorted(
        forecasts.forecast_ols_hourly(spark, sample_dir, str(tmp_path)),
        "datetime",
        "count",
    )
    written = read_csv_folder(tmp_path / "forecast_ols_hourly" / "forecast")
    assert list(written) == ["datetime", "count"]
    assert_allclose(
        written.sort_values(["datetime", "count"])["count"], result["count"], rtol=1e-15
    )


def test_raw_forecast_clamps_negatives_and_preserves_nulls(
    spark, data_dir, history, upcoming
):
    train = bf.training(history, bf.DAILY_FEATURES, lowest=0)
    expected = bf.forecast(train, upcoming, bf.DAILY_FEATURES, train["count"])
    assert (expected < 0).any() and np.isnan(expected).any()
    result = collect_sorted(forecasts.forecast_ols_raw(spark, data_dir), "row_id")
    assert_allclose(result["count"], np.maximum(expected, 0), atol=1e-6)


def test_poisson_forecast(spark, data_dir, history, upcoming):
    train = bf.training(history, bf.DAILY_FEATURES, lowest=0)
    expected = np.exp(
        bf.forecast(train, upcoming, bf.DAILY_FEATURES, train["count"], bf.poisson)
    )
    assert_allclose(
        collect_sorted(forecasts.forecast_poisson(spark, data_dir), "row_id")["count"],
        expected,
        rtol=1e-8,
    )


def test_elastic_net_forecast_per_setting(spark, data_dir, history, upcoming, tmp_path):
    result = collect_sorted(
        forecasts.forecast_elastic_nets(spark, data_dir, str(tmp_path)),
        "setting",
        "row_id",
    )
    for setting, (penalty, mixture) in enumerate(
        [(0.05, 0.5), (0.001028867, 0.5), (0.0015, 0.85)], start=1
    ):
        expected = log_forecast(
            history,
            upcoming,
            bf.HOURLY_FEATURES,
            bf.elastic_net,
            penalty=penalty,
            mixture=mixture,
        )
        assert_allclose(
            result[result["setting"] == setting]["count"], expected, rtol=1e-7
        )
        written = read_csv_folder(
            tmp_path / "forecast_elastic_nets" / "forecast" / f"setting={setting}"
        )
        assert written.shape == (len(upcoming), 2)


def test_components_are_fitted_separately_and_summed(
    spark, data_dir, history, upcoming
):
    result = collect_sorted(
        forecasts.forecast_ols_components(spark, data_dir), "row_id"
    )
    for component in ("casual", "registered"):
        train = bf.training(history, bf.HOURLY_TREND_FEATURES, component, lowest=0)
        expected = np.exp(
            bf.forecast(
                train,
                upcoming,
                bf.HOURLY_TREND_FEATURES,
                np.log(train[component] + 0.0001),
            )
        )
        assert_allclose(result[component], expected, rtol=1e-7)
    assert_allclose(
        result["count"], result["casual"] + result["registered"] + 0.0002, rtol=1e-14
    )


def test_forecast_uses_separate_model_per_area(spark, data_dir, history, upcoming):
    expected = pd.Series(np.nan, upcoming.index)
    for area_id, train in bf.training(history, bf.HOURLY_FEATURES).groupby("area_id"):
        test = upcoming[upcoming["area_id"] == area_id]
        log_y = bf.forecast(
            train,
            test,
            bf.HOURLY_FEATURES,
            np.log(train["count"]),
            bf.elastic_net,
            penalty=0.06053913,
            mixture=0,
        )
        expected[test.index] = np.exp(log_y)
    assert_allclose(
        collect_sorted(forecasts.forecast_per_area(spark, data_dir), "row_id")["count"],
        expected,
        rtol=1e-8,
    )
