"""Tests that run the nonlinear model jobs at their full settings and evaluate them on holdout data."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from ridecast.plans import forecasts
from tests import brute_force as bf
from tests.helpers import collect_sorted

pytestmark = pytest.mark.slow


class HoldoutTables:
    """A train/test split that holds out one sixth of the rental history as the scoring table."""

    def __init__(self, data_dir: str, folder: Path):
        table = pq.read_table(f"{data_dir}/rental_hours.parquet").sort_by("row_id")
        is_holdout = np.arange(table.num_rows) % 6 == 3
        pq.write_table(table.filter(~is_holdout), folder / "rental_hours.parquet")
        self.trained = bf.training(
            table.filter(~is_holdout).to_pandas(), bf.TREE_FEATURES
        )
        scoring_hours = table.filter(is_holdout).to_pandas()
        scoring_hours.loc[0, "datetime"] += pd.Timedelta(weeks=52 * 3)
        pq.write_table(
            table.from_pandas(scoring_hours, table.schema),
            folder / "scoring_hours.parquet",
        )
        self.data_dir = str(folder)
        self.hours = bf.predictors(scoring_hours)

    def check(
        self, result: pd.DataFrame, feature_names: list[str], max_rmse_ratio: float
    ) -> None:
        """Assert that only encodable rows are scored, with high correlation to the hourly baseline and bounded relative RMSE."""
        assert result["row_id"].equals(self.hours["row_id"])
        assert (
            result["count"]
            .notna()
            .equals(
                bf.encode(self.hours, self.trained, feature_names).notna().all(axis=1)
            )
        )
        eval_mask = result["count"].notna() & (self.hours["count"] > 0)
        y = np.log(self.hours["count"][eval_mask])
        baseline = bf.predict_hourly_baseline(self.trained, self.hours[eval_mask])
        assert (
            bf.metrics(y, np.log(result["count"][eval_mask]))["rmse"]
            < max_rmse_ratio * bf.metrics(y, baseline)["rmse"]
        )
        assert np.corrcoef(baseline, np.log(result["count"][eval_mask]))[0, 1] > 0.85


@pytest.fixture(scope="module")
def withheld(data_dir, tmp_path_factory):
    return HoldoutTables(data_dir, tmp_path_factory.mktemp("withheld"))


def test_bart_forecast(spark, withheld):
    withheld.check(
        collect_sorted(forecasts.forecast_bart(spark, withheld.data_dir), "row_id"),
        bf.TREE_FEATURES_WITH_YEAR,
        0.8,
    )


def test_bart_components(spark, withheld):
    result = collect_sorted(
        forecasts.forecast_bart_components(spark, withheld.data_dir), "row_id"
    )
    withheld.check(result, bf.TREE_FEATURES_WITH_YEAR, 0.9)
    assert_allclose(
        result["count"], result["casual"] + result["registered"] + 0.0002, rtol=1e-14
    )
