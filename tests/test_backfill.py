"""Test that backfilled monthly forecasts do not leak data from later months."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from ridecast.plans.backfill import backfill_monthly_forecasts, load_monthly_model
from ridecast.plans.tables import SCORING_HOURS
from tests import brute_force as bf
from tests.helpers import collect_sorted

JUNE = date(2023, 6, 1)


def test_monthly_forecast_trains_only_on_history_through_that_month(
    spark, data_dir, history, upcoming
):
    result = collect_sorted(backfill_monthly_forecasts(spark, data_dir), "row_id")
    rows = bf.training(history, bf.HOURLY_TREND_FEATURES)
    months = upcoming["datetime"].dt.to_period("M")
    assert result["row_id"].equals(upcoming["row_id"])
    assert result[months.isna()].drop(columns="row_id").isna().all(axis=None)
    for month, scoring_rows in upcoming.groupby(months):
        train_rows = rows[rows["datetime"].dt.to_period("M") <= month]
        actual = result.loc[scoring_rows.index]
        assert set(zip(actual["month"], actual["n_train"])) == {
            (month.start_time.date(), len(train_rows))
        }
        expected = (
            bf.forecast(
                train_rows,
                scoring_rows,
                bf.HOURLY_TREND_FEATURES,
                np.log(train_rows["count"]),
            )
            if len(train_rows)
            else np.nan
        )
        assert_allclose(actual["count"], np.exp(expected), rtol=1e-6)


def test_single_month_backfill_overwrites_only_its_partitions_and_needs_no_later_history(
    spark, data_dir, duck, tmp_path
):
    output_dir = tmp_path / "output"
    truncated_dir = tmp_path / "earlier"
    full_result = collect_sorted(
        backfill_monthly_forecasts(spark, data_dir, str(output_dir)), "row_id"
    )
    files_before = set(output_dir.rglob("*.parquet"))
    shutil.copytree(
        f"{data_dir}/scoring_hours.parquet", truncated_dir / "scoring_hours.parquet"
    )
    duck.sql("FROM rental_hours WHERE datetime < '2023-07-01'").write_parquet(
        str(truncated_dir / "rental_hours.parquet")
    )

    june_result = collect_sorted(
        backfill_monthly_forecasts(spark, str(truncated_dir), str(output_dir), JUNE),
        "row_id",
    )
    pd.testing.assert_frame_equal(
        june_result,
        full_result[full_result["month"] == JUNE].reset_index(drop=True),
        check_dtype=False,
    )
    overwritten_partitions = {
        path.parts[-3:-1] for path in files_before ^ set(output_dir.rglob("*.parquet"))
    }
    assert overwritten_partitions == {
        ("models", f"month={JUNE}"),
        ("forecasts", f"month={JUNE}"),
    }

    scoring_df = SCORING_HOURS.read(spark, data_dir).where(
        "year(datetime) = 2023 AND month(datetime) = 6"
    )
    rescored = collect_sorted(
        load_monthly_model(spark, str(output_dir), JUNE).transform(scoring_df), "row_id"
    )
    assert_allclose(np.exp(rescored["prediction"]), june_result["count"])
