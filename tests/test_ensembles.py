"""Tests for parameter grids, model selection, blending, stacking and component models."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from ridecast.ensemble.components import fit_components
from ridecast.models.linear import LeastSquares
from ridecast.operators.recipe import nominal
from ridecast.plans import candidates, candidates_sql, families
from ridecast.tuning.grids import grid_table, regular_grid, with_level_indices
from tests import brute_force as bf
from tests import shops
from tests.helpers import collect_sorted

PREDICTION_LOG_SCHEMA = "candidate_id bigint, row_id bigint, prediction double"


def fit_nonnegative_lasso(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a non-negative lasso by coordinate descent and return the intercept followed by the weights."""
    covariance = np.cov(np.column_stack([x, y]).T, ddof=0)
    weights = np.zeros(x.shape[1])
    target = covariance[:-1, -1] - penalty * x.std(axis=0)
    gram = covariance[:-1, :-1]
    for _ in range(100_000):
        previous_weights = weights.copy()
        for i in range(len(weights)):
            weights[i] = max(
                weights[i] + (target[i] - gram[i] @ weights) / gram[i, i], 0
            )
        if np.abs(weights - previous_weights).max() < 1e-13:
            break
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


@pytest.fixture(scope="module")
def logged(duck):
    """Return the candidate IDs, logged predictions and labels from the stacking table."""
    rows = duck.sql(candidates_sql.STACK_TABLE).order("row_id").df()
    return (
        rows["candidate_ids"][0],
        np.stack(rows["predictions"]),
        rows["log_count"].to_numpy(),
    )


def test_grid_values():
    assert families.TREE_DEPTHS == [1, 4, 8, 11, 15]
    assert families.NODE_SIZES == [2, 11, 21, 30, 40]
    assert families.MTRY_VALUES == [1, 3, 5, 7, 9]
    assert families.HIDDEN_UNITS == [1, 3, 5, 7, 10]
    assert_allclose(np.log10(families.LEARNING_RATES), [-10, -7.75, -5.5, -3.25, -1])


def test_grid_table_includes_setting_and_level_indices(spark):
    grid_df = grid_table(
        spark, with_level_indices(regular_grid(depth=(4, 1), rate=(0.5,)))
    )
    assert (
        grid_df.schema.simpleString()
        == "struct<setting:int,depth:int,rate:double,depth_no:int,rate_no:int>"
    )
    assert grid_df.collect() == [(0, 4, 0.5, 1, 0), (1, 1, 0.5, 0, 0)]


def test_blend_weights(spark, data_dir, logged):
    candidate_ids, x, y = logged
    result = collect_sorted(
        candidates.blend_weights(spark, data_dir), "penalty_no", "candidate_id"
    )
    assert list(result["penalty_no"].unique()) == [1, 2, 3, 4, 5, 6]
    for penalty_no, blend in result.groupby("penalty_no"):
        intercept, *weights = fit_nonnegative_lasso(x, y, 10.0**-penalty_no)
        assert list(blend["candidate_id"]) == list(candidate_ids)
        assert_allclose(blend["weight"], weights, rtol=1e-6)
        expected = [intercept, bf.metrics(y, intercept + x @ weights)["rmse"]]
        assert_allclose(
            blend[["intercept", "rmse"]].drop_duplicates(), [expected], rtol=1e-6
        )


def test_blended_predictions_use_penalty_with_lowest_oob_rmse(
    spark, data_dir, logged, tmp_path
):
    _, x, y = logged
    search = collect_sorted(
        candidates.blend_penalty_search(spark, data_dir), "penalty_no"
    )
    assert list(search.index[search["is_best"]]) == [search["oob_rmse"].idxmin()]
    assert set(search["n"]) == {len(y)} and (search["std_err"] > 0).all()
    assert_allclose(search["oob_rmse"], search["fit_rmse"], rtol=4 / np.sqrt(len(y)))

    penalty = 10.0 ** -search["penalty_no"][search["is_best"]].item()
    intercept, *weights = fit_nonnegative_lasso(x, y, penalty)
    result = collect_sorted(
        candidates.blended_predictions(spark, data_dir, str(tmp_path)), "row_id"
    )
    assert_allclose(result["penalty"], penalty)
    assert_allclose(
        result[["actual", "blended"]].T, np.exp([y, intercept + x @ weights]), rtol=1e-7
    )
    members = pd.read_parquet(tmp_path / "blended_predictions" / "members")
    assert_allclose(members["weight"], [intercept, *filter(None, weights)], rtol=1e-6)


def test_component_sum_subtracts_offsets(shop_table):
    components_df = shop_table.selectExpr(
        "*", "0 AS walk_in", "IF(shelf = 0, -1, 10) AS online"
    )
    model = fit_components(
        LeastSquares(shops.RECIPE), components_df, ["walk_in", "online"], offset=0.0001
    )
    scored = collect_sorted(model.transform(shop_table))
    assert_allclose(
        scored[["walk_in", "online", "prediction"]],
        [[0.0001, 10.0001, 10.0]] * len(scored),
    )
