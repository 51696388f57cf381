"""Tests for moments, solvers and linear estimators against reference results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from ridecast.models import solvers
from ridecast.models.grouped import GroupedElasticNet
from ridecast.models.linear import ElasticNet, LeastSquares
from ridecast.models.poisson import Poisson
from ridecast.operators import moments, reduction
from ridecast.operators.folds import Folds
from ridecast.operators.moments import Moments, fold_moments
from ridecast.operators.recipe import Recipe, nominal, numeric
from tests import brute_force as bf
from tests import shops
from tests.helpers import collect_sorted


def predictions(model, df):
    return np.stack(collect_sorted(model.predict_all(df), "row_id")["predictions"])


@pytest.mark.parametrize(
    "exceeded_bound", [None, "MAX_COLLECTED_VALUES", "MAX_SQL_CELLS"]
)
def test_all_moment_aggregation_strategies_match_numpy(
    shop_table, shop_rows, monkeypatch, exceeded_bound
):
    if exceeded_bound:
        monkeypatch.setattr(moments, exceeded_bound, 0)
    monkeypatch.setattr(reduction, "FAN_IN", 2)
    recipe = shops.RECIPE.plus(numeric("constant", "0.1D")).learn_levels(shop_table)
    matrix = np.column_stack(
        [shops.design(shop_rows), np.full(len(shop_rows), 0.1), shop_rows["label"]]
    )
    for fold, stats in enumerate(
        fold_moments(Folds(3).assign(shop_table.repartition(7)), recipe, "label", 3)
    ):
        fold_rows = matrix[bf.assign_folds(shop_rows, 3) == fold]
        stats = stats.select(recipe.contrasts)
        assert stats.n == len(fold_rows)
        assert_allclose(stats.mean, fold_rows.mean(axis=0))
        assert_allclose(
            stats.scatter, np.cov(fold_rows.T, ddof=0) * len(fold_rows), atol=1e-9
        )
        assert not stats.scatter[-2].any()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(2, 30),
    st.floats(-9, 0),
    st.floats(0, 1),
    st.booleans(),
)
def test_elastic_net_is_optimal_on_collinear_and_small_datasets(
    seed, rows, exponent, mixture, nonnegative
):
    rng = np.random.default_rng(seed)
    penalty = 10**exponent
    base_features = rng.normal(size=(rows, 5))
    x = np.column_stack(
        [
            base_features,
            base_features[:, 0],
            base_features[:, 1] - base_features[:, 2],
            np.ones(rows),
        ]
    )
    y = base_features @ rng.normal(size=5) + rng.normal(size=rows)
    (coefficients,) = solvers.elastic_net(
        Moments.of_rows(np.column_stack([x, y])), [(penalty, mixture)], nonnegative
    )

    residuals = y - coefficients[0] - x @ coefficients[1:]
    slopes = coefficients[1:] * x.std(axis=0)
    neg_gradient = (
        bf.LinearModel(x).design(x)[:, 1:].T @ residuals / rows
        - penalty * (1 - mixture) * slopes / y.std()
    )
    slack = (neg_gradient if nonnegative else np.abs(neg_gradient)) - penalty * mixture
    assert abs(residuals.mean()) < 1e-8
    assert (
        np.where(
            slopes == 0,
            slack,
            np.abs(neg_gradient - penalty * mixture * np.sign(slopes)),
        ).max()
        < 1e-8
    )
    assert not nonnegative or slopes.min() >= 0


def test_poisson_on_single_categorical_predicts_group_means_including_zero(shop_table):
    label = F.expr(
        "CASE town WHEN 'Brill' THEN 0 WHEN 'Cowes' THEN IF(shelf = 0, 1000000, 0) ELSE shelf END"
    )
    counts_df = shop_table.withColumn("label", label)
    scored = collect_sorted(
        Poisson(Recipe([nominal("town")])).fit(counts_df).transform(counts_df)
    )
    assert_allclose(
        scored["prediction"],
        scored.groupby("town")["label"].transform("mean"),
        rtol=1e-7,
        atol=1e-6,
    )


def test_large_grid_predictions_match_individual_fit(shop_table):
    grid = [{"penalty": 0.02 * step} for step in range(12)]
    grid_predictions = predictions(
        ElasticNet(shops.RECIPE).study(shop_table).fit(grid), shop_table
    )
    assert_allclose(
        grid_predictions[:, [9]],
        predictions(ElasticNet(shops.RECIPE, **grid[9]).fit(shop_table), shop_table),
    )


def test_trend_over_short_time_range_is_numerically_stable(shop_table):
    trend_df = shop_table.selectExpr(
        "row_id", "1.7e9 + row_id / 1000 AS seconds", "3 + row_id / 500 AS label"
    )
    scored = collect_sorted(
        LeastSquares(Recipe([numeric("seconds")])).fit(trend_df).transform(trend_df)
    )
    assert_allclose(scored["prediction"], scored["label"], atol=1e-5)


def test_empty_training_set_yields_null_predictions(shop_table):
    model = LeastSquares(shops.RECIPE).fit(shop_table.where("false"))
    assert model.transform(shop_table).where("prediction IS NOT NULL").isEmpty()


def test_skewed_groups_are_fitted_exactly_from_partial_aggregates(
    spark, shop_rows, monkeypatch
):
    monkeypatch.setattr(reduction, "FAN_IN", 2)
    rows = shop_rows.assign(chain=np.where(shop_rows.index < 1200, "hot", "cold"))
    rows.loc[0, "chain"] = "single"
    df = shops.to_spark(spark, rows)
    ridge = GroupedElasticNet(shops.RECIPE.learn_levels(df), "label", "chain")
    scored = collect_sorted(ridge.predict(ridge.fit(df, 0.1), df), "row_id")
    assert scored["prediction"][0] == pytest.approx(rows["label"][0])
    for chain in ("hot", "cold"):
        group = scored[scored["chain"] == chain]
        assert_allclose(
            group["prediction"],
            bf.elastic_net(shops.design(group), group["label"], 0.1, 0)(
                shops.design(group)
            ),
        )
