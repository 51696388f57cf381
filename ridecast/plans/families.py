"""Rental model families, their hyperparameter grids and shared cross-validation folds."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.functions.targets import clamp_nonnegative
from ridecast.models.bart import BayesianTrees
from ridecast.models.base import Regressor
from ridecast.models.boosting import BoostedTrees
from ridecast.models.forest import RandomForest
from ridecast.models.linear import ElasticNet, LeastSquares
from ridecast.models.network import NeuralNetwork
from ridecast.models.poisson import Poisson
from ridecast.models.tree import RegressionTree
from ridecast.operators.folds import Folds
from ridecast.operators.recipe import Recipe
from ridecast.plans.recipes import (
    DAILY,
    HOURLY,
    HOURLY_TREND,
    LOG_COUNT,
    TREES,
    TREES_YEAR,
    TWO_WAY,
)
from ridecast.tuning.grids import (
    linear_levels,
    integer_levels,
    log_levels,
    regular_grid,
)
from ridecast.tuning.units import ModelFamily

FIVE_FOLDS = Folds(5)
TEN_FOLDS = Folds(10)

# Fixed hyperparameters for the regularised models.
RIDGE = {"penalty": 0.06053913, "mixture": 0.0}
LASSO = {"penalty": 0.00056459, "mixture": 1.0}
ELASTIC_NETS = (
    {"penalty": 0.05, "mixture": 0.5},
    {"penalty": 0.001028867, "mixture": 0.5},
    {"penalty": 0.0015, "mixture": 0.85},
)
PATH_MIXTURES = (0.0, 0.5, 1.0)

# Hyperparameter values for grid search.
PENALTIES = log_levels(1e-10, 1, 10)
MIXTURES = linear_levels(0, 1, 10)
TREE_DEPTHS = integer_levels(1, 15, 5)
COST_COMPLEXITIES = log_levels(1e-10, 0.1, 5)
NODE_SIZES = integer_levels(2, 40, 5)
MTRY_VALUES = integer_levels(1, 9, 5)
LEARNING_RATES = log_levels(1e-10, 0.1, 5)
HIDDEN_UNITS = integer_levels(1, 10, 5)
WEIGHT_DECAYS = log_levels(1e-10, 1, 5)


class CountModel(NamedTuple):
    """A regressor paired with a function that converts its predictions to rental counts."""

    regressor: Regressor
    rentals: Callable[[Column], Column] = F.exp


def main_model() -> LeastSquares:
    """Build the main OLS model of the log count, using hour, weekday, weather and a time trend."""
    return LeastSquares(HOURLY_TREND, label_col=LOG_COUNT)


def main_forest() -> RandomForest:
    """Build the default random forest, used when tuning would take too long."""
    return RandomForest(TREES_YEAR, label_col=LOG_COUNT, trees=500, mtry=5, min_n=11)


def linear_models() -> dict[str, CountModel]:
    """Return the linear models that need no tuning. The first three are baselines without the hour feature."""
    return {
        "ols_raw": CountModel(
            LeastSquares(DAILY, label_col="count"), clamp_nonnegative
        ),
        "poisson": CountModel(Poisson(DAILY, label_col="count"), lambda mean: mean),
        "ols_log": CountModel(LeastSquares(DAILY, label_col=LOG_COUNT)),
        "ols_hourly": CountModel(main_model()),
        "ridge": CountModel(ElasticNet(HOURLY, label_col=LOG_COUNT, **RIDGE)),
        "lasso": CountModel(ElasticNet(HOURLY, label_col=LOG_COUNT, **LASSO)),
    }


def least_squares_family() -> ModelFamily:
    return ModelFamily("ols", main_model())


def elastic_net_family() -> ModelFamily:
    grid = regular_grid(penalty=PENALTIES, mixture=MIXTURES)
    return ModelFamily("elastic_net", ElasticNet(TWO_WAY, label_col=LOG_COUNT), grid)


def trees(recipe: Recipe) -> ModelFamily:
    grid = regular_grid(
        tree_depth=TREE_DEPTHS, cost_complexity=COST_COMPLEXITIES, min_n=NODE_SIZES
    )
    return ModelFamily("tree", RegressionTree(recipe, label_col=LOG_COUNT), grid)


def random_forest_family(recipe: Recipe, num_trees: int) -> ModelFamily:
    forest = RandomForest(recipe, label_col=LOG_COUNT, trees=num_trees)
    return ModelFamily(
        "forest", forest, regular_grid(mtry=MTRY_VALUES, min_n=NODE_SIZES)
    )


def boosted_trees_family() -> ModelFamily:
    grid = regular_grid(mtry=MTRY_VALUES, min_n=NODE_SIZES, learn_rate=LEARNING_RATES)
    return ModelFamily(
        "boosting",
        BoostedTrees(TWO_WAY, label_col=LOG_COUNT, trees=500, tree_depth=6),
        grid,
    )


def neural_network_family(iterations: int) -> ModelFamily:
    grid = regular_grid(hidden_units=HIDDEN_UNITS, penalty=WEIGHT_DECAYS)
    return ModelFamily(
        "network",
        NeuralNetwork(TWO_WAY, label_col=LOG_COUNT, iterations=iterations),
        grid,
    )


def bayesian_trees_family() -> ModelFamily:
    return ModelFamily(
        "bart", BayesianTrees(TREES_YEAR, label_col=LOG_COUNT, trees=1000)
    )


def grid_searches() -> dict[str, tuple[ModelFamily, Folds]]:
    """Return the model family and folds for each tuned forecast, keyed by family name."""
    searches = [
        (elastic_net_family(), TEN_FOLDS),
        (trees(TREES), FIVE_FOLDS),
        (random_forest_family(TREES, 1000), FIVE_FOLDS),
        (boosted_trees_family(), TEN_FOLDS),
        (neural_network_family(100), TEN_FOLDS),
    ]
    return {family.name: (family, folds) for family, folds in searches}


def stack_families() -> list[ModelFamily]:
    """Return the model families in the stacking ensemble (52 candidates in total)."""
    return [
        least_squares_family(),
        random_forest_family(TREES_YEAR, 500),
        bayesian_trees_family(),
        neural_network_family(500),
    ]


def all_families() -> list[ModelFamily]:
    """Return all seven model families (402 hyperparameter combinations in total)."""
    return [
        *stack_families(),
        elastic_net_family(),
        trees(TREES_YEAR),
        boosted_trees_family(),
    ]
