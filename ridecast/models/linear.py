"""OLS, ridge, lasso and elastic net regression, fitted with one aggregation and scored with one SQL expression."""

from __future__ import annotations

import itertools
import json
from abc import abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.models import solvers
from ridecast.models.base import PREDICTIONS, RegressionModel, Regressor, ParamSets
from ridecast.models.training import TrainingSet
from ridecast.operators.evaluation import metrics_table
from ridecast.operators.folds import FOLD
from ridecast.operators.matrices import nan_to_null, to_matrix
from ridecast.operators.moments import Moments, encode_rows, total, training_moments
from ridecast.operators.recipe import Recipe
from ridecast.operators.reduction import reduce_batches
from ridecast.operators.stage import Setting

EFFECTS = "_effects"

# Maximum number of param sets inlined as separate expressions. More would make the generated method too large to compile.
_MAX_INLINE_PARAM_SETS = 3


class DesignSpec(NamedTuple):
    """The recipe terms in the design matrix: those seen in training, minus each category's reference (lowest) level."""

    trained: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, recipe: Recipe, moments: Moments) -> DesignSpec:
        terms = recipe.terms
        trained = np.array(
            [
                term.place is None or frequency > 0
                for term, frequency in zip(terms, moments.mean)
            ],
            bool,
        )
        columns = []
        for predictor, indices in itertools.groupby(
            np.flatnonzero(trained), lambda index: terms[index].predictor
        ):
            columns += list(indices)[1 if predictor.nominal else 0 :]
        return cls(trained & (moments.n > 0), np.array(columns, int))

    def effects(self, coefficients: np.ndarray) -> np.ndarray:
        """Expand coefficients to the intercept and all terms, with 0 for reference levels and NaN for unseen terms."""
        effects = np.zeros((*coefficients.shape[:-1], 1 + len(self.trained)))
        effects[..., [0, *(self.columns + 1)]] = coefficients
        effects[..., 1 + np.flatnonzero(~self.trained)] = np.nan
        return effects

    def restrict(self, recipe: Recipe) -> Recipe:
        """Return the recipe without levels unseen in training, so that its contrasts match this design's columns."""
        seen = {
            (term.predictor.name, term.place)
            for term, trained in zip(recipe.terms, self.trained)
            if trained
        }
        return Recipe(
            (
                p._replace(
                    levels=[
                        level for i, level in enumerate(p.levels) if (p.name, i) in seen
                    ]
                )
                if p.nominal
                else p
            )
            for p in recipe
        )


def design_moments(
    recipe: Recipe, moments_by_fold: Sequence[Moments]
) -> tuple[DesignSpec, list[Moments]]:
    """Return the design derived from all folds combined, and each fold's moments for the design columns."""
    design = DesignSpec.of(recipe, total(moments_by_fold))
    return design, [moments.select(design.columns) for moments in moments_by_fold]


def linear_predictor(recipe: Recipe, codes: Sequence[str], effects: str) -> str:
    """Build the SQL expression for the linear predictor from encoded predictors and an array of effects.

    Each categorical predictor uses a single array lookup instead of one multiplication per level.
    """
    summands, offset = [f"get({effects}, 0)"], 1
    for predictor, code in zip(recipe, codes):
        if predictor.nominal:
            summands.append(f"get({effects}, {offset} + {code})")
            offset += len(predictor.levels)
        else:
            summands.append(f"get({effects}, {offset}) * {code}")
            offset += 1
    return " + ".join(summands)


class LinearModel(RegressionModel):
    """A fitted linear model. Scoring is a projection, so it also supports streaming DataFrames."""

    effects = Setting(
        (),
        "for each setting, the intercept and the effect of every term; null if untrained",
    )
    inverse_link = Setting(
        "double", "the SQL function that turns the linear predictor into the prediction"
    )

    def predict_all(self, df: DataFrame) -> DataFrame:
        params = self.settings
        return _predict(
            df,
            params.recipe,
            _array_literal(params.effects, 2),
            len(params.effects),
            params.inverse_link,
        )


class LinearRegressor(Regressor):
    """Base class for linear models, whose observed levels, scaling and aliased terms are derived from the moments."""

    inverse_link = "double"

    @abstractmethod
    def _coefficients(
        self, data: TrainingSet, param_sets: ParamSets, by_fold: bool
    ) -> tuple[DesignSpec, np.ndarray]:
        """Return the design and the coefficients for each param set, fitted per held-out fold or once on all rows."""

    def fit_settings(self, data: TrainingSet, param_sets: ParamSets) -> LinearModel:
        design, (coefficients,) = self._coefficients(data, param_sets, by_fold=False)
        effects = nan_to_null(design.effects(coefficients))
        return LinearModel(data.recipe, effects=effects, inverse_link=self.inverse_link)

    def predict_held_out(
        self, data: TrainingSet, param_sets: ParamSets, df: DataFrame
    ) -> DataFrame:
        design, coefficients = self._coefficients(data, param_sets, by_fold=True)
        fold_effects = _array_literal(nan_to_null(design.effects(coefficients)), 3)[
            F.col(FOLD)
        ]
        return _predict(
            df, data.recipe, fold_effects, len(param_sets), self.inverse_link
        )


class SquaredErrorRegressor(LinearRegressor):
    """Base class for identity-link models, evaluated without materialising a prediction per row and param set."""

    def score_held_out(
        self, data: TrainingSet, param_sets: ParamSets, metrics: Sequence[str]
    ) -> DataFrame:
        """Compute held-out metrics. RMSE and squared correlation use the moments; only MAE needs another data pass."""
        design, coefficients = self._coefficients(data, param_sets, by_fold=True)
        nan_errors = np.full(coefficients.shape[:2], np.nan)
        abs_errors = (
            _absolute_errors(data, design.columns, coefficients)
            if "mae" in metrics
            else nan_errors
        )
        scores = {}
        for fold, (fold_coefs, moments) in enumerate(zip(coefficients, data.moments)):
            if moments.n:
                held_out = moments.select(design.columns)
                rmse = np.sqrt(held_out.mean_squared_error(fold_coefs))
                scores[fold] = (
                    held_out.n,
                    rmse,
                    abs_errors[fold] / held_out.n,
                    held_out.squared_correlation(fold_coefs),
                )
        return metrics_table(data.rows.sparkSession, scores)


class LeastSquares(SquaredErrorRegressor):
    """Ordinary least squares with an intercept. Terms that depend linearly on earlier ones are dropped."""

    exclude = Setting(
        (),
        "predictors to leave out; tuning this compares feature sets on the same rows",
    )

    tunable = ("exclude",)

    def _coefficients(
        self, data: TrainingSet, param_sets: ParamSets, by_fold: bool
    ) -> tuple[DesignSpec, np.ndarray]:
        design, moments_by_fold = design_moments(data.recipe, data.moments)
        terms = data.recipe.terms
        train_moments = training_moments(moments_by_fold, by_fold)
        predictor_names = [terms[i].predictor.name for i in design.columns]
        coefficients = np.zeros(
            (len(train_moments), len(param_sets), 1 + len(predictor_names))
        )
        for fold_coefs, moments in zip(coefficients, train_moments):
            for coefs, params in zip(fold_coefs, param_sets):
                included = np.flatnonzero(
                    [name not in params.exclude for name in predictor_names]
                )
                coefs[[0, *(included + 1)]] = solvers.least_squares(
                    moments.select(included)
                )
        return design, coefficients


class ElasticNet(SquaredErrorRegressor):
    """Penalised least squares on standardised terms; see :func:`ridecast.models.solvers.elastic_net`."""

    penalty = Setting(0.01, "strength of the penalty")
    mixture = Setting(
        0.5, "share of the L1 penalty: 0 is ridge regression, 1 the lasso"
    )

    tunable = ("penalty", "mixture")

    def _coefficients(
        self, data: TrainingSet, param_sets: ParamSets, by_fold: bool
    ) -> tuple[DesignSpec, np.ndarray]:
        design, moments_by_fold = design_moments(data.recipe, data.moments)
        penalties = [(params.penalty, params.mixture) for params in param_sets]
        return design, np.array(
            [
                solvers.elastic_net(m, penalties)
                for m in training_moments(moments_by_fold, by_fold)
            ]
        )


def _absolute_errors(
    data: TrainingSet, columns: np.ndarray, coefficients: np.ndarray
) -> np.ndarray | None:
    """Return the sum of absolute errors for each held-out fold and param set."""
    recipe = data.recipe

    def sum_batch_errors(batch: pa.RecordBatch) -> np.ndarray:
        encoded, sums = to_matrix(batch), []
        for fold, fold_coefs in enumerate(coefficients):
            rows = recipe.expand(encoded[encoded[:, -1] == fold, :-1])
            errors = rows[:, columns] @ fold_coefs[:, 1:].T
            errors += fold_coefs[:, 0]
            errors -= rows[:, -1:]
            sums.append(np.abs(errors, out=errors).sum(axis=0))
        return np.array(sums)

    return reduce_batches(encode_rows(data.rows, recipe, data.label), sum_batch_errors)


def _array_literal(values: list, dimensions: int) -> Column:
    # The JSON is parsed once, during query optimisation. Thousands of separate literals would take seconds to plan.
    return F.from_json(
        F.lit(json.dumps(values)), "array<" * dimensions + "double" + ">" * dimensions
    )


def _predict(
    df: DataFrame,
    recipe: Recipe,
    effects: Column,
    num_param_sets: int,
    inverse_link: str,
) -> DataFrame:
    def build_prediction_expr(effects_col: str) -> str:
        return (
            f"{inverse_link}({linear_predictor(recipe, recipe.code_cols, effects_col)})"
        )

    encoded_df = recipe.with_codes(df).withColumn(EFFECTS, effects)
    if num_param_sets <= _MAX_INLINE_PARAM_SETS:
        names = [f"{EFFECTS}_{i}" for i in range(num_param_sets)]
        encoded_df = encoded_df.selectExpr(
            "*", *(f"get({EFFECTS}, {i}) AS {name}" for i, name in enumerate(names))
        )
        predictions = sql.array(map(build_prediction_expr, names))
    else:
        predictions = f"transform({EFFECTS}, _own -> {build_prediction_expr('_own')})"
    return encoded_df.selectExpr(
        *map(sql.quote, df.columns), f"{predictions} AS {PREDICTIONS}"
    )
