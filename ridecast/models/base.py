"""Base classes shared by all regressors."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from types import SimpleNamespace
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.functions.metrics import METRICS
from ridecast.functions.targets import is_finite
from ridecast.models.training import TrainingSet
from ridecast.operators.evaluation import metrics_by_param_set
from ridecast.operators.folds import FOLD, Folds
from ridecast.operators.stage import Setting, Stage

PREDICTIONS = "predictions"

ParamGrid = Sequence[Mapping[str, Any]]
ParamSets = Sequence[SimpleNamespace]

# A single parameter set with no overrides, so the regressor is used as configured.
DEFAULT_PARAM_GRID: ParamGrid = ({},)


class ParamGroup(NamedTuple):
    """Grid indices (``places``) of parameter sets that share work, and the estimated ``cost`` in ns per row and fold."""

    places: Sequence[int]
    cost: float


class RegressionModel(Stage, Model):
    """A fitted recipe and model, for one or more parameter sets.

    Every input row gets a prediction, which is null if a predictor is invalid or a level was not seen in training.
    """

    prediction_col = Setting("prediction", "the column that transform adds")
    mix = Setting(
        (1.0,),
        "the weight of each setting in that column; by default it is the first setting alone",
    )

    @abstractmethod
    def predict_all(self, df: DataFrame) -> DataFrame:
        """Add the ``predictions`` array column, with one element per fitted parameter set."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = weighted_predictions(self.settings.mix)
        return (
            self.predict_all(dataset)
            .withColumn(self.settings.prediction_col, prediction)
            .drop(PREDICTIONS)
        )


class Regressor(Stage, Estimator):
    """A recipe and a model family, fitted together on the rows with valid predictors and a finite label."""

    label_col = Setting("label", "the column to predict")
    prediction_col = Setting("prediction", "the column that the fitted model adds")

    # Names of the hyperparameters that a grid may override.
    tunable: tuple[str, ...] = ()

    def study(self, df: DataFrame, folds: Folds | None = None) -> GridEvaluator:
        """Bind the regressor to a DataFrame, to fit or cross-validate any number of parameter sets on it."""
        return GridEvaluator(
            self,
            TrainingSet(
                self.training_rows(df),
                self.settings.recipe,
                self.settings.label_col,
                folds,
            ),
        )

    def identity(self) -> tuple:
        """Return a plain-data key that differs between any two regressors that could fit different models."""
        return type(self).__name__, sorted(vars(self.settings).items())

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that are valid for training this regressor."""
        return df.where(
            self.settings.recipe.is_valid() & is_finite(self.settings.label_col)
        )

    @abstractmethod
    def fit_settings(self, data: TrainingSet, param_sets: ParamSets) -> RegressionModel:
        """Implement :meth:`GridEvaluator.fit` for this model family."""

    @abstractmethod
    def predict_held_out(
        self, data: TrainingSet, param_sets: ParamSets, df: DataFrame
    ) -> DataFrame:
        """Implement :meth:`GridEvaluator.held_out` for this model family."""

    def score_held_out(
        self, data: TrainingSet, param_sets: ParamSets, metrics: Sequence[str]
    ) -> DataFrame:
        """Implement :meth:`GridEvaluator.fold_metrics` for this model family."""
        predictions_df = self.predict_held_out(data, param_sets, data.rows)
        return metrics_by_param_set(
            predictions_df, data.label, PREDICTIONS, len(param_sets), data.fold_count
        )

    def divide(self, param_sets: ParamSets, num_folds: int) -> list[ParamGroup]:
        """Implement :meth:`GridEvaluator.parts`. By default, all parameter sets share a few cheap passes."""
        return [ParamGroup(range(len(param_sets)), 10.0 * len(param_sets))]

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        return self.study(dataset).fit()


class GridEvaluator(NamedTuple):
    """Fits and cross-validates parameter grids for one regressor on one training set.

    Fitting each parameter set and fold separately would scan the table thousands of times per search, so the whole
    grid and all folds share the same passes. Levels and bins are computed from all training rows; scaling and
    anything that depends on labels are fitted within each fold.
    """

    regressor: Regressor
    data: TrainingSet

    def fit(self, grid: ParamGrid = DEFAULT_PARAM_GRID) -> RegressionModel:
        """Fit every parameter set in the grid on all training rows."""
        model = self.regressor.fit_settings(self.data, self._resolve(grid))
        return model.configure(prediction_col=self.regressor.settings.prediction_col)

    def held_out(
        self, grid: ParamGrid = DEFAULT_PARAM_GRID, df: DataFrame | None = None
    ) -> DataFrame:
        """Return the training rows with their ``fold`` and out-of-fold ``predictions``.

        Pass ``df`` to score other rows with the same models; it must have a ``fold`` column.
        """
        data = self._folded()
        return self.regressor.predict_held_out(
            data, self._resolve(grid), data.rows if df is None else df
        )

    def fold_metrics(
        self,
        grid: ParamGrid = DEFAULT_PARAM_GRID,
        metrics: Sequence[str] = METRICS,
        scale: str | None = None,
    ) -> DataFrame:
        """Return the held-out row count ``n`` and metrics for each ``setting`` (grid index) and ``fold``.

        ``scale`` names a SQL function, such as ``ln``, that is applied to labels and predictions before they are
        compared. A prediction outside its domain has an infinite error.
        """
        if scale is None:
            scores = self.regressor.score_held_out(
                self._folded(), self._resolve(grid), metrics
            )
        else:
            predictions = f"transform({PREDICTIONS}, p -> nvl({scale}(p), double('inf'))) AS {PREDICTIONS}"
            rescaled = self.held_out(grid).selectExpr(
                FOLD, f"{scale}({sql.quote(self.data.label)}) AS y", predictions
            )
            scores = metrics_by_param_set(
                rescaled, "y", PREDICTIONS, len(grid), self.data.fold_count
            )
        return scores.select("setting", FOLD, "n", *metrics)

    def identity(self, grid: ParamGrid) -> tuple:
        """Return a plain-data key covering every input that affects the grid's results."""
        grid_items = [sorted(params.items()) for params in grid]
        return (
            self.data.fingerprint,
            self.data.folds,
            self.regressor.identity(),
            grid_items,
        )

    def parts(self, grid: ParamGrid) -> list[ParamGroup]:
        """Split a grid into groups that can be cross-validated separately at no extra cost."""
        return self.regressor.divide(self._resolve(grid), self._folded().fold_count)

    def _folded(self) -> TrainingSet:
        if self.data.folds is None:
            raise ValueError("cross-validation needs a study with folds")
        return self.data

    def _resolve(self, grid: ParamGrid) -> list[SimpleNamespace]:
        tunable = self.regressor.tunable
        if not grid or any(name not in tunable for params in grid for name in params):
            raise ValueError(
                f"a grid for {type(self.regressor).__name__} needs one or more points over {tunable}"
            )
        base_params = vars(self.regressor.settings)
        return [SimpleNamespace(**{**base_params, **params}) for params in grid]


def weighted_predictions(weights: Sequence[float]) -> Column:
    """Return a weighted sum of the elements of the ``predictions`` column."""
    terms = (
        f"{sql.literal(weight)} * {PREDICTIONS}[{i}]"
        for i, weight in enumerate(weights)
        if weight
    )
    return F.expr(" + ".join(terms) or "0D")
