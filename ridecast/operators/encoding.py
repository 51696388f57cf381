"""Feature encoding stages, for inspecting features and for use with external estimators.

The regressors in :mod:`ridecast.models` take a recipe directly and do not need these stages.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from ridecast.functions import sql
from ridecast.operators.folds import Folds, with_fold
from ridecast.operators.moments import Moments, fold_moments, merge_other_folds
from ridecast.operators.recipe import Recipe, Term
from ridecast.operators.stage import Setting, Stage
from ridecast.sources.tables import create_local_dataframe


class DesignMatrix(Stage, Estimator):
    """Dummy-encodes categorical predictors, dropping the first level, and standardises all columns, including dummies.

    Levels, means and sample standard deviations are learned from the rows whose predictors are all valid.
    """

    def _fit(self, dataset: DataFrame) -> DesignMatrixModel:
        recipe, (moments,) = _predictor_moments(dataset, self.settings.recipe, None)
        scales = [sd or 1.0 for sd in moments.sd(ddof=1)[:-1].tolist()]
        return DesignMatrixModel(
            recipe, centres=moments.mean[:-1].tolist(), scales=scales
        )


class DesignMatrixModel(Stage, Model):
    """Adds or replaces one column per term. A column is null where any of its inputs is invalid."""

    centres = Setting((), "training mean of each output column")
    scales = Setting(
        (), "training standard deviation of each output column, or 1 if it was constant"
    )

    @property
    def output_cols(self) -> list[str]:
        return self.settings.recipe.contrast_names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        code_cols = dict(zip(settings.recipe, settings.recipe.code_cols))

        def standardise_term(term: Term, centre: float, scale: float) -> str:
            if term.place is None:
                return f"({code_cols[term.predictor]} - {sql.literal(centre)}) * {sql.literal(1 / scale)}"
            # An array lookup generates half as much code as the arithmetic, keeping 40 terms within the JIT size limit.
            level_values = [
                ((index == term.place) - centre) / scale
                for index in range(len(term.predictor.levels))
            ]
            return f"get({sql.literal(level_values)}, {code_cols[term.predictor]})"

        scaled_exprs = map(
            standardise_term,
            settings.recipe.contrast_terms,
            settings.centres,
            settings.scales,
        )
        encoded_df = settings.recipe.with_codes(dataset)
        return _with_expressions(
            encoded_df, dict(zip(self.output_cols, scaled_exprs))
        ).drop(*settings.recipe.code_cols)


class LevelIndexer(Stage, Estimator):
    """Assigns zero-based indices, in level order, to the categorical levels that occur in the valid rows."""

    def _fit(self, dataset: DataFrame) -> LevelIndexerModel:
        recipe = self.settings.recipe
        return LevelIndexerModel(
            recipe.learn_levels(dataset.where(recipe.is_valid()), keep_declared=False)
        )


class LevelIndexerModel(Stage, Model):
    """Adds the numeric predictors and a ``<name>_no`` index per categorical predictor; null if invalid or unseen."""

    @property
    def output_cols(self) -> list[str]:
        return [f"{p.name}_no" if p.nominal else p.name for p in self.settings.recipe]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _with_expressions(
            dataset, dict(zip(self.output_cols, self.settings.recipe.checked_codes))
        )


def scaling_by_fold(df: DataFrame, recipe: Recipe, folds: Folds) -> DataFrame:
    """Return ``n``, ``mean`` and sample ``sd`` per encoded ``predictor`` over the valid rows outside each ``fold``.

    Fold -1 holds out no rows, so its statistics cover the whole table.
    """
    recipe, moments_by_fold = _predictor_moments(df, recipe, folds)
    records = []
    for fold in range(-1, folds.count):
        moments = merge_other_folds(moments_by_fold, fold)
        for name, mean, sd in zip(
            recipe.contrast_names, moments.mean, moments.sd(ddof=1)
        ):
            records.append(
                (
                    fold,
                    name,
                    int(moments.n),
                    mean if moments.n else None,
                    sd if moments.n > 1 else None,
                )
            )
    return create_local_dataframe(
        df.sparkSession,
        records,
        "fold int, predictor string, n bigint, mean double, sd double",
    )


def _predictor_moments(
    df: DataFrame, recipe: Recipe, folds: Folds | None
) -> tuple[Recipe, list[Moments]]:
    valid_df = with_fold(df.where(recipe.is_valid()), folds).selectExpr(
        "*", "0D AS _no_label"
    )
    recipe = recipe.learn_levels(valid_df)
    moments_by_fold = fold_moments(
        valid_df, recipe, "_no_label", folds.count if folds else 1
    )
    return recipe, [moments.select(recipe.contrasts) for moments in moments_by_fold]


def _with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    passthrough_cols = (
        sql.quote(name) for name in df.columns if name not in expressions
    )
    return df.selectExpr(
        *passthrough_cols,
        *(f"{expr} AS {sql.quote(name)}" for name, expr in expressions.items()),
    )
