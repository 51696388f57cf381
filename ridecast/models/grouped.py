"""Fit and apply one elastic net per group without collecting any model to the driver."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.targets import is_finite
from ridecast.models import solvers
from ridecast.models.linear import EFFECTS, design_moments, linear_predictor
from ridecast.operators.folds import Folds, with_fold
from ridecast.operators.joins import join_lookup
from ridecast.operators.matrices import nan_to_null
from ridecast.operators.moments import Moments, apply_to_groups, merge_other_folds
from ridecast.operators.recipe import Recipe


@dataclass(frozen=True)
class GroupedElasticNet:
    """An elastic net with separate levels, scaling and coefficients per group. The recipe must list all possible levels."""

    recipe: Recipe
    label_col: str
    group_col: str
    id_col: str = "row_id"
    mixture: float = 0.0

    def fit(self, df: DataFrame, penalty: float) -> DataFrame:
        """Return a table of fitted models, with one row for each group that has training rows."""
        recipe = self.recipe
        param_sets = [(penalty, self.mixture)]

        def fit_group(fold_moments: list[Moments]) -> list[tuple]:
            design, (moments,) = design_moments(recipe, fold_moments)
            (coefficients,) = solvers.elastic_net(moments, param_sets)
            return [(nan_to_null(design.effects(coefficients)),)]

        return self._apply(df, fit_group, f"{EFFECTS} array<double>")

    def predict(self, models: DataFrame, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column, which is also null for rows whose group has no model."""
        joined_df = join_lookup(
            df, models, [self.group_col], "left", array_length=len(self.recipe.terms)
        )
        prediction = linear_predictor(self.recipe, self.recipe.checked_codes, EFFECTS)
        return joined_df.withColumn("prediction", F.expr(prediction)).drop(EFFECTS)

    def cross_validate(
        self, df: DataFrame, folds: Folds, penalties: Sequence[float]
    ) -> DataFrame:
        """Return the pooled held-out ``rmse`` per group and ``penalty``; ``is_best`` prefers the larger penalty on ties.

        Groups whose rows all fall in one fold cannot be cross-validated and are skipped.
        """
        recipe = self.recipe
        param_sets = [
            (penalty, self.mixture) for penalty in sorted(penalties, reverse=True)
        ]

        def cross_validate_group(fold_moments: list[Moments]) -> list[tuple]:
            _, non_empty_folds = design_moments(
                recipe, [moments for moments in fold_moments if moments.n]
            )
            if len(non_empty_folds) < 2:
                return []
            fold_sizes = [moments.n for moments in non_empty_folds]
            fold_mse = [
                moments.mean_squared_error(
                    solvers.elastic_net(
                        merge_other_folds(non_empty_folds, fold), param_sets
                    )
                )
                for fold, moments in enumerate(non_empty_folds)
            ]
            rmse = np.sqrt(np.average(fold_mse, axis=0, weights=fold_sizes)).tolist()
            best_idx = rmse.index(min(rmse))
            return [
                (penalty, int(sum(fold_sizes)), rmse[i], i == best_idx)
                for i, (penalty, _) in enumerate(param_sets)
            ]

        return self._apply(
            df,
            cross_validate_group,
            "penalty double, n bigint, rmse double, is_best boolean",
            folds,
        )

    def _apply(
        self, df: DataFrame, group_fn: Callable, schema: str, folds: Folds | None = None
    ) -> DataFrame:
        train_df = with_fold(
            df.where(self.recipe.is_valid() & is_finite(self.label_col)), folds
        )
        num_folds = folds.count if folds else 1
        return apply_to_groups(
            train_df,
            self.recipe,
            self.label_col,
            num_folds,
            self.group_col,
            self.id_col,
            group_fn,
            schema,
        )
