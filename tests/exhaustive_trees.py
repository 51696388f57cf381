"""Single-node reference tree models built by exhaustive split search, independent of the library code."""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd


def error(y) -> float:
    return float(np.var(y) * len(y))


def candidate_splits(
    values: np.ndarray, y: np.ndarray, is_categorical: bool
) -> Iterator[np.ndarray]:
    """Yield a mask per threshold or category subset. High-cardinality categoricals only split in target mean order."""
    levels = np.unique(values)
    if not is_categorical:
        yield from (values <= level for level in levels[:-1])
    elif len(levels) <= 7:
        subsets = (
            subset
            for size in range(1, len(levels))
            for subset in itertools.combinations(levels[1:], size)
        )
        yield from (np.isin(values, subset) for subset in subsets)
    else:
        sorted_levels = sorted(levels, key=lambda level: y[values == level].mean())
        yield from (
            np.isin(values, sorted_levels[:size]) for size in range(1, len(levels))
        )


def find_best_split(
    x: pd.DataFrame, y: np.ndarray, categorical_cols, min_leaf: int, loss=error
):
    """Return the lowest total child loss and one child's row mask, or ``None`` if there is no valid split."""
    splits = (
        mask
        for name in x
        for mask in candidate_splits(x[name].to_numpy(), y, name in categorical_cols)
    )
    valid = (
        (loss(y[mask]) + loss(y[~mask]), mask)
        for mask in splits
        if min_leaf <= mask.sum() <= len(y) - min_leaf
    )
    return min(valid, key=lambda split: split[0], default=None)


def fit_pruned_tree(
    x: pd.DataFrame,
    y: np.ndarray,
    categorical_cols,
    depth: int,
    min_n: int,
    penalty: float,
):
    """Return the fitted values and penalized error of the optimal subtree, adding ``penalty`` per split."""
    leaf = np.full(len(y), y.mean()), error(y)
    split = (
        find_best_split(x, y, categorical_cols, max(round(min_n / 3), 1))
        if depth and len(y) >= min_n
        else None
    )
    if split is None:
        return leaf
    fitted, cost = np.empty(len(y)), penalty
    for mask in (split[1], ~split[1]):
        fitted[mask], child_cost = fit_pruned_tree(
            x[mask], y[mask], categorical_cols, depth - 1, min_n, penalty
        )
        cost += child_cost
    return (fitted, cost) if cost < leaf[1] else leaf


def fit_boosted_trees(
    x: pd.DataFrame,
    y: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
    min_leaf: int,
) -> np.ndarray:
    """Return the fitted values of gradient boosting with an L2 penalty of 1 on the leaf weights."""

    def loss(residuals: np.ndarray) -> float:
        return -(residuals.sum() ** 2) / (len(residuals) + 1)

    def fit_tree(
        rows: pd.DataFrame, residuals: np.ndarray, remaining_depth: int
    ) -> np.ndarray:
        fitted = np.full(len(rows), residuals.sum() / (len(rows) + 1))
        split = (
            find_best_split(rows, residuals, (), min_leaf, loss)
            if remaining_depth
            else None
        )
        if split is not None and split[0] < loss(residuals):
            for mask in (split[1], ~split[1]):
                fitted[mask] = fit_tree(
                    rows[mask], residuals[mask], remaining_depth - 1
                )
        return fitted

    predictions = np.full(len(y), y.mean())
    for _ in range(num_trees):
        predictions += learning_rate * fit_tree(x, y - predictions, depth)
    return predictions
