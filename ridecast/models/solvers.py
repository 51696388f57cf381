"""Linear solvers that work on moments. Problem size depends on the number of predictors, not the row count.

Every solver returns the intercept followed by the slopes, on the original scale of the predictors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ridecast.operators.moments import Moments

# A standardised column is aliased if earlier columns leave less than this fraction of its variance unexplained.
ALIAS_TOLERANCE = 1e-10

# Tolerance for the lasso optimality (KKT) conditions, relative to the label's standard deviation. The much
# smaller ridge term keeps the linear systems non-singular when the active columns are collinear.
_OPTIMALITY_TOLERANCE = 1e-12
_STABILISING_RIDGE = 1e-13


class StandardisedProblem:
    """A least-squares problem on the non-constant predictors, scaled by their population standard deviations."""

    def __init__(self, moments: Moments):
        sd = moments.sd()
        self.moments = moments
        self.columns = np.flatnonzero(sd[:-1] > 0)
        self.scale = sd[self.columns]
        self.label_sd = sd[-1]
        covariance = moments.scatter / max(moments.n, 1.0)
        self.gram = covariance[np.ix_(self.columns, self.columns)] / np.outer(
            self.scale, self.scale
        )
        self.target = covariance[self.columns, -1] / self.scale

    def in_own_units(self, standardised_slopes: np.ndarray) -> np.ndarray:
        slopes = np.zeros(len(self.moments.mean) - 1)
        slopes[self.columns] = standardised_slopes / self.scale
        return np.append(
            self.moments.mean[-1] - slopes @ self.moments.mean[:-1], slopes
        )


def independent_columns(moments: Moments) -> np.ndarray:
    """Return the indices of predictors that are linearly independent of the intercept and earlier predictors."""
    problem = StandardisedProblem(moments)
    residual_gram, independent = problem.gram, []
    for index in range(len(residual_gram)):
        pivot = residual_gram[index, index]
        if pivot > ALIAS_TOLERANCE and len(independent) + 1 < moments.n:
            independent.append(index)
            residual_gram = (
                residual_gram
                - np.outer(residual_gram[index], residual_gram[index]) / pivot
            )
    return problem.columns[independent]


def least_squares(moments: Moments) -> np.ndarray:
    """Solve ordinary least squares. Aliased predictors get a slope of zero."""
    independent = independent_columns(moments)
    problem = StandardisedProblem(moments.select(independent))
    coefficients = np.zeros(len(moments.mean))
    coefficients[[0, *(independent + 1)]] = problem.in_own_units(
        np.linalg.solve(problem.gram, problem.target)
    )
    return coefficients


def standard_errors(moments: Moments) -> np.ndarray:
    """Return classical standard errors for :func:`least_squares`; NaN if aliased or no degrees of freedom remain."""
    independent = independent_columns(moments)
    errors = np.full(len(moments.mean), np.nan)
    dof = moments.n - len(independent) - 1
    if dof > 0:
        problem = StandardisedProblem(moments.select(independent))
        inverse_gram = np.linalg.inv(problem.gram)
        scaled_mean = moments.mean[independent] / problem.scale
        leverage = np.append(
            1 + scaled_mean @ inverse_gram @ scaled_mean,
            inverse_gram.diagonal() / problem.scale**2,
        )
        errors[[0, *(independent + 1)]] = np.sqrt(
            leverage * moments.mean_squared_error(least_squares(moments)) / dof
        )
    return errors


def elastic_net(
    moments: Moments,
    penalties: Sequence[tuple[float, float]],
    nonnegative: bool = False,
) -> np.ndarray:
    """Fit one model per ``(penalty, mixture)``, with slopes ``b`` on standardised predictors minimising

        MSE / 2 + penalty * (mixture * sum|b| + (1 - mixture) * sum(b^2) / (2 * sd(y)))

    Each mixture is solved in order of decreasing penalty, warm-starting from the previous solution.
    """
    problem = StandardisedProblem(moments)
    identity = np.eye(len(problem.columns))
    slopes = np.zeros(len(problem.columns))
    coefficients = np.empty((len(penalties), len(moments.mean)))
    for index in sorted(
        range(len(penalties)), key=lambda i: (penalties[i][1], -penalties[i][0])
    ):
        penalty, mixture = penalties[index]
        if penalty < 0 or not 0 <= mixture <= 1:
            raise ValueError(
                "penalty must not be negative, and mixture must lie between 0 and 1"
            )
        if problem.label_sd > 0 and len(slopes):
            rel_penalty = penalty / problem.label_sd
            gram = (
                problem.gram
                + (rel_penalty * (1 - mixture) + _STABILISING_RIDGE) * identity
            )
            slopes = _solve_active_set(
                gram,
                problem.target / problem.label_sd,
                rel_penalty * mixture,
                slopes,
                nonnegative,
            )
        coefficients[index] = problem.in_own_units(slopes * problem.label_sd)
    return coefficients


def penalty_path(
    moments: Moments, mixture: float, steps: int = 100, min_ratio: float = 1e-4
) -> np.ndarray:
    """Return a decreasing, log-spaced regularisation path, starting at the smallest penalty that zeroes all slopes.

    Ridge has no such penalty, and is treated as a mixture of 0.001 (Friedman, Hastie and Tibshirani, 2010).
    """
    max_penalty = np.abs(StandardisedProblem(moments).target).max(initial=0.0) / max(
        mixture, 0.001
    )
    return max_penalty * min_ratio ** (np.arange(steps) / (steps - 1))


def _solve_active_set(
    gram: np.ndarray,
    target: np.ndarray,
    l1: float,
    warm_start: np.ndarray,
    nonnegative: bool,
) -> np.ndarray:
    """Minimise ``b'Gb / 2 - target'b + l1 * sum|b|`` exactly, using an active-set search over the signs of ``b``.

    Coordinate descent would converge too slowly: calendar indicators are collinear and penalties go down to 1e-10.
    """
    if l1 == 0 and not nonnegative:
        return np.linalg.solve(gram, target)
    slopes = warm_start.copy()
    signs = np.sign(warm_start)
    visited = set()
    while True:
        active = np.flatnonzero(signs)
        candidate = np.linalg.solve(
            gram[active][:, active], target[active] - l1 * signs[active]
        )
        sign_flips = np.flatnonzero(candidate * signs[active] < 0)
        if len(sign_flips):
            current = slopes[active]
            step_sizes = current[sign_flips] / (
                current[sign_flips] - candidate[sign_flips]
            )
            slopes[active] += step_sizes.min() * (candidate - current)
            leaving = active[sign_flips[step_sizes.argmin()]]
            slopes[leaving] = signs[leaving] = 0.0
            continue
        slopes[active] = candidate
        neg_gradient = target - gram @ slopes
        violations = np.where(
            signs == 0,
            (neg_gradient if nonnegative else np.abs(neg_gradient)) - l1,
            0.0,
        )
        entering = violations.argmax()
        # Every step lowers the objective, so a sign pattern can only repeat because of floating-point rounding.
        if violations[entering] <= _OPTIMALITY_TOLERANCE or signs.tobytes() in visited:
            return slopes
        visited.add(signs.tobytes())
        signs[entering] = np.sign(neg_gradient[entering])
