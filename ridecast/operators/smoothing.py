"""Conditional mean smoothing with a penalised cubic regression spline (Wood, 2017, section 5.3).

The spline is cubic between adjacent knots, so per-interval power sums are sufficient statistics for the fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.functions.targets import is_finite
from ridecast.operators.ordering import number_rows
from ridecast.sources.tables import create_local_dataframe

_CURVE_SCHEMA = "point int, x double, trend double"


def smooth_trend(
    df: DataFrame, x: str, y: str, num_knots: int = 10, num_points: int = 80
) -> DataFrame:
    """Fit a spline and return ``(point, x, trend)`` at ``num_points`` evenly spaced points.

    Knots are placed at quantiles of the distinct x values, and the second-derivative penalty is chosen by
    generalised cross-validation. Rows with a null or non-finite x or y are dropped. The result is empty if there
    are fewer than ``num_knots`` distinct x values.
    """
    if num_knots < 3:
        raise ValueError("a cubic spline needs at least three knots")
    finite_df = df.where(is_finite(x) & is_finite(y)).select(
        F.col(x).cast("double"), F.col(y).cast("double")
    )
    by_x = finite_df.toDF("x", "y").groupBy("x")
    sums_df = by_x.agg(
        F.count("*").alias("n"),
        F.sum("y").alias("total"),
        F.expr("sum(y * y)").alias("squares"),
    )
    ranked_df, num_distinct = number_rows(sums_df, ["x"])
    if num_distinct < num_knots:
        return create_local_dataframe(df.sparkSession, [], _CURVE_SCHEMA)

    knot_ranks = np.linspace(0, num_distinct - 1, num_knots)
    adjacent_ranks = (
        np.union1d(np.floor(knot_ranks), np.ceil(knot_ranks)).astype(int).tolist()
    )
    adjacent_rows = (
        ranked_df.where(F.col("position").isin(adjacent_ranks))
        .select("position", "x")
        .collect()
    )
    knot_x = np.interp(knot_ranks, *zip(*sorted(adjacent_rows)))

    basis, penalty = _spline_basis((knot_x - knot_x[0]) / np.ptp(knot_x))
    knot_values = _penalised_fit(*_normal_equations(ranked_df, knot_x, basis), penalty)
    grid = np.linspace(knot_x[0], knot_x[-1], num_points)
    interval = np.searchsorted(knot_x[1:-1], grid, side="right")
    powers = np.vander(
        (grid - knot_x[interval]) / np.diff(knot_x)[interval], 4, increasing=True
    )
    trend = (powers * (basis @ knot_values)[interval]).sum(axis=1)
    return create_local_dataframe(
        df.sparkSession,
        zip(range(num_points), grid.tolist(), trend.tolist()),
        _CURVE_SCHEMA,
    )


def _spline_basis(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the basis and penalty matrix of a natural cubic spline parameterised by its knot values.

    The basis maps knot values to the cubic coefficients of each interval, rescaled to [0, 1].
    """
    widths = np.diff(knots)
    identity = np.eye(len(knots))
    diffs = np.diff(identity, axis=0)
    slope_diffs = np.diff(diffs / widths[:, None], axis=0)
    tridiagonal = (
        np.diag(widths[:-1] + widths[1:]) / 3
        + (np.diag(widths[1:-1], 1) + np.diag(widths[1:-1], -1)) / 6
    )
    curvature = np.pad(np.linalg.solve(tridiagonal, slope_diffs), ((1, 1), (0, 0)))
    start, end = (
        endpoint * widths[:, None] ** 2 / 6
        for endpoint in (curvature[:-1], curvature[1:])
    )
    return (
        np.stack(
            [identity[:-1], diffs - 2 * start - end, 3 * start, end - start], axis=1
        ),
        slope_diffs.T @ curvature[1:-1],
    )


def _normal_equations(
    sums_df: DataFrame, knots: np.ndarray, basis: np.ndarray
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Compute the row count, y'y, X'X and X'y."""
    knots_sql = sql.literal(knots.tolist())
    interval_sql = " + ".join(
        f"int(x >= {sql.literal(knot)})" for knot in knots[1:-1].tolist()
    )
    scaled_x_sql = (
        f"(x - {knots_sql}[span]) / ({knots_sql}[span + 1] - {knots_sql}[span])"
    )
    interval_stats = (
        sums_df.withColumn("span", F.expr(interval_sql))
        .withColumn("u", F.expr(scaled_x_sql))
        .groupBy("span")
        .agg(
            F.sum("n").alias("n"),
            F.sum("squares").alias("squares"),
            F.expr(sql.array(f"sum(n * pow(u, {power}))" for power in range(7))).alias(
                "powers"
            ),
            F.expr(
                sql.array(f"sum(total * pow(u, {power}))" for power in range(4))
            ).alias("products"),
        )
        .collect()
    )
    exponents = np.add.outer(range(4), range(4))
    xtx = sum(
        basis[row.span].T @ np.array(row.powers)[exponents] @ basis[row.span]
        for row in interval_stats
    )
    xty = sum(basis[row.span].T @ row.products for row in interval_stats)
    return (
        sum(row.n for row in interval_stats),
        sum(row.squares for row in interval_stats),
        xtx,
        xty,
    )


def _penalised_fit(
    n: int, yty: float, xtx: np.ndarray, xty: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Return the fitted knot values at the penalty strength with the lowest generalised cross-validation score.

    Simultaneously diagonalising X'X and the penalty matrix allows all strengths to be evaluated at once.
    """
    whitening = np.linalg.inv(np.linalg.cholesky(xtx))
    eigenvalues, eigenvectors = np.linalg.eigh(whitening @ penalty @ whitening.T)
    eigenvalues = np.append(
        [0, 0], np.maximum(eigenvalues[2:], eigenvalues[-1] * 1e-16)
    )
    components = eigenvectors.T @ whitening @ xty
    penalty_strengths = np.geomspace(1e-6 / eigenvalues[-1], 1e6 / eigenvalues[2], 4000)
    shrinkage = 1 / (1 + penalty_strengths[:, None] * eigenvalues)
    rss = max(yty - components @ components, 0.0) + np.square(
        (1 - shrinkage) * components
    ).sum(axis=1)
    best_index = np.argmin(rss / (n - shrinkage.sum(axis=1)) ** 2)
    return whitening.T @ eigenvectors @ (shrinkage[best_index] * components)
