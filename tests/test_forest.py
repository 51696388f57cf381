"""Tests for random forest bootstrapping and node splits, with an exhaustive-search reference tree."""

import itertools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from ridecast.operators.matrices import splitmix64_mix
from tests.kernel_objects import (
    create_kernel_cells,
    get_kernel_field,
    invoke_kernel_method,
    create_kernel_object,
)


def poisson_quantile(mean: float, share: float) -> int:
    if mean >= 64:
        z_score = NormalDist().inv_cdf(share)
        return round(mean + math.sqrt(mean) * z_score + (z_score**2 - 1) / 6)
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in itertools.count()
    )
    return next(
        count for count, cdf in enumerate(itertools.accumulate(pmf)) if cdf >= share
    )


def poisson_bootstrap_counts(
    codes: np.ndarray, row_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return each cell's bootstrap sample count: the Poisson quantile at a hash of its codes and the tree's seed."""
    cell_hashes = np.zeros(len(codes), np.uint64)
    for column in codes.T.astype(np.uint64):
        cell_hashes = cell_hashes * np.uint64(0x9E3779B97F4A7C15) + column
    probabilities = (
        (splitmix64_mix(splitmix64_mix(cell_hashes) + np.uint64(seed % 2**64)) >> 52)
        + 0.5
    ) / 2**12
    return np.array(
        list(map(poisson_quantile, row_counts.tolist(), probabilities.tolist()))
    )


def fit_reference_tree(
    codes: np.ndarray, weights: np.ndarray, y: np.ndarray, min_n: int
) -> np.ndarray:
    """Return each sampled cell's fitted value, using exhaustive split search on nodes with at least ``min_n`` samples."""
    fitted = np.full(len(y), np.average(y, weights=weights))
    splits = [
        column > threshold for column in codes.T for threshold in np.unique(column)[:-1]
    ]
    if splits and weights.sum() >= min_n:
        right_mask = max(
            splits,
            key=lambda split: sum(
                (weights * y @ mask) ** 2 / (weights @ mask) for mask in (split, ~split)
            ),
        )
        for child_mask in (right_mask, ~right_mask):
            fitted[child_mask] = fit_reference_tree(
                codes[child_mask], weights[child_mask], y[child_mask], min_n
            )
    return fitted


@pytest.mark.parametrize("rows", [1, 7, 500])
def test_bootstrap_draws_are_poisson(rows):
    draws = poisson_bootstrap_counts(
        np.arange(20_000)[:, None], np.full(20_000, rows), seed=1
    )
    assert (draws.mean(), draws.var()) == pytest.approx((rows, rows), rel=0.04)


def test_partition_keeps_cells_intact_when_codes_span_multiple_words(spark):
    codes = np.random.default_rng(0).integers(30_000, size=(20, 9))
    block = b"".join(
        bytes(28) + cell_codes.astype(">i2").tobytes() for cell_codes in codes
    )
    sample = create_kernel_object(
        spark, "Drawn", cells := create_kernel_cells(spark, block, 9)
    )
    invoke_kernel_method(sample, "takeCodes", invoke_kernel_method(cells, "all"), 20)
    rows = get_kernel_field(sample, "rows")
    lanes = get_kernel_field(sample, "lanes")
    for i in range(20):
        rows[i] = i
    original_lanes = np.array([list(lane) for lane in lanes])
    right_mask = codes[:, 5] > 15_000
    assert (
        invoke_kernel_method(sample, "partition", 0, 20, 5 << 16 | 15_000 << 1)
        == (~right_mask).sum()
    )
    assert list(rows) == np.argsort(right_mask, kind="stable").tolist()
    assert len(original_lanes) == 3
    assert np.array_equal([list(lane) for lane in lanes], original_lanes[:, list(rows)])
