"""Regular hyperparameter grids."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridecast.models.base import ParamGrid


def linear_levels(low: float, high: float, count: int) -> list[float]:
    """Return evenly spaced values, including both endpoints."""
    return [low + (high - low) * step / max(count - 1, 1) for step in range(count)]


def integer_levels(low: int, high: int, count: int) -> list[int]:
    """Return evenly spaced values, rounded down and deduplicated."""
    return sorted({int(np.floor(level)) for level in linear_levels(low, high, count)})


def log_levels(low: float, high: float, count: int) -> list[float]:
    """Return values evenly spaced on a log scale."""
    return [
        10.0**exponent
        for exponent in linear_levels(
            float(np.log10(low)), float(np.log10(high)), count
        )
    ]


def regular_grid(**levels: Sequence[Any]) -> list[dict[str, Any]]:
    """Return the Cartesian product of the given values. The last parameter varies fastest."""
    return [dict(zip(levels, values)) for values in itertools.product(*levels.values())]


def with_level_indices(grid: ParamGrid) -> list[dict[str, Any]]:
    """Add ``<name>_no`` to each grid point: the zero-based index of its value in that parameter's sorted levels."""
    levels = {name: sorted({params[name] for params in grid}) for name in grid[0]}
    return [
        {
            **params,
            **{f"{name}_no": levels[name].index(params[name]) for name in levels},
        }
        for params in grid
    ]


def grid_table(spark: SparkSession, grid: ParamGrid) -> DataFrame:
    """Convert the grid to a DataFrame. ``setting`` holds the grid index and is the join key for metrics."""
    names = dict.fromkeys(name for params in grid for name in params)
    columns = {
        "setting": list(range(len(grid))),
        **{name: [params.get(name) for params in grid] for name in names},
    }
    return spark.createDataFrame(
        pa.table({name: _to_arrow_array(values) for name, values in columns.items()})
    )


def _to_arrow_array(values: list) -> pa.Array:
    """Convert values to an Arrow array, using int32 for small integers to match Spark's literal types."""
    fits_int32 = all(type(value) is int and abs(value) < 2**31 for value in values)
    return pa.array(values, pa.int32() if fits_int32 else None)
