"""Conversions between Arrow batches and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric columns to a float matrix. Nulls become NaN."""
    matrix = np.empty((batch.num_rows, batch.num_columns), order="F")
    for index, column in enumerate(batch.columns):
        matrix[:, index] = column.to_numpy(zero_copy_only=False)
    return matrix


def lists_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of non-null, equal-length arrays to a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def map_matrix(
    function: Callable[[np.ndarray], np.ndarray],
    expressions: Sequence[str],
    data_type: str = "array<double>",
) -> Column:
    """Apply ``function`` to each batch's matrix of numeric SQL expressions. Rows with any null input return null."""

    def apply(rows: pa.Array) -> pa.Array:
        matrix = to_matrix(pa.RecordBatch.from_struct_array(rows))
        valid_mask = ~np.isnan(matrix).any(axis=1)
        results = matrix_to_lists(function(matrix[valid_mask]))
        return results.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))

    fields = ", ".join(
        f"{expression} AS x{index}" for index, expression in enumerate(expressions)
    )
    return F.arrow_udf(apply, data_type)(F.expr(f"struct({fields})"))


def nan_to_null(values: np.ndarray) -> list:
    """Convert an array to nested lists, replacing NaN with ``None``."""
    return np.where(np.isnan(values), None, values).tolist()


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]`` for in-range indices. Skipping the bounds check is about twice as fast."""
    return values.take(indices, mode="wrap")


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
