"""Helpers shared by the two vector indexes: row validation, bounded sampling and matrix conversion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import numbers


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Return the ``vec_id`` and ``embedding`` of the valid rows, along with their dimension.

    A row is dropped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component, or
    does not match ``dimension``, which defaults to the most common vector length.
    """
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").where(
        is_valid
    )
    if dimension is None:
        dimension = (
            valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
            or 0
        )
    return valid_df.where(F.size("embedding") == dimension), dimension


def bounded_sample(
    vectors: DataFrame, total_rows: int, max_rows: int, seed: int
) -> pa.Table:
    """Sample up to ``max_rows`` of ``total_rows`` distinct rows, lowest hash first, regardless of partitioning."""
    hashed_df = vectors.withColumn(
        "draw", F.xxhash64(F.lit(seed), "vec_id", "embedding") / 2.0**64 + 0.5
    )
    sampled_df = hashed_df.where(
        F.col("draw") <= (1.1 * max_rows + 100) / max(total_rows, 1)
    )
    return (
        sampled_df.select("vec_id", "embedding", "draw")
        .toArrow()
        .sort_by("draw")
        .slice(0, max_rows)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return numbers(pc.list_flatten(column)).astype(np.float64).reshape(len(column), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding intermediate overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
