"""Lookup joins that choose a join strategy from actual row counts rather than size estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.sources.workspace import checkpoint

# Broadcast threshold, as the number of values in a lookup table. Hash table overhead counts as five values per row.
BROADCAST_VALUES = 2_000_000
_ROW_OVERHEAD = 5


def materialize_lookup(lookup_df: DataFrame, array_length: int = 0) -> DataFrame:
    """Checkpoint and count a lookup table with one row per key, then add a join hint based on its size.

    Each row is assumed to hold short values plus ``array_length`` array elements. A small table is broadcast, so
    the other side is never shuffled. Otherwise both sides are reshuffled, which lets adaptive query execution split
    skewed keys; it cannot do so when one side comes directly from an aggregation on the join key.
    """
    checkpointed_df = checkpoint(lookup_df)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count(), array_length)


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int, array_length: int = 0
) -> DataFrame:
    """Add a broadcast or merge hint to a table known to have at most ``max_rows``. See :func:`materialize_lookup`."""
    n_values = max_rows * (len(lookup_df.columns) + array_length + _ROW_OVERHEAD)
    return (
        F.broadcast(lookup_df)
        if n_values <= BROADCAST_VALUES
        else lookup_df.hint("merge")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    array_length: int = 0,
) -> DataFrame:
    """Join a large table to a derived lookup table, which is first prepared by :func:`materialize_lookup`."""
    return df.join(materialize_lookup(lookup_df, array_length), list(join_keys), how)
