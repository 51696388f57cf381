"""Utilities for size-bounded Arrow batches and for ragged arrays stored as values and offsets."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridecast.operators.blocks import enable_memory_reuse

Batches = Iterable[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain sequences of columns, which are cast to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code, so executors do not need this package installed."""

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


def slice_batches(batches: Batches, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``size`` bytes or list elements of ``column``. Oversized rows are not split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, stop in run_bounds(
            lengths_to_offsets(numbers(length_fn(batch[column]).fill_null(0)))[:-1]
            // size
        ):
            yield batch.slice(start, stop - start)


def slice_column_batches(columns: Iterable[pa.Array], size: int) -> Iterator[pa.Array]:
    """Apply :func:`slice_batches` to the input batches of a single-column UDF."""
    enable_memory_reuse()
    return (
        batch["value"]
        for batch in slice_batches(
            (pa.record_batch({"value": column}) for column in columns), "value", size
        )
    )


def rebatch_by_key(
    batches: Batches, key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key``, splitting at the first key change after every ``min_rows`` rows."""
    buffered: list[pa.RecordBatch] = []
    row_count, last_key = 0, None
    for batch in batches:
        keys, start = numbers(batch[key]), 0
        boundaries = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        while (
            index := np.searchsorted(boundaries, start + max(min_rows - row_count, 0))
        ) < len(boundaries):
            stop = boundaries[index]
            yield pa.concat_batches([*buffered, batch.slice(start, stop - start)])
            buffered, row_count, start = [], 0, stop
        buffered.append(batch.slice(start))
        row_count = row_count + len(keys) - start
        last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and row offsets of a list column. Null rows are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        numbers(pc.list_value_length(column).fill_null(0))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and stop indices of each run of equal values."""
    return itertools.pairwise(
        [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    )
