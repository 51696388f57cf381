"""Utilities for distributing size-bounded data blocks, each to many long-running tasks.

Each block is serialised as a single binary value, so sending it to N tasks shuffles only N rows.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PARTITIONS = 100_000

# After freeing an allocation of this size, glibc reuses memory for smaller ones instead of requesting new
# pages from the kernel for every NumPy temporary. This nearly halves tree training time.
_MAX_TEMP_ARRAY_BYTES = 30_000_000

Arrays = Mapping[str, np.ndarray]


def serialize_arrays(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(data), allow_pickle=False))


def replicate_per_task(blocks: DataFrame, num_tasks: int) -> DataFrame:
    """Replicate each row ``num_tasks`` times, adding a zero-based ``task`` column."""
    return blocks.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
    )


def distribute_tasks(
    blocks: DataFrame,
    id_col: str,
    count: int,
    num_tasks: int,
    enough: int = MAX_PARTITIONS,
) -> DataFrame:
    """Replicate ``count`` blocks with zero-based ids once per ``task``, and partition the rows evenly.

    Hash partitioning would leave some partitions empty and others with several rows, each taking seconds to process.
    With more blocks, fewer replicas of each are shuffled, and each replica serves several tasks after the shuffle.
    Replication is capped so that it does not raise the partition count above ``enough``.
    """
    replicas = min(num_tasks, max(min(enough, MAX_PARTITIONS) // count, 1))
    partitions = min(count * replicas, MAX_PARTITIONS)
    shuffled = replicate_per_task(blocks, replicas).repartitionById(
        partitions, F.col("task") * count + F.col(id_col)
    )
    return shuffled.withColumn(
        "task", F.explode(F.sequence("task", F.lit(num_tasks - 1), F.lit(replicas)))
    )


def enable_memory_reuse() -> None:
    """Make glibc reuse freed memory. Call at the start of a task that allocates many large NumPy temporaries."""
    np.empty(_MAX_TEMP_ARRAY_BYTES, np.uint8)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because rows can be large."""
    enable_memory_reuse()
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def map_blocks(blocks: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``func`` to each row, passing the columns as keyword arguments. It must return one row of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield pa.record_batch([[value] for value in func(**row)], arrow_schema)

    return blocks.mapInArrow(process_partition, schema)
