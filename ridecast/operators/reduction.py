"""Tree aggregation of Arrow batches, using NumPy arrays as the aggregation state.

Each partition emits one partial aggregate. Spark merges at most ``FAN_IN`` of them per task, level by level, so
the input to each task and to the driver stays bounded as the cluster grows. Partials are merged in partition order,
which makes floating-point results reproducible.
"""

from __future__ import annotations

import functools
import io
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.sources.workspace import checkpoint

FAN_IN = 64

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_bytes(summary: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, summary, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data), allow_pickle=False)


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    merge: MergeFunction = np.add,
    partitions: int | None = None,
) -> np.ndarray | None:
    """Summarise each Arrow batch of ``df`` and merge the results. Return ``None`` if there are no rows.

    Pass ``partitions`` when the partition count is known, to skip the query planning needed to determine it.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (summarize(batch) for batch in batches if batch.num_rows)
        first = next(summaries, None)
        if first is not None:
            summary = to_bytes(functools.reduce(merge, summaries, first))
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "summary": [summary]}
            )

    partials = df.mapInArrow(summarize_partition, "part bigint, summary binary")
    # Getting the partition count triggers upstream shuffles. Only actions on this same DataFrame reuse their output.
    partitions = partitions or partials.rdd.getNumPartitions()
    if partitions > FAN_IN:
        partials = tree_merge(checkpoint(partials), [], partitions, merge)
    collected = partials.toArrow()
    return merge_partials(collected, merge) if collected.num_rows else None


def tree_merge(
    partials: DataFrame, keys: Sequence[str], partitions: int, merge: MergeFunction
) -> DataFrame:
    """Merge ``(keys..., part, summary)`` rows until at most ``FAN_IN`` partial aggregates remain per key."""

    def merge_group(group: pa.Table) -> pa.Table:
        first_row = group.sort_by("part").select([*keys, "part"]).slice(0, 1)
        return first_row.append_column(
            "summary", pa.array([to_bytes(merge_partials(group, merge))])
        )

    block_size = 1
    while math.ceil(partitions / block_size) > FAN_IN:
        block_size *= FAN_IN
        blocks = partials.withColumn(
            "_block", F.expr(f"part DIV {block_size}")
        ).groupBy(*keys, "_block")
        partials = blocks.applyInArrow(merge_group, partials.schema)
    return partials


def merge_partials(partials: pa.Table, merge: MergeFunction) -> np.ndarray:
    """Merge the partial aggregates of one group in partition order."""
    sorted_summaries = partials.sort_by("part").column("summary")
    return functools.reduce(
        merge, (from_bytes(summary.as_py()) for summary in sorted_summaries)
    )
