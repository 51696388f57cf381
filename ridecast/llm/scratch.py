"""Intermediate tables and files, kept in shared storage so they survive executor loss."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import ArrowException, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.sources.workspace import (
    eager_shuffle_cleanup,
    checkpoint_and_clean_shuffles,
    shared_root,
)

# Small row groups let many tasks read one file in parallel.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

# A join's hash table cannot spill, so cap its size, estimated from fixed per-row and per-array-element costs.
MAX_HASH_TABLE_BYTES = 128 << 20
_ROW_BYTES, _ELEMENT_BYTES = 128, 32


class ScratchDir:
    """A temporary directory under the shared root, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        location = posixpath.join(shared_root(spark), f"scratch-{uuid.uuid4().hex}")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
        self.folder: str = self._file_system.makeQualified(self._path).toString()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this directory and return a DataFrame that reads it back."""
        path = posixpath.join(self.folder, uuid.uuid4().hex)
        with eager_shuffle_cleanup(self.spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def export(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` so that it remains readable after this directory is deleted."""
        return checkpoint_and_clean_shuffles(df)


def with_join_hint(build_side: DataFrame) -> DataFrame:
    """Add a join strategy hint to the smaller, materialized side of a join, based on its estimated size.

    Uses a shuffle hash join if the size per partition is small, to avoid sorting the other side, and a sort-merge join
    otherwise.
    """
    array_sizes = (
        F.size(name) for name, dtype in build_side.dtypes if dtype.startswith("array")
    )
    estimated_bytes = (
        build_side.agg(
            F.sum(
                _ROW_BYTES + _ELEMENT_BYTES * sum(array_sizes, F.lit(0).cast("bigint"))
            )
        ).first()[0]
        or 0
    )
    num_partitions = int(
        build_side.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return build_side.hint(
        "shuffle_hash"
        if estimated_bytes <= num_partitions * MAX_HASH_TABLE_BYTES
        else "merge"
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in tasks."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    try:
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    except (ArrowException, OSError) as error:
        raise ValueError(
            f"tasks write to {location} through PyArrow, which cannot open it and does not see Hadoop's settings; "
            "use a mounted folder, or give the executors a scheme and credentials that PyArrow knows"
        ) from error
