"""Shared storage for checkpoints and job output, and file system helpers."""

from __future__ import annotations

import atexit
import contextlib
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="ridecast-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that the result survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


@contextlib.contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions within the context. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If another thread had already applied this override, that thread restores the original value.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Delete shuffle files after each action, for writes started and DataFrames created within the context."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but also delete shuffle files. Use when they are too large to wait for GC."""
    df_copy = df.select("*")
    checkpointed_df = checkpoint(df_copy)
    # The plan has just run, so this triggers no job. It also avoids changing session config, which threads share.
    df_copy.rdd.cleanShuffleDependencies()
    return checkpointed_df


def job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return the job's output path: a subdirectory of ``output_dir``, or a unique path under the shared root.

    Reuse the same ``output_dir`` to overwrite earlier output or to resume an interrupted job.
    """
    parent = output_dir or posixpath.join(
        shared_root(spark), "ridecast", uuid.uuid4().hex
    )
    return posixpath.join(parent, job_name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark supports."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Write a flag file: one byte for True, empty for False, so that an interrupted write reads as False."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        if value:
            stream.write(1)
    finally:
        stream.close()


def is_flag_set(spark: SparkSession, path: str) -> bool:
    """Read a flag written by :func:`set_flag`. A missing file reads as False."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() > 0
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
