"""Spark session setup for the CLI, and parallelism helpers for any session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ridecast").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_core_count(df: DataFrame) -> int:
    """Return the core count of the DataFrame's cluster, as reported by ``defaultParallelism``."""
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if ``df`` would use at most half the cores; otherwise return it as is."""
    return (
        df.repartition(get_core_count(df))
        if 2 * df.rdd.getNumPartitions() <= get_core_count(df)
        else df
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that stages with few tasks do not leave cores idle.

    Actions start and results are returned in the order of ``items``. Pending actions are cancelled after the first
    failure. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for pending in wait(futures, return_when=FIRST_EXCEPTION).not_done:
            pending.cancel()
        return [future.result() for future in futures if not future.cancelled()]
