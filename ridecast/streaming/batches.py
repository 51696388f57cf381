"""Helpers for running streams with the available-now trigger and writing micro-batches exactly once."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from ridecast.sources.tables import read_or_empty, write_table

BATCH = "batch"


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all available input, resuming from the checkpoint in ``folder``, and block until done."""
    query = (
        writer.option("checkpointLocation", posixpath.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class BatchTable:
    """A Parquet table partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame that reads it back."""
        return write_table(batch_df, self._partition(batch_id))

    def read(self) -> DataFrame:
        """Read all batches."""
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        return read_or_empty(self.spark, self.path, schema).drop(BATCH)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        return read_or_empty(self.spark, self._partition(batch_id), self.schema)

    def _partition(self, batch_id: int) -> str:
        return posixpath.join(self.path, f"{BATCH}={batch_id}")
