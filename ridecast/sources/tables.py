"""Batch and streaming access to Parquet tables, and local DataFrames for small model results."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridecast.sources.workspace import exists


class Table:
    """A named Parquet table at ``<data_dir>/<name>.parquet``, stored as a single file or a directory."""

    def __init__(self, name: str, schema: str):
        self.name = name
        self.schema = schema

    def path(self, data_dir: str) -> str:
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, which avoids a schema inference job."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(posixpath.join(data_dir, f"{{{self.name}.parquet}}"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_local_dataframe(spark, [], schema)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced tree, since chaining hundreds of unions takes quadratic time to plan."""
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:])) if mid else dfs[0]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
