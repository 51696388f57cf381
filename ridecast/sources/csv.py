"""Read and write CSV files with a header row. Missing values are empty or ``NA``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecast.functions.fields import MISSING_VALUE

CSV_OPTIONS = {
    "header": True,
    "nullValue": MISSING_VALUE,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read well-formed CSV files, failing on the first malformed line.

    If ``schema`` is omitted, it is inferred from all values, which requires an extra pass. For input
    that may contain malformed lines, use :func:`read_lines` and :mod:`ridecast.operators.records`.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        mode="FAILFAST",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    if schema is None:
        inferred_schema = reader.csv(path, inferSchema=True).schema
        schema = ", ".join(
            f"`{field.name}` {_to_ntz_type(field.dataType.simpleString())}"
            for field in inferred_schema
        )
    return reader.schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, place, line)``.

    Sorting by ``place`` restores the input order (file name, then line position), even
    when Spark reads a large file in several splits.
    """
    file_name = F.col("_metadata.file_path")
    sort_key = F.struct(
        file_name.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("sequence"),
    )
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.select(
        file_name.alias("file_name"),
        sort_key.alias("place"),
        F.col("value").alias("line"),
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV directory at ``path``. Every part file has a header, and file names follow row order."""
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path)


def _to_ntz_type(type_name: str) -> str:
    return "timestamp_ntz" if type_name == "timestamp" else type_name
