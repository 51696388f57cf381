"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc", "variant"]
_MAX_ID = 2**63 - 1


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so they cannot collide with the added ``columns``."""
    return df.select(F.struct("*").alias("row"), *alias_columns(columns))


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``. A result replaces an input column of the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def identity() -> dict[str, Column]:
    """Return a non-null composite key that identifies and orders documents, even with null or duplicate ids.

    Null ids sort last, texts that share an id are ordered by hash, and duplicate rows get the same key.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return {
        "doc": F.coalesce(doc_id, F.lit(_MAX_ID)),
        "variant": F.xxhash64(doc_id, "text"),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")
