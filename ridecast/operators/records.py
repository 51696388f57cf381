"""Parse possibly malformed CSV lines into typed records. Supports batch and streaming DataFrames.

Spark's CSV reader guesses at malformed input and does not report why a line failed to parse. Here each line is
validated independently with built-in expressions, and invalid lines are tagged with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecast.functions import fields

LINE = "line"
REASON = "reason"
BAD_COLUMN = "bad_column"

# Candidate types for inference, narrowest first. Maps each reported type name to the type used for parsing.
INFERRED_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz"}


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse the ``line`` column, adding the fields of ``schema`` and a rejection ``reason``.

    The reason is the first match among ``blank``, ``header``, ``field_count`` and ``bad_value``, or null for a
    valid record. For ``bad_value``, ``bad_column`` names the first field that failed to parse.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    raw_fields = F.col("_fields")
    text_cols = {name: F.col(f"_text_{name}") for name in types}
    typed_df = (
        lines_df.withColumn("_fields", fields.split_fields(F.col(LINE)))
        .withColumns(
            {
                f"_text_{name}": fields.strip_field(F.get(raw_fields, i))
                for i, name in enumerate(types)
            }
        )
        .withColumns(
            {
                name: fields.parse_field(text_cols[name], type_name)
                for name, type_name in types.items()
            }
        )
    )
    first_bad_col = F.coalesce(
        *(
            F.when(F.isnull(name) & ~fields.is_missing(text_cols[name]), name)
            for name in types
        )
    )
    structural_error = (
        F.when(fields.is_blank(F.col(LINE)), "blank")
        .when(fields.is_header(F.get(raw_fields, 0), next(iter(types))), "header")
        .when(F.size(raw_fields) != len(types), "field_count")
    )
    validated_df = typed_df.withColumns(
        {REASON: structural_error, BAD_COLUMN: first_bad_col}
    )
    record = F.struct(
        *types,
        F.coalesce(REASON, F.when(F.isnotnull(BAD_COLUMN), "bad_value")).alias(REASON),
        F.when(F.isnull(REASON), F.col(BAD_COLUMN)).alias(BAD_COLUMN),
    )
    # The generator blocks predicate pushdown, which would otherwise reparse the line for each filter condition.
    return validated_df.select(*lines_df.columns, F.inline_outer(F.array(record)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records, dropping the raw line and error columns."""
    return parsed.where(is_valid_record()).drop(LINE, REASON, BAD_COLUMN)


def get_rejected_lines(parsed: DataFrame, schema: str) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed.where(~is_valid_record()).drop(*StructType.fromDDL(schema).names)


def is_valid_record() -> Column:
    return F.isnull(REASON)


def infer_types(
    lines_df: DataFrame, group_cols: Sequence[str], n_fields: int, first_col_name: str
) -> DataFrame:
    """Infer the narrowest type that fits all values, for each group and one-based ``column_no``.

    Only lines with ``n_fields`` fields are used, excluding headers, which are detected by ``first_col_name``. Returns
    ``n_values``, ``n_missing`` and ``inferred_type``, which is ``empty``, one of ``INFERRED_TYPES`` or ``string``.
    """
    raw_fields = F.col("_fields")
    text = F.col("_text")
    is_data_row = (F.size(raw_fields) == n_fields) & ~fields.is_header(
        F.get(raw_fields, 0), first_col_name
    )
    values_df = (
        lines_df.withColumn("_fields", fields.split_fields(F.col(LINE)))
        .select(
            *group_cols,
            F.posexplode(F.when(is_data_row, raw_fields)).alias("_place", "_text"),
        )
        .select(
            *group_cols,
            (F.col("_place") + 1).alias("column_no"),
            fields.strip_field(text).alias("_text"),
        )
    )
    is_missing = fields.is_missing(text)
    inferred = F.when(F.bool_and(is_missing), "empty")
    for type_name, parse_type in INFERRED_TYPES.items():
        inferred = inferred.when(
            F.bool_and(is_missing | fields.parse_field(text, parse_type).isNotNull()),
            type_name,
        )
    return values_df.groupBy(*group_cols, "column_no").agg(
        F.count_if(~is_missing).alias("n_values"),
        F.count_if(is_missing).alias("n_missing"),
        inferred.otherwise("string").alias("inferred_type"),
    )
