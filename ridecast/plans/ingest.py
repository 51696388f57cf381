"""Ingestion jobs: parse raw CSV lines into tables and keep the latest record per station and hour."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecast.operators import records
from ridecast.plans.tables import (
    RENTAL_HOURS,
    RENTAL_LINES,
    SCORING_FIELDS,
    SCORING_LINES,
    STATION_HOUR,
    TRAINING_FIELDS,
)
from ridecast.registry import job
from ridecast.sources.keyed_table import KeyedTable
from ridecast.sources.tables import write_table
from ridecast.sources.workspace import cached, job_folder


@job
def load_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid training CSV lines into the typed ``records`` table and rejected lines into ``quarantine``."""
    job_dir = job_folder(spark, "load_training_csv", output_dir)
    with cached(
        records.parse_lines(RENTAL_LINES.read(spark, data_dir), TRAINING_FIELDS)
    ) as parsed_df:
        write_table(
            records.get_rejected_lines(parsed_df, TRAINING_FIELDS),
            posixpath.join(job_dir, "quarantine"),
        )
        return write_table(
            records.accepted(parsed_df).drop("file_name", "line_no"),
            posixpath.join(job_dir, "records"),
        )


@job
def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines from the training and scoring files, with the rejection reason."""
    rejected_training_df, rejected_scoring_df = (
        records.get_rejected_lines(
            records.parse_lines(table.read(spark, data_dir), schema), schema
        ).select(
            F.lit(table.name).alias("source"),
            "line_id",
            "file_name",
            "line_no",
            records.REASON,
            records.BAD_COLUMN,
        )
        for table, schema in (
            (RENTAL_LINES, TRAINING_FIELDS),
            (SCORING_LINES, SCORING_FIELDS),
        )
    )
    return rejected_training_df.unionByName(rejected_scoring_df)


@job
def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each training file to detect schema drift between files."""
    column_names = StructType.fromDDL(TRAINING_FIELDS).names
    return records.infer_types(
        RENTAL_LINES.read(spark, data_dir),
        ["file_name"],
        len(column_names),
        column_names[0],
    )


@job
def merge_resent_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the source records into a keyed table, keeping the latest version per station and hour.

    The input is processed in ``batches`` ranges of ``row_id``. The record with the highest ``row_id`` is kept, so
    upserts are idempotent and a batch can be replayed after an interruption.
    """
    source_df = RENTAL_HOURS.read(spark, data_dir).dropna(subset=["datetime"])
    job_dir = job_folder(spark, "merge_resent_hours", output_dir)
    table = KeyedTable(spark, job_dir, source_df.schema, STATION_HOUR, "row_id")
    min_id, max_id = source_df.agg(F.min("row_id"), F.max("row_id")).first()
    if min_id is not None:
        batch_size = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, batch_size):
            table.upsert(
                source_df.where(
                    F.col("row_id").between(start, min(start + batch_size - 1, max_id))
                )
            )
    return table.read()
