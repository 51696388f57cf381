"""Streaming ingestion of CSV lines into a typed table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators import records
from ridecast.sources.workspace import cached
from ridecast.streaming.batches import BatchTable, run_available_now


def ingest_lines(
    lines: DataFrame, schema: str, key_col: str, amount_col: str, folder: str
) -> DataFrame:
    """Parse each streamed line once and append it to the ``records`` or ``quarantine`` table in ``folder``.

    Returns running totals per ``key_col``: the ``records`` and ``skipped`` line counts and ``total_<amount_col>``.
    These are summed from the small ``totals`` table, which holds each batch's subtotals.
    """

    def aggregate_totals(parsed_df: DataFrame) -> DataFrame:
        return parsed_df.groupBy(key_col).agg(
            F.count_if(records.is_valid_record()).alias("records"),
            F.count_if(~records.is_valid_record()).alias("skipped"),
            F.coalesce(
                F.sum(F.when(records.is_valid_record(), F.col(amount_col))), F.lit(0)
            ).alias(f"total_{amount_col}"),
        )

    stream = records.parse_lines(lines, schema)
    transforms = {
        "records": records.accepted,
        "quarantine": lambda df: records.get_rejected_lines(df, schema),
        "totals": aggregate_totals,
    }
    tables = {
        name: BatchTable(
            lines.sparkSession, posixpath.join(folder, name), transform(stream).schema
        )
        for name, transform in transforms.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, transform in transforms.items():
                tables[name].write(transform(batch_df), batch_id)

    run_available_now(stream.writeStream.foreachBatch(write_batch), folder)
    subtotals = tables["totals"].read()
    return subtotals.groupBy(key_col).agg(
        *(F.sum(name).alias(name) for name in subtotals.drop(key_col).columns)
    )
