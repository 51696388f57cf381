"""Batch jobs that forecast hourly bicycle rentals.

Each job takes a SparkSession and ``data_dir``, the directory of the tables in :mod:`ridecast.plans.tables`, and
returns a DataFrame. Jobs that write output also take ``output_dir`` and write only under ``<output_dir>/<job name>``.
Modules named ``*_sql`` contain DuckDB reference queries for the corresponding jobs, for tests to compare against.
"""
