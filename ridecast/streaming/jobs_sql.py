"""DuckDB reference queries for the final output of the :mod:`ridecast.streaming.jobs` jobs that use no model."""

from ridecast.plans.candidates_sql import ERROR_METRICS, LABELLED_PREDICTIONS
from ridecast.plans.ingest_sql import PARSED_TRAINING_LINES

FILE_TOTALS = f"""
SELECT file_name, count(*) - count(reason) AS records, count(reason) AS skipped,
       coalesce(sum(try_cast(fields[12] AS BIGINT)) FILTER (reason IS NULL), 0)::BIGINT AS total_count
FROM ({PARSED_TRAINING_LINES})
GROUP BY file_name
"""

DAILY_DEMAND = """
SELECT area_id, datetime::DATE AS rental_date, count(*) AS n,
       sum(count)::BIGINT AS total_count, avg(count) AS mean_count, max(count) AS max_count
FROM rental_hours
WHERE datetime IS NOT NULL AND count IS NOT NULL
GROUP BY ALL
"""

CANDIDATE_METRICS = f"SELECT candidate_id, {ERROR_METRICS} FROM ({LABELLED_PREDICTIONS}) GROUP BY candidate_id"
