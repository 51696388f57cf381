"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`ridecast.plans.exploration`."""

WEATHER_ROW_COUNTS = """
SELECT CASE weather WHEN 1 THEN 'Sunny' WHEN 2 THEN 'Cloudy' WHEN 3 THEN 'Light Rain' WHEN 4 THEN 'Heavy Rain'
            ELSE 'Unknown' END AS weather_label,
       count(*) AS n
FROM rental_hours
GROUP BY ALL
"""

_HOURS_WITH_FENCES = """
hours AS (
    SELECT row_id, count,
           CASE season WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall' WHEN 4 THEN 'Winter'
                ELSE 'Unknown' END AS season_label
    FROM rental_hours
    WHERE count IS NOT NULL
), boxes AS (
    SELECT season_label,
           quantile_cont(count, 0.25) AS q1, quantile_cont(count, 0.5) AS median, quantile_cont(count, 0.75) AS q3
    FROM hours
    GROUP BY ALL
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM hours JOIN boxes USING (season_label)
)
"""

SEASON_BOX_SUMMARY = f"""
WITH {_HOURS_WITH_FENCES}
SELECT season_label, count(*) AS n, q1, median, q3,
       min(count) FILTER (count BETWEEN low AND high) AS whisker_low,
       max(count) FILTER (count BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (count NOT BETWEEN low AND high) AS outliers
FROM fenced
GROUP BY ALL
"""

SEASON_OUTLIER_HOURS = f"""
WITH {_HOURS_WITH_FENCES}
SELECT row_id, season_label, count, CASE WHEN count < low THEN low - count ELSE count - high END AS excess
FROM fenced
WHERE count NOT BETWEEN low AND high
"""

TEMPERATURE_COUNT_GRID = """
SELECT floor(temp) + 0.0 AS temp_from, count - (count % 25 + 25) % 25 AS count_from, count(*) AS n
FROM rental_hours
WHERE isfinite(temp) AND count IS NOT NULL
GROUP BY ALL
"""

TIME_COUNT_GRID = """
WITH points AS (
    SELECT floor(epoch(datetime))::HUGEINT AS t, count::HUGEINT AS c
    FROM rental_hours
    WHERE datetime IS NOT NULL AND count IS NOT NULL
), bins AS (
    SELECT least(80 * (t - min(t) OVER ()) // greatest(max(t) OVER () - min(t) OVER (), 1), 79) AS time_bin,
           least(40 * (c - min(c) OVER ()) // greatest(max(c) OVER () - min(c) OVER (), 1), 39) AS count_bin
    FROM points
)
SELECT time_bin::INTEGER AS time_bin, count_bin::INTEGER AS count_bin, count(*) AS n FROM bins GROUP BY ALL
"""

# Row filter for each chart panel.
_PANELS = {
    "weather": "true",
    "temperature": "isfinite(temp) AND count IS NOT NULL",
    "time": "datetime IS NOT NULL AND count IS NOT NULL",
    "season": "count IS NOT NULL",
}

PANEL_USAGE = " UNION ALL ".join(f"""
    SELECT '{panel}' AS panel,
           count(*) FILTER ({predicate}) AS rows_used, count(*) FILTER (({predicate}) IS NOT TRUE) AS rows_skipped,
           min(count) FILTER ({predicate}) AS min_count, max(count) FILTER ({predicate}) AS max_count
    FROM rental_hours
    """ for panel, predicate in _PANELS.items())
