"""DuckDB SQL equivalents of the jobs in :mod:`ridecast.plans.quality`."""

RULE_VIOLATIONS = """
WITH checked AS (
    SELECT row_id,
           datetime IS NULL AS datetime_missing,
           datetime <> date_trunc('hour', datetime) AS off_the_hour,
           season IS NULL OR season NOT BETWEEN 1 AND 4 AS season_invalid,
           weather IS NULL OR weather NOT BETWEEN 1 AND 4 AS weather_invalid,
           (holiday IN (0, 1) AND workingday IN (0, 1)) IS NOT TRUE AS flag_invalid,
           (isfinite(temp) AND isfinite(atemp) AND isfinite(humidity) AND isfinite(windspeed)) IS NOT TRUE
               AS reading_missing,
           count IS NULL OR count < 1 AS count_invalid,
           casual IS NULL OR casual < 0 OR registered IS NULL OR registered < 0 AS component_invalid,
           count <> casual::HUGEINT + registered AS sum_mismatch,
           datetime IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY station_id, datetime) AS hour_repeated
    FROM rental_hours
)
SELECT rule, count(*) FILTER (broken) AS violations, min(row_id) FILTER (broken) AS first_row_id
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE row_id)))
GROUP BY rule
"""

CATEGORY_LEVELS = """
WITH hours AS (
    SELECT true AS trains, * FROM rental_hours UNION ALL BY NAME SELECT false AS trains, * FROM scoring_hours
), categories AS (
    SELECT trains, season, holiday, workingday, CASE WHEN weather = 4 THEN 3 ELSE weather END AS weather,
           dayofweek(datetime) + 1 AS weekday, hour(datetime) AS hour, year(datetime) AS year
    FROM hours
), levels AS (
    SELECT feature, level::INTEGER AS level,
           count(*) FILTER (trains) AS training_rows, count(*) FILTER (NOT trains) AS scoring_rows
    FROM categories UNPIVOT (level FOR feature IN (COLUMNS(* EXCLUDE trains)))
    GROUP BY ALL
)
SELECT feature, level,
       CASE WHEN training_rows > 0
            THEN row_number() OVER (PARTITION BY feature, training_rows > 0 ORDER BY level)::INTEGER - 1
       END AS level_no,
       training_rows, scoring_rows
FROM levels
"""
