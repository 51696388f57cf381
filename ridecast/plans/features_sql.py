"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`ridecast.plans.features`."""

from collections.abc import Mapping

_WEATHER_MEASUREMENTS = ("temp", "atemp", "humidity", "windspeed")
_HASH = "('0x' || md5('50:0:' || row_id)[:8])::BIGINT"

# Predictor columns, with invalid values replaced by null.
_VALIDATED_COLUMNS = f"""
    row_id, {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in _WEATHER_MEASUREMENTS)},
    CASE WHEN season BETWEEN 1 AND 4 THEN season END AS season,
    CASE WHEN holiday IN (0, 1) THEN holiday END AS holiday,
    CASE WHEN workingday IN (0, 1) THEN workingday END AS workingday,
    CASE WHEN weather BETWEEN 1 AND 4 THEN least(weather, 3) END AS weather,
    dayofweek(datetime) + 1 AS weekday, hour(datetime) AS hour, year(datetime) AS year
"""
_SCORING = f"SELECT {_VALIDATED_COLUMNS} FROM scoring_hours"
_LABELLED = f"SELECT {_VALIDATED_COLUMNS}, ln(count) AS log_count FROM rental_hours WHERE count > 0"
_TRAINING = f"SELECT * FROM ({_LABELLED}) WHERE COLUMNS(*) IS NOT NULL"

# Levels to one-hot encode. The lowest level of each feature is dropped as the reference.
_INDICATOR_LEVELS = {
    "season": (2, 3, 4),
    "holiday": (1,),
    "workingday": (1,),
    "weather": (2, 3),
    "weekday": range(2, 8),
    "hour": range(1, 24),
}


def _terms(**interactions: str) -> dict[str, str]:
    feature_levels = (
        (name, level) for name, levels in _INDICATOR_LEVELS.items() for level in levels
    )
    indicators = {
        f"{name}_{level}": f"({name} = {level})::DOUBLE"
        for name, level in feature_levels
    }
    return {
        **{name: name for name in _WEATHER_MEASUREMENTS},
        **interactions,
        **indicators,
    }


def _standardised(terms: Mapping[str, str]) -> str:
    return ", ".join(
        f"({expr} - (SELECT avg({expr}) FROM training))"
        f" / (SELECT coalesce(nullif(stddev_samp({expr}), 0), 1) FROM training) AS {name}"
        for name, expr in terms.items()
    )


LABELLED_HOURS = """
SELECT row_id, datetime,
       CASE season WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall' WHEN 4 THEN 'Winter'
       END AS season_label,
       holiday, workingday,
       CASE weather WHEN 1 THEN 'Sunny' WHEN 2 THEN 'Cloudy' WHEN 3 THEN 'Light Rain' WHEN 4 THEN 'Heavy Rain'
       END AS weather_label,
       CASE WHEN weather IN (3, 4) THEN 'Rainy' ELSE weather_label END AS weather_merged,
       strftime(datetime, '%a') AS weekday, temp, atemp, humidity, windspeed, count
FROM rental_hours
"""

CALENDAR_FEATURES = """
SELECT row_id, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime_text, year(datetime)::INTEGER AS datetime_year,
       strftime(datetime, '%a') AS datetime_dow, hour(datetime)::INTEGER AS datetime_hour,
       floor(epoch(datetime))::BIGINT AS epoch_seconds,
       workingday * hour(datetime) AS working_hour, workingday * hour(datetime) * season AS working_hour_season
FROM scoring_hours
"""

LOG_TARGETS = """
SELECT row_id,
       CASE WHEN count > 0 THEN ln(count) END AS log_count,
       CASE WHEN casual >= 0 THEN ln(casual + 1e-4) END AS log_casual,
       CASE WHEN registered >= 0 THEN ln(registered + 1e-4) END AS log_registered
FROM rental_hours
"""

HASHED_FOLDS = f"SELECT row_id, ({_HASH} % 5)::INTEGER AS fold_5, ({_HASH} % 10)::INTEGER AS fold_10 FROM rental_hours"

_TWO_WAY = _terms(working_hour="workingday * hour")
_THREE_WAY = _terms(
    working_hour="workingday * hour", working_hour_season="workingday * hour * season"
)

SCALING_BY_FOLD = f"""
WITH encoded AS (
    SELECT unnest([fold FOR fold IN range(-1, 10) IF fold <> {_HASH} % 10])::INTEGER AS fold,
           {", ".join(f"{expr} AS {name}" for name, expr in _TWO_WAY.items())}
    FROM ({_TRAINING})
)
SELECT fold, predictor, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd
FROM encoded UNPIVOT (x FOR predictor IN (COLUMNS(* EXCLUDE fold)))
GROUP BY ALL
"""

TRAINING_DESIGN_MATRIX = f"""
WITH training AS MATERIALIZED ({_TRAINING})
SELECT row_id, {_standardised(_terms())}, log_count FROM training
"""

SCORING_DESIGN_MATRIX = f"""
WITH training AS MATERIALIZED ({_TRAINING})
SELECT row_id, {_standardised(_THREE_WAY)} FROM ({_SCORING})
"""

_LEVEL_INDICES = ", ".join(
    f"list_position((SELECT list_sort(list(DISTINCT {name})) FROM training), {name}) - 1 AS {name}_no"
    for name in ("season", "workingday", "weather", "weekday", "hour", "year")
)

TREE_FEATURES = f"""
WITH training AS MATERIALIZED (
    SELECT 'rental_hours' AS source, * FROM ({_LABELLED}) WHERE COLUMNS(* EXCLUDE (temp, holiday)) IS NOT NULL
)
SELECT source, row_id, atemp, humidity, windspeed, (workingday * hour)::INTEGER AS working_hour,
       {_LEVEL_INDICES}, log_count
FROM (SELECT * FROM training UNION ALL BY NAME SELECT 'scoring_hours' AS source, * FROM ({_SCORING}))
"""
