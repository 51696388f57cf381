"""DuckDB SQL equivalents of the jobs in :mod:`ridecast.plans.ingest`."""

# Schema of a training record. Scoring records have only the first nine fields.
_FIELD_TYPES = {
    "datetime": "TIMESTAMP",
    **dict.fromkeys(("season", "holiday", "workingday", "weather"), "INTEGER"),
    **dict.fromkeys(("temp", "atemp", "humidity", "windspeed"), "DOUBLE"),
    **dict.fromkeys(("casual", "registered", "count"), "BIGINT"),
}
_PATTERNS = {
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "INTEGER": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_TRIM_CHARS = f"""{_WHITE_SPACE} || '"'"""


def _matches_type(expr: str, type_name: str) -> str:
    return f"(regexp_full_match({expr}, '{_PATTERNS[type_name]}') AND try_cast({expr} AS {type_name}) IS NOT NULL)"


def _parsed_lines(table: str, num_fields: int) -> str:
    """Build a query that parses each line into ``fields`` and adds ``bad_column`` and the rejection ``reason``."""
    type_mismatch_cases = " ".join(
        f"WHEN fields[{i}] IS NOT NULL AND NOT {_matches_type(f'fields[{i}]', type_name)} THEN '{name}'"
        for i, (name, type_name) in zip(range(1, num_fields + 1), _FIELD_TYPES.items())
    )
    return f"""
    SELECT *,
           regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1) AS raw,
           [nullif(nullif(trim(field, {_TRIM_CHARS}), ''), 'NA') FOR field IN raw] AS fields,
           CASE {type_mismatch_cases} END AS bad_column,
           CASE WHEN coalesce(trim(line, {_WHITE_SPACE}), '') = '' THEN 'blank'
                WHEN trim(ltrim(raw[1], chr(65279)), {_TRIM_CHARS}) = 'datetime' THEN 'header'
                WHEN len(raw) <> {num_fields} THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM {table}
    """


PARSED_TRAINING_LINES = _parsed_lines("rental_lines", 12)

_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{i}] AS {type_name}) AS {name}"
    for i, (name, type_name) in enumerate(_FIELD_TYPES.items(), 1)
)

TRAINING_RECORDS = f"SELECT line_id, {_TYPED_FIELDS} FROM ({PARSED_TRAINING_LINES}) WHERE reason IS NULL"

REJECTED_LINES = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, line_id, file_name, line_no, reason,
           CASE WHEN reason = 'bad_value' THEN bad_column END AS bad_column
    FROM ({_parsed_lines(table, num_fields)})
    WHERE reason IS NOT NULL
    """ for table, num_fields in (("rental_lines", 12), ("scoring_lines", 9)))

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS field
    FROM ({PARSED_TRAINING_LINES})
    WHERE reason IS NULL OR reason = 'bad_value'
)
SELECT file_name, column_no, count(field) AS n_values, count(*) - count(field) AS n_missing,
       CASE count(field)
            WHEN 0 THEN 'empty'
            WHEN count(*) FILTER ({_matches_type("field", "BIGINT")}) THEN 'bigint'
            WHEN count(*) FILTER ({_matches_type("field", "DOUBLE")}) THEN 'double'
            WHEN count(*) FILTER ({_matches_type("field", "TIMESTAMP")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_name, column_no
"""

LATEST_HOURS = """
SELECT * FROM rental_hours
WHERE datetime IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
"""
