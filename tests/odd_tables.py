"""Edge-case rows to add to the sample tables. All of them, including the corrupted lines, are synthetic test data."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TABLE_NAMES = (
    "rental_hours",
    "scoring_hours",
    "rental_lines",
    "scoring_lines",
    "candidate_predictions",
    "candidates",
)
FILES_PER_TABLE = 3
FIRST_ID = 2**40

DEFAULT_HOUR_ROW = {
    "area_id": 1,
    "station_id": 7,
    "datetime": datetime(2024, 5, 6, 8),
    "season": 2,
    "holiday": 0,
    "workingday": 1,
    "weather": 1,
    "temp": 18.5,
    "atemp": 20.25,
    "humidity": 55.0,
    "windspeed": 12.0,
    "casual": 30,
    "registered": 400,
    "count": 430,
}

# Each entry overrides fields of DEFAULT_HOUR_ROW.
EDGE_CASE_HOURS = [
    {},
    {},
    {"count": None, "temp": None},
    {"station_id": 8, **dict.fromkeys(list(DEFAULT_HOUR_ROW)[2:])},
    {"temp": math.nan},
    {"atemp": math.inf},
    {"windspeed": -math.inf},
    {"temp": -0.5, "atemp": -0.0, "count": -1},
    {"temp": -0.0, "count": 0, "casual": 0, "registered": 0},
    {"count": -900},
    {"season": -7, "weather": 2**31 - 1},
    {"workingday": 2**31 - 1, "holiday": -1},
    {"casual": 2**63 - 1, "registered": 2**63 - 1, "humidity": None},
    {
        "datetime": datetime(2024, 3, 10, 2, 30),
        "season": 1,
        "workingday": 0,
        "count": 9,
    },
    {"datetime": datetime(2023, 11, 5, 1), "season": 4, "workingday": 0, "count": 21},
    {"datetime": datetime(2024, 5, 6, 8, 0, 0, 1)},
    {"datetime": datetime(2024, 5, 6, 23, 59, 59, 999999), "count": 60},
    {"area_id": -(2**40), "station_id": 9},
]
EDGE_CASE_SCORING_HOURS = [
    {"datetime": datetime(1969, 12, 31, 23, 59, 59, 500000), "temp": None},
    {"area_id": 2**41},
]

# The first nine fields of each CSV line; labelled lines have three count fields appended.
EDGE_CASE_LINES = [
    "2024-03-10 02:30:00,1,0,0,1,5,4.,.5,1E1",
    ' " 2024-05-06 08:00:00" ,"2", +0 ,\t01,NA,"",-1.5e-1,+50,"NA"',
    ",,,,,,,,",
    "\ufeff2024-05-06 08:00:00,2,0,1,1,18,20,55,12",
    '\ufeff"datetime",season',
    "2023-02-29 08:00:00,2,0,1,1,18,20,55,12",
    "2024-05-06 24:00:00,2,0,1,1,18,20,55,12",
    "2024-05-06 08:00:60,2,0,1,1,18,20,55,12",
    "2024-5-6 08:00:00,2,0,1,1,18,20,55,12",
    "2024-05-06T08:00:00,2,0,1,1,18,20,55,12",
    "2024-05-06 08:00:00,2147483648,0,1,1,18,20,55,12",
    "2024-05-06 08:00:00,2,0.0,1,1,18,20,55,12",
    "2024-05-06 08:00:00,2,0,١,1,18,20,55,12",
    "2024-05-06 08:00:00,2,0,1,99999999999999999999,18,20,55,12",
    "2024-05-06 08:00:00,2,0,1,1,NaN,20,55,12",
    "2024-05-06 08:00:00,2,0,1,1,18,20d,55,12",
    '2024-05-06 08:00:00,2,0,1,1,18,20,"5,5",12',
    '2024-05-06 08:00:00,2,0,1,1,"18,20,55,12',
    '"a",' * 30_000,
]


def write(sample_dir: Path, folder: Path) -> None:
    """Copy the sample tables to ``folder``, with the edge-case rows shuffled in."""
    tables = {
        name: pq.read_table(sample_dir / f"{name}.parquet") for name in TABLE_NAMES
    }
    rows_to_duplicate = tables["candidate_predictions"].slice(0, 1).to_pylist()
    edge_case_rows = {
        "rental_hours": hours(EDGE_CASE_HOURS),
        "scoring_hours": hours(EDGE_CASE_HOURS + EDGE_CASE_SCORING_HOURS),
        "rental_lines": _make_line_rows(
            [None, " \t\r", *(f"{line},1,9,10" for line in EDGE_CASE_LINES)]
        ),
        "scoring_lines": _make_line_rows([None, "", *EDGE_CASE_LINES]),
        "candidate_predictions": [
            *rows_to_duplicate * (tables["candidate_predictions"].num_rows // 2),
            {"row_id": -1, "candidate_id": 1, "fold": 3, "prediction": 1.0},
            {"row_id": -1, "candidate_id": 99, "fold": 3, "prediction": 1.0},
            {"row_id": FIRST_ID, "candidate_id": 1, "fold": 77, "prediction": 6.0},
            {"row_id": FIRST_ID, "candidate_id": 4, "fold": 5, "prediction": math.inf},
        ],
        "candidates": [{"candidate_id": -5, "family": "OLS"}],
    }
    for name, table in tables.items():
        write_shuffled(
            pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows[name], table.schema)]
            ),
            folder,
            name,
        )


def write_shuffled(table: pa.Table, folder: Path, name: str) -> None:
    (folder / f"{name}.parquet").mkdir(parents=True)
    permutation = np.random.default_rng(0).permutation(table.num_rows)
    for part_index, row_indices in enumerate(
        np.array_split(permutation, FILES_PER_TABLE)
    ):
        pq.write_table(
            table.take(row_indices),
            folder / f"{name}.parquet" / f"part-{part_index}.parquet",
        )


def hours(row_overrides: list[dict]) -> list[dict]:
    return [
        {"row_id": FIRST_ID + i, **DEFAULT_HOUR_ROW, **overrides}
        for i, overrides in enumerate(row_overrides)
    ]


def _make_line_rows(lines: list[str | None]) -> list[dict]:
    return [
        {
            "line_id": FIRST_ID + i,
            "file_name": f"odd-{i}.csv",
            "line_no": 1,
            "line": line,
        }
        for i, line in enumerate(lines)
    ]
