"""Helpers for comparing query results, monitoring Spark jobs and injecting task failures."""

import contextlib
import math
import tempfile
import uuid
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ridecast.kernels.runner import Kernel
from ridecast.operators.folds import Folds

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<bigint>": "BIGINT[]",
    "array<double>": "DOUBLE[]",
}


def collect_sorted(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect a DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def held_out_values(regressor, table, grid=({},)):
    return np.stack(
        collect_sorted(regressor.study(table, Folds(3)).held_out(grid), "row_id")[
            "predictions"
        ]
    ).T


def fitted_values(regressor, table, grid=({},)):
    return np.stack(
        collect_sorted(regressor.study(table).fit(grid).predict_all(table), "row_id")[
            "predictions"
        ]
    ).T


def assert_same_rows(actual, expected, rel_tol=1e-9):
    """Assert that rows match in any order, comparing floats approximately and treating null as distinct from NaN."""
    actual, expected = (
        sorted(map(_flatten_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, rel_tol) for a, b in zip(actual_row, expected_row)
        )
        if not matches:
            pytest.fail(f"got {actual_row}, expected {expected_row}")


def assert_matches_sql(df: DataFrame, duckdb_conn, query: str):
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = duckdb_conn.sql(query)
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == list(
        zip(expected.columns, map(str, expected.types))
    )
    rows = expected.fetchall()
    assert rows
    assert_same_rows(df.collect(), rows)


def read_csv_folder(path) -> pd.DataFrame:
    """Read and concatenate all CSV part files in a directory, in filename order."""
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(Path(path).glob("part-*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextlib.contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the jobs run inside the context."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted by a test")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextlib.contextmanager
def kernel_calls(name: str):
    """Yield a list that records ``(data, items)`` for each call to the named kernel inside the context."""
    original_apply, calls = Kernel.apply, []

    def record_call(kernel, data, items, *args):
        if kernel.name == name:
            calls.append((data, items))
        return original_apply(kernel, data, items, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Kernel, "apply", record_call)
        yield calls


@contextlib.contextmanager
def losing_tasks(family: str):
    """Fail the first task of each kernel in ``family`` once, while the other tasks in its stage continue."""
    original_apply_sorted = Kernel.apply_sorted

    def fail_once(batches):
        context = TaskContext.get()
        if (
            context.partitionId() == 0
            and not (marker := Path(marker_dir, f"lost-{context.stageId()}")).exists()
        ):
            marker.touch()
            raise RuntimeError("lost on purpose")
        return batches

    def apply_with_failure(kernel, df):
        if kernel.name.startswith(family):
            df = df.mapInArrow(fail_once, df.schema)
        return original_apply_sorted(kernel, df)

    with tempfile.TemporaryDirectory() as marker_dir, pytest.MonkeyPatch.context() as patch:
        patch.setattr(Kernel, "apply_sorted", apply_with_failure)
        yield
        assert any(Path(marker_dir).iterdir())


def _flatten_row(row) -> list:
    return [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]


def _sort_key(row: list) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, rel_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
