"""Tests for crash recovery in streaming jobs, upserts and grid searches."""

import contextlib
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from ridecast.models.linear import ElasticNet
from ridecast.operators.folds import Folds
from ridecast.plans import ingest, ingest_sql
from ridecast.sources.keyed_table import KeyedTable
from ridecast.sources.tables import create_local_dataframe
from ridecast.streaming import jobs, jobs_sql
from ridecast.streaming.monitoring import monitor_errors
from ridecast.tuning.grids import regular_grid
from ridecast.tuning.resumable import resumable_fold_metrics
from tests import brute_force as bf
from tests import shops
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextlib.contextmanager
def counting_writes(stop_after: int | None = None):
    """Record the path of each Parquet write, and simulate a crash after ``stop_after`` writes if set."""
    original_write = DataFrameWriter.parquet
    paths = []

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        paths.append(path)
        if len(paths) == stop_after:
            raise SimulatedCrash("stopped on purpose")

    expectation = (
        pytest.raises((SimulatedCrash, StreamingQueryException), match="on purpose")
        if stop_after
        else None
    )
    with pytest.MonkeyPatch.context() as patch, expectation or contextlib.nullcontext():
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield paths


def main_forecast(history, upcoming):
    train = bf.training(history, bf.HOURLY_TREND_FEATURES)
    return np.exp(
        bf.forecast(train, upcoming, bf.HOURLY_TREND_FEATURES, np.log(train["count"]))
    )


def crash_and_resume(job, spark, data_dir, output_dir, writes):
    with counting_writes(stop_after=writes):
        job(spark, data_dir, str(output_dir), files_per_batch=1)
    return job(spark, data_dir, str(output_dir), files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "statement", "writes"),
    [
        (jobs.stream_csv_ingest, jobs_sql.FILE_TOTALS, 6),
        (jobs.stream_daily_demand, jobs_sql.DAILY_DEMAND, 3),
        (jobs.stream_candidate_metrics, jobs_sql.CANDIDATE_METRICS, 5),
    ],
    ids=["ingest", "daily", "metrics"],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, data_dir, duck, tmp_path, job, statement, writes
):
    assert_matches_sql(
        crash_and_resume(job, spark, data_dir, tmp_path, writes), duck, statement
    )
    with counting_writes() as paths:
        assert_matches_sql(job(spark, data_dir, str(tmp_path)), duck, statement)
    assert not paths


def test_ingested_records_are_appended_exactly_once(spark, data_dir, duck, tmp_path):
    totals_df = crash_and_resume(
        jobs.stream_csv_ingest, spark, data_dir, tmp_path, writes=4
    )
    output_dir = tmp_path / "stream_csv_ingest"
    records_df, quarantine_df = (
        spark.read.parquet(str(output_dir / name)) for name in ("records", "quarantine")
    )
    assert_matches_sql(
        records_df.drop("file_name", "line_no", "batch"),
        duck,
        ingest_sql.TRAINING_RECORDS,
    )
    assert quarantine_df.count() == collect_sorted(totals_df)["skipped"].sum()


def test_streaming_ridge_matches_batch_fit(spark, data_dir, history, tmp_path):
    result = collect_sorted(
        crash_and_resume(jobs.stream_ridge_refit, spark, data_dir, tmp_path, writes=2)
    ).set_index("term")
    train = bf.training(history, bf.HOURLY_FEATURES)
    x = bf.encode(train, train, bf.HOURLY_FEATURES)
    expected = bf.elastic_net(x, np.log(train["count"]), 0.06053913, 0).in_own_units()
    assert len(result) == 41 and set(result["n"]) == {len(train)}
    assert_allclose(result["estimate"][["intercept", *x]], expected, rtol=1e-8)


def test_keeps_highest_row_id_regardless_of_arrival_order(
    spark, data_dir, history, upcoming, tmp_path
):
    result = collect_sorted(
        crash_and_resume(
            jobs.stream_latest_forecasts, spark, data_dir, tmp_path, writes=2
        ),
        "row_id",
    )
    scored = upcoming.assign(count=main_forecast(history, upcoming)).dropna(
        subset="datetime"
    )
    expected = scored.drop_duplicates(["station_id", "datetime"], keep="last")
    assert len(expected) < len(scored) and list(result["row_id"]) == list(
        expected["row_id"]
    )
    assert_allclose(result["count"], expected["count"], rtol=1e-7)


def test_new_files_are_scored_exactly_once_by_saved_model(
    spark, data_dir, history, upcoming, tmp_path
):
    input_dir = tmp_path / "inbox"
    shutil.copytree(
        f"{data_dir}/rental_hours.parquet", input_dir / "rental_hours.parquet"
    )
    (input_dir / "scoring_hours.parquet").mkdir()
    assert jobs.stream_forecasts(spark, str(input_dir), str(tmp_path)).isEmpty()
    for history_file in (input_dir / "rental_hours.parquet").iterdir():
        history_file.write_bytes(b"")
    for part_file in Path(data_dir, "scoring_hours.parquet").iterdir():
        shutil.copy(part_file, input_dir / "scoring_hours.parquet")
        result = jobs.stream_forecasts(spark, str(input_dir), str(tmp_path))
    assert_allclose(
        collect_sorted(result, "row_id")["count"],
        main_forecast(history, upcoming),
        rtol=1e-7,
    )


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_interrupted_merge_completes_on_rerun_with_different_batch_count(
    spark, data_dir, duck, tmp_path, writes
):
    with counting_writes(stop_after=writes):
        ingest.merge_resent_hours(spark, data_dir, str(tmp_path))
    merged_df = ingest.merge_resent_hours(spark, data_dir, str(tmp_path), batches=1)
    assert_matches_sql(merged_df, duck, ingest_sql.LATEST_HOURS)


def make_keyed_table(spark, table_dir):
    table = KeyedTable(
        spark,
        str(table_dir),
        StructType.fromDDL("key int, version int, value string"),
        ["key"],
        "version",
    )
    return table, lambda rows: table.upsert(
        create_local_dataframe(spark, rows, table.schema).coalesce(1)
    )


def list_parquet_files(root_dir) -> set[Path]:
    return set(Path(root_dir).rglob("*.parquet"))


def test_interrupted_compaction_loses_no_data(spark, tmp_path):
    table, upsert = make_keyed_table(spark, tmp_path)
    upsert([(1, 5, "kept"), (2, 1, "old"), (3, 1, "alone"), (11, 1, "far")])
    upsert([(1, 4, "stale"), (2, 2, None), (4, 1, "new")])
    existing_files = list_parquet_files(tmp_path)
    with counting_writes(stop_after=1):
        table.compact()
    for part_file in list_parquet_files(tmp_path) - existing_files:
        part_file.write_bytes(b"")

    expected = [
        (1, 5, "kept"),
        (2, 2, None),
        (3, 1, "alone"),
        (4, 1, "new"),
        (11, 1, "far"),
    ]
    assert sorted(table.read().collect()) == expected
    table.compact()
    assert sorted(table.read().collect()) == expected


def test_upsert_write_amplification_is_bounded(spark, tmp_path):
    table, upsert = make_keyed_table(spark, tmp_path)

    def upsert_and_count_written_rows(rows) -> int:
        existing_files = list_parquet_files(tmp_path)
        upsert(rows)
        return sum(
            pq.read_metadata(part_file).num_rows
            for part_file in list_parquet_files(tmp_path) - existing_files
        )

    batches = [
        [(key, 1, f"value {key**5}") for key in range(500 * n, 500 * n + 500)]
        for n in range(20)
    ]
    assert sum(map(upsert_and_count_written_rows, batches)) <= 3.5 * 10_000
    table.compact()
    assert upsert_and_count_written_rows([(7, 2, "late")]) == 1
    assert (
        table.read().count() == 10_000
        and table.read().where("key = 7").first().value == "late"
    )


def test_late_prediction_requires_only_state_and_latest_totals(spark, tmp_path):
    schema = "row_id bigint, candidate_id bigint, fold int, prediction double"
    labels_df = spark.range(100).selectExpr("id AS row_id", "double(id) AS label")
    input_dir = str(tmp_path / "log")
    output_dir = str(tmp_path / "errors")

    def process_batches(*batches):
        for rows in batches:
            create_local_dataframe(spark, rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        stream_df = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(input_dir)
        )
        return monitor_errors(stream_df, labels_df, "label", output_dir).first()

    assert (
        process_batches(
            *(
                [(row_id, 1, 0, row_id + 1.0) for row_id in range(start, 99, 5)]
                for start in range(5)
            )
        ).n
        == 99
    )
    for part_file in list_parquet_files(tmp_path) - list_parquet_files(
        f"{output_dir}/totals/batch=4"
    ):
        part_file.write_bytes(b"not readable any more")
    metrics = process_batches([(0, 1, 0, 1.0), (99, 1, 0, 110.0)])
    assert (metrics.n, metrics.mae) == (100, pytest.approx(1.1))


def test_grid_search_reuses_saved_results_only_for_matching_inputs(
    shop_table, tmp_path
):
    regressor = ElasticNet(shops.RECIPE)
    folds = Folds(3)
    grid = regular_grid(penalty=(0.001, 0.01, 0.1, 1.0, 10.0))
    default_kwargs = {
        "regressor": regressor,
        "df": shop_table,
        "folds": folds,
        "grid": grid,
    }

    def run_search(**overrides):
        return resumable_fold_metrics(
            **{**default_kwargs, **overrides}, folder=str(tmp_path), settings_per_step=2
        )

    with counting_writes(stop_after=2):
        run_search()
    with counting_writes() as paths:
        assert_same_rows(
            run_search().collect(),
            regressor.study(shop_table, folds).fold_metrics(grid).collect(),
        )
    assert len(paths) == 2

    cases = [
        ({"df": shop_table.repartition(2)}, 0),
        ({"grid": [*grid[:-1], {"penalty": 5.0}]}, 1),
        (
            {
                "df": shop_table.withColumn(
                    "label", F.expr("IF(row_id = -100, 0, label)")
                )
            },
            3,
        ),
        ({"regressor": ElasticNet(shops.RECIPE, mixture=1.0)}, 3),
        ({"folds": Folds(3, seed=1)}, 3),
    ]
    for overrides, expected_writes in cases:
        with counting_writes() as paths:
            run_search(**overrides)
        assert len(paths) == expected_writes
