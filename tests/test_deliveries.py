"""Tests for CSV input and output and the command-line interface."""

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ridecast import cli
from ridecast.operators.records import parse_lines
from ridecast.plans import deliveries, ingest, ingest_sql
from ridecast.plans.tables import RENTAL_LINES, TRAINING_FIELDS
from ridecast.registry import all_jobs
from ridecast.sources.csv import read_csv, write_csv
from ridecast.sources.tables import create_local_dataframe
from tests import brute_force as bf
from tests.helpers import (
    collect_sorted,
    physical_plan,
    read_csv_folder,
    session_settings,
)

SCORING_COLUMNS = [
    "datetime",
    "season",
    "holiday",
    "workingday",
    "weather",
    *bf.WEATHER_FEATURES,
]


@pytest.fixture(scope="module")
def rejected(duck):
    return duck.sql(ingest_sql.REJECTED_LINES).df()


@pytest.fixture(scope="module")
def scoring_records(duck, rejected):
    """Return the parseable scoring lines as typed records indexed by line ID."""
    lines = (
        duck.sql("SELECT line_id, line FROM scoring_lines ORDER BY line_id")
        .df()
        .set_index("line_id")["line"]
    )
    valid_lines = lines.drop(rejected.query("source == 'scoring_lines'")["line_id"])
    fields = valid_lines.str.split(",", expand=True).set_axis(SCORING_COLUMNS, axis=1)
    trimmed = fields.map(lambda text: text.strip(' \t\r"'))
    dtypes = {**dict.fromkeys(SCORING_COLUMNS, float), "datetime": "datetime64[us]"}
    return trimmed.mask(trimmed.isin(["", "NA"])).astype(dtypes)


@pytest.fixture(scope="module")
def expected_counts(duck, scoring_records):
    train = bf.training(
        duck.sql(ingest_sql.TRAINING_RECORDS).df(), bf.HOURLY_TREND_FEATURES
    )
    return np.exp(
        bf.forecast(
            train, scoring_records, bf.HOURLY_TREND_FEATURES, np.log(train["count"])
        )
    )


@pytest.fixture(scope="module")
def csv_folders(duck, tmp_path_factory):
    """Rebuild the training and scoring CSV files from the archived lines and return their directories."""
    csv_dirs = []
    for name in ("rental_lines", "scoring_lines"):
        csv_dir = tmp_path_factory.mktemp(name)
        files = duck.sql(
            f"SELECT min(line_id), list(line ORDER BY line_id) FROM {name} GROUP BY file_name"
        )
        for first_id, lines in files.fetchall():
            (csv_dir / f"{first_id:020}.csv").write_bytes(
                "".join(f"{line or ''}\n" for line in ["", *lines]).encode()
            )
        csv_dirs.append(str(csv_dir))
    return csv_dirs


def test_forecast_from_archived_lines_preserves_order(
    spark, data_dir, expected_counts, tmp_path
):
    result = collect_sorted(
        deliveries.forecast_from_csv(spark, data_dir, str(tmp_path)), "record_no"
    )
    assert list(result["record_no"]) == list(range(1, len(expected_counts) + 1))
    assert_allclose(result["count"], expected_counts, rtol=1e-7)
    assert_allclose(
        read_csv_folder(tmp_path / "forecast_from_csv" / "forecast")["count"],
        expected_counts,
        rtol=1e-7,
    )


def test_forecast_from_split_files_preserves_order(
    spark, duck, csv_folders, rejected, expected_counts, tmp_path
):
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        _, *skipped_counts = deliveries.forecast_files(
            spark, *csv_folders, str(tmp_path)
        )
    assert_allclose(
        read_csv_folder(tmp_path / "forecast")["count"], expected_counts, rtol=1e-7
    )
    for name, count in zip(("rental_lines", "scoring_lines"), skipped_counts):
        ((blank_first_lines,),) = duck.sql(
            f"SELECT count(DISTINCT file_name) FROM {name}"
        ).fetchall()
        assert count == (rejected["source"] == name).sum() + blank_first_lines


def test_tuned_model_produces_ordered_forecast_from_csv(
    spark, duck, csv_folders, scoring_records, tmp_path
):
    models = ["tuned_elastic_net", "poisson", "ols_components"]
    forecast_df = deliveries.forecast_files_by_model(
        spark, *csv_folders, str(tmp_path), models
    ).forecast
    by_model = dict(list(collect_sorted(forecast_df, "record_no").groupby("model")))
    for name, result in by_model.items():
        assert list(result["record_no"]) == list(range(1, len(scoring_records) + 1))
        assert set(result["cv_rmse"].notna()) == {name.startswith("tuned")}
        assert_allclose(
            read_csv_folder(tmp_path / name / "forecast")["count"], result["count"]
        )

    history = duck.sql(ingest_sql.TRAINING_RECORDS).df()
    best = (
        pd.read_parquet(tmp_path / models[0] / "metrics")
        .query("metric == 'rmse'")
        .sort_values("mean")
        .iloc[0]
    )
    train = bf.training(history, bf.INTERACTION_FEATURES)
    tuned = by_model[models[0]]
    params = {"penalty": best["penalty"], "mixture": best["mixture"]}
    expected = bf.forecast(
        train,
        scoring_records,
        bf.INTERACTION_FEATURES,
        np.log(train["count"]),
        bf.elastic_net,
        **params,
    )
    assert_allclose(tuned["count"], np.exp(expected), rtol=1e-3)
    for row in tuned.dropna(subset="datetime").itertuples():
        lines = Path(row.file_name.removeprefix("file:")).read_bytes().split(b"\n")
        assert row.datetime.encode() in lines[row.line_no - 1]


@pytest.mark.slow
def test_default_models_correlate_with_hourly_baseline(
    spark, data_dir, duck, scoring_records
):
    result = collect_sorted(
        deliveries.forecast_models_from_csv(spark, data_dir), "record_no"
    )
    train = bf.training(duck.sql(ingest_sql.TRAINING_RECORDS).df(), bf.TREE_FEATURES)
    baseline = pd.Series(
        bf.predict_hourly_baseline(train, bf.predictors(scoring_records))
    )
    assert result["cv_rmse"].max() < 0.6 * np.log(train["count"]).std()
    for name in ("tuned_tree", "bart"):
        model_forecast = result[result["model"] == name].reset_index()
        assert list(model_forecast["line_id"]) == list(scoring_records.index)
        assert np.log(model_forecast["count"]).corr(baseline) > 0.8


def test_scoring_assigns_status_per_line_and_reruns_without_history(
    spark, data_dir, duck, scoring_records, tmp_path
):
    shutil.copytree(
        f"{data_dir}/scoring_lines.parquet",
        tmp_path / "later" / "scoring_lines.parquet",
    )
    shutil.copytree(tmp_path / "later", tmp_path / "first")
    daytime_hours = duck.sql("SELECT * FROM rental_hours WHERE hour(datetime) > 3")
    daytime_hours.write_parquet(str(tmp_path / "first" / "rental_hours.parquet"))
    train = bf.training(daytime_hours.df(), bf.HOURLY_TREND_FEATURES)
    counts = np.exp(
        bf.forecast(
            train, scoring_records, bf.HOURLY_TREND_FEATURES, np.log(train["count"])
        )
    )
    is_valid = (
        bf.predictors(scoring_records)[bf.HOURLY_TREND_FEATURES].notna().all(axis=1)
    )
    status = pd.Series(
        np.select(
            [~is_valid, np.isnan(counts)], ["invalid", "untrained_level"], "scored"
        ),
        is_valid.index,
    )

    for subdir in ("first", "later"):
        result = collect_sorted(
            deliveries.score_new_files(spark, str(tmp_path / subdir), str(tmp_path))
        ).set_index("line_id")
        assert result["status"].nunique() == 4
        assert list(result["status"]) == list(
            status.reindex(result.index, fill_value="unreadable")
        )
        assert_allclose(
            result["count"],
            pd.Series(counts, is_valid.index).reindex(result.index),
            rtol=1e-7,
        )


def test_load_quarantines_rejected_lines(spark, data_dir, rejected, tmp_path):
    ingest.load_training_csv(spark, data_dir, str(tmp_path))
    expected = (
        rejected.query("source == 'rental_lines'")
        .drop(columns="source")
        .sort_values("line_id")
    )
    quarantine = pd.read_parquet(
        tmp_path / "load_training_csv" / "quarantine"
    ).sort_values("line_id")
    assert (
        quarantine[list(expected)].fillna("").values.tolist()
        == expected.fillna("").values.tolist()
    )


@pytest.mark.parametrize("declared", [True, False])
def test_csv_round_trip(spark, tmp_path, declared):
    schema = "id int, at timestamp_ntz, share double, note string"
    rows = [
        (1, datetime(2024, 3, 10, 2, 30), 0.1 + 0.2, 'a "quoted", word'),
        (2, None, None, None),
    ]
    write_csv(create_local_dataframe(spark, rows, schema), str(tmp_path / "table"))
    assert (
        sorted(
            read_csv(
                spark, str(tmp_path / "table"), schema if declared else None
            ).collect()
        )
        == rows
    )


def test_cli_list_run_and_forecast_commands(
    spark, data_dir, csv_folders, expected_counts, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )

    cli.main(
        [
            "run",
            "weather_row_counts",
            "--data",
            data_dir,
            "--result",
            str(tmp_path / "counts"),
        ]
    )
    assert "Sunny" in set(pd.read_parquet(tmp_path / "counts")["weather_label"])
    with pytest.raises(SystemExit, match="--output does not apply"):
        cli.main(
            ["run", "weather_row_counts", "--data", data_dir, "--output", str(tmp_path)]
        )

    with pytest.raises(SystemExit, match="needs --output"):
        cli.main(["run", "forecast_ridge", "--data", data_dir])

    cli.main(["forecast", *csv_folders, str(tmp_path), "--model", "ols_hourly"])
    assert_allclose(
        read_csv_folder(tmp_path / "ols_hourly" / "forecast")["count"],
        expected_counts,
        rtol=1e-7,
    )
    cli.main(["forecast", *csv_folders, str(tmp_path)])
    assert_allclose(
        read_csv_folder(tmp_path / "forecast")["count"], expected_counts, rtol=1e-7
    )
    assert (tmp_path / "counts").exists()


def test_cli_forecasts_arbitrary_table(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path = f"{sample_dir}/part.parquet"
    column_args = ["--id", "p_partkey", "--outcome", "p_size", "--ignore", "p_name"]
    cli.main(["table", path, path, str(tmp_path), *column_args])
    written = read_csv_folder(tmp_path / "forecast")
    assert (
        sorted(written["id"]) == sorted(pd.read_parquet(path)["p_partkey"])
        and (written["forecast"] > 0).all()
    )


def test_parsed_lines_are_stored_losslessly_and_support_column_pruning(spark, data_dir):
    stored_df = deliveries._read_with_lineage(
        spark, RENTAL_LINES.path(data_dir), TRAINING_FIELDS
    )
    parsed_df = parse_lines(RENTAL_LINES.read(spark, data_dir), TRAINING_FIELDS).drop(
        "line", "bad_column"
    )
    assert stored_df.dtypes == parsed_df.dtypes
    assert sorted(stored_df.toJSON().collect()) == sorted(parsed_df.toJSON().collect())
    assert "ReadSchema: struct<temp:double>" in physical_plan(stored_df.select("temp"))
