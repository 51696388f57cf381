"""Command-line interface to list jobs, run a job, or forecast directly from CSV files or any table."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
from collections.abc import Sequence
from datetime import date

from ridecast.plans.catalog import forecasters
from ridecast.plans.custom import forecast_table
from ridecast.plans.deliveries import forecast_files, forecast_files_by_model
from ridecast.plans.families import grid_searches
from ridecast.plans.output import FORECAST_FOLDER
from ridecast.registry import all_jobs
from ridecast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ridecast", description="Forecast hourly rentals on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_command
    )

    run = subparsers.add_parser("run", help="run a job on a folder of tables")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        help="the folder that holds the tables, each as <name>.parquet",
    )
    run.add_argument(
        "--output",
        help="the job keeps its files in <output>/<job>; a rerun replaces or resumes them",
    )
    run.add_argument(
        "--result",
        help="store the returned rows as a new Parquet table, instead of showing some",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="for a streaming job, the most input files in a micro-batch",
    )
    run.add_argument(
        "--family",
        choices=grid_searches(),
        help="for a candidate log, the family whose grid is logged",
    )
    run.add_argument(
        "--month",
        type=_parse_month,
        metavar="YYYY-MM",
        help="for a backfill, the only month to rebuild",
    )
    run.add_argument(
        "--coverage",
        type=float,
        help="for a forecast with ranges, the share of counts that they hold",
    )
    run.set_defaults(command=_run_command)

    forecast = subparsers.add_parser(
        "forecast", help="fit models on CSV files and write CSV forecasts"
    )
    forecast.add_argument(
        "training", help="labelled CSV files: a file, a folder or a glob"
    )
    forecast.add_argument("scoring", help="unlabelled CSV files")
    forecast.add_argument("output", help="the forecast replaces <output>/forecast")
    forecast.add_argument(
        "--model",
        action="append",
        choices=forecasters(),
        help="use this instead of the main model, and write <output>/<model>/forecast; may be given several times",
    )
    forecast.set_defaults(command=_forecast_command)

    table = subparsers.add_parser(
        "table",
        help="forecast a positive column of any Parquet table from all its others",
    )
    table.add_argument("labelled", help="the table to learn from")
    table.add_argument("scoring", help="the table to forecast")
    table.add_argument("output", help="the forecast replaces <output>/forecast")
    table.add_argument("--id", required=True, help="the column that names a row")
    table.add_argument("--outcome", required=True, help="the column to forecast")
    table.add_argument(
        "--ignore",
        action="append",
        default=[],
        help="no predictor; may be given several times",
    )
    table.set_defaults(command=_table)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridecast").setLevel(logging.INFO)
    options.command(options)


def _list_command(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0].replace("``", "")
        for name, job in all_jobs().items()
    }
    print("\n".join(f"{name:30}{summary}" for name, summary in summaries.items()))


def _run_command(options: argparse.Namespace) -> None:
    job, job_kwargs = all_jobs()[options.job], {}
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters and options.output is None:
        raise SystemExit(f"ridecast: {options.job} writes files, so it needs --output")
    for flag, parameter, value in (
        ("--output", "output_dir", options.output),
        ("--files-per-batch", "files_per_batch", options.files_per_batch),
        ("--family", "family", options.family),
        ("--month", "month", options.month),
        ("--coverage", "coverage", options.coverage),
    ):
        if value is not None:
            if parameter not in parameters:
                raise SystemExit(f"ridecast: {flag} does not apply to {options.job}")
            job_kwargs[parameter] = value
    result = job(build_session(options.master), options.data, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)


def _forecast_command(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    paths = (options.training, options.scoring, options.output)
    if options.model:
        forecast_files_by_model(spark, *paths, options.model)
    else:
        forecast_files(spark, *paths)


def _table(options: argparse.Namespace) -> None:
    tables = map(
        build_session(options.master).read.parquet, (options.labelled, options.scoring)
    )
    path = posixpath.join(options.output, FORECAST_FOLDER)
    forecast_table(*tables, options.id, options.outcome, options.ignore, path)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
