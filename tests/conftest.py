"""Shared fixtures for the Spark session and the test input tables."""

import os
from pathlib import Path

import duckdb
import pytest

from ridecast.session import build_session
from ridecast.sources.tables import write_table
from tests import odd_tables, shops

SPARK_CONF = {
    "spark.driver.memory": "4g",
    # Test queries are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    # Small inputs should still be spread over several partitions.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Wall-clock timestamps must be preserved in a time zone with daylight saving time.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session(
        "local[*,2]",
        {**SPARK_CONF, "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory):
    """Path to the sample tables with edge-case rows added, each shuffled and split into three files."""
    folder = tmp_path_factory.mktemp("tables")
    odd_tables.write(Path(sample_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def duck(data_dir):
    """A DuckDB connection with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in odd_tables.TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet/*.parquet").create_view(
                name
            )
        yield connection


@pytest.fixture(scope="session")
def history(duck):
    return duck.sql("SELECT * FROM rental_hours ORDER BY row_id").df()


@pytest.fixture(scope="session")
def upcoming(duck):
    return duck.sql("SELECT * FROM scoring_hours ORDER BY row_id").df()


@pytest.fixture(scope="session")
def shop_rows():
    return shops.sales()


@pytest.fixture(scope="session")
def shop_table(spark, shop_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shops") / "sales")
    return write_table(shops.to_spark(spark, shop_rows).repartition(3), path)
