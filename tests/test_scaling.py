"""Test query plans and settings that matter at cluster scale but do not affect results on small tables."""

import itertools
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ridecast.operators import blocks, joins
from ridecast.operators.ordering import covering_ranges
from ridecast.plans import candidates, exploration, features, forecasts
from ridecast.registry import all_jobs
from ridecast.sources import workspace
from ridecast.sources.keyed_table import latest_per_key
from tests import odd_tables
from tests.helpers import collect_sorted, physical_plan, session_settings

# Thresholds that make a few thousand rows count as a skewed partition.
TINY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

# Matches jobs that cannot produce a meaningful result without training rows.
REQUIRES_TRAINING_ROWS_PATTERN = (
    "tuned|path_selected|path_cv|bart|forest|boosting|network|_tree_|tree_grid|_stack|leaderboard"
    "|candidate_log|models_from_csv|importance|custom_model"
)


def final_plan(df):
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_ols_hourly,
        forecasts.forecast_elastic_nets,
        features.scoring_design_matrix,
    ],
)
def test_linear_scoring_avoids_shuffles_and_python_udfs(spark, data_dir, job):
    assert not re.search("Exchange|Python|Arrow", physical_plan(job(spark, data_dir)))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    assert "ReadSchema: struct<weather:int>" in physical_plan(
        exploration.weather_row_counts(spark, data_dir)
    )
    plan = physical_plan(candidates.candidate_fold_metrics(spark, data_dir))
    assert (
        "GreaterThan(count,0)" in plan
        and "ReadSchema: struct<row_id:bigint,count:bigint>" in plan
    )


def test_latest_per_key_uses_partial_aggregation(shop_table):
    plan = physical_plan(latest_per_key(shop_table, ["town"], "row_id"))
    assert "partial_max_by" in plan and "Window" not in plan


@pytest.mark.parametrize(
    ("limit", "join"),
    [(1_000_000, "BroadcastHashJoin"), (10, "SortMergeJoin(skew=true)")],
)
def test_join_lookup_uses_broadcast_or_skew_join_based_on_size(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", limit)
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, TINY_PARTITIONS_CONF):
        joined_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"], "left")
        assert join in final_plan(joined_df)
        assert joined_df.agg(F.count("*"), F.max("count")).first() == (60_000, 30_000)


@pytest.mark.parametrize(
    ("limit", "sizes"), [(100, [1] * 12), (6, [2] * 6), (2, [8, 4])]
)
def test_distribute_tasks_assigns_each_task_once_and_balances_partitions(
    spark, monkeypatch, limit, sizes
):
    monkeypatch.setattr(blocks, "MAX_PARTITIONS", limit)
    tasks_df = blocks.distribute_tasks(
        spark.range(3).selectExpr("int(id) AS number"), "number", 3, 4
    )
    rows = collect_sorted(
        tasks_df.withColumn("partition", F.spark_partition_id()), "number", "task"
    )
    assert list(zip(rows["number"], rows["task"])) == list(
        itertools.product(range(3), range(4))
    )
    assert list(rows["partition"].value_counts()) == sizes


def test_late_arriving_id_adds_narrow_range_filter_to_scan(spark, shop_table):
    batch = (
        spark.range(9000, 9500)
        .union(spark.range(-100, -99))
        .union(spark.range(2**62, 2**62 + 1))
        .toDF("row_id")
    )
    wide = covering_ranges(batch, "row_id")
    narrow = covering_ranges(batch.where("row_id < 9500"), "row_id", most=2)
    assert batch.where(~wide).isEmpty()
    assert list(collect_sorted(shop_table.where(narrow), "row_id")["row_id"]) == [
        -100,
        *range(9000, 9500, 7),
    ]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(row_id,-100)" in physical_plan(
        shop_table.where(narrow)
    )
    assert shop_table.where(covering_ranges(batch.limit(0), "row_id")).isEmpty()


def test_checkpoints_and_output_use_shared_directory(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert workspace.job_folder(spark, "job").startswith(root)
    assert root in spark.sparkContext.getCheckpointDir()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in (*odd_tables.TABLE_NAMES, "orders", "part"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("name", all_jobs())
def test_job_succeeds_or_raises_clear_error_on_empty_tables(spark, empty_dir, name):
    if re.search(REQUIRES_TRAINING_ROWS_PATTERN, name):
        with pytest.raises(ValueError, match="no training row|no setting has"):
            all_jobs()[name](spark, empty_dir)
    else:
        all_jobs()[name](spark, empty_dir).collect()
