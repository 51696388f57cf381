"""Tests for column expressions and feature recipes on small in-memory DataFrames."""

import math
from datetime import datetime

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from ridecast.functions import calendar, metrics, sql, targets
from ridecast.functions.categories import label_category
from ridecast.operators.encoding import DesignMatrix, LevelIndexer
from ridecast.operators.recipe import MAX_LEVELS, Recipe, nominal, numeric
from ridecast.sources.tables import create_local_dataframe


@pytest.fixture
def table(spark):
    return lambda values, data_type: create_local_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    )


def collect_column(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_calendar_fields_use_wall_clock_time(table):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    timestamps_df = table(
        [datetime(2011, 1, 2), in_dst_gap, before_epoch, None], "timestamp_ntz"
    )
    expected_strings = [
        "2011-01-02 00:00:00",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        None,
    ]
    assert (
        collect_column(timestamps_df, calendar.format_timestamp("x"))
        == expected_strings
    )
    assert collect_column(timestamps_df, calendar.weekday_name("x")) == [
        "Sun",
        "Sun",
        "Wed",
        None,
    ]
    assert collect_column(timestamps_df, calendar.epoch_seconds("x")) == [
        1293926400,
        1710037800,
        -1,
        None,
    ]
    assert collect_column(timestamps_df, calendar.is_full_hour("x")) == [
        True,
        False,
        False,
        None,
    ]


def test_labels_map_by_code_and_merge_level_preserves_null(table):
    codes_df = table([3, 4, 9, None], "int")
    assert collect_column(codes_df, F.expr(sql.merge_level("x", 4, into=3))) == [
        3,
        3,
        9,
        None,
    ]
    assert collect_column(codes_df, label_category("x", {1: "Spring", 3: "Fall"})) == [
        "Fall",
        None,
        None,
        None,
    ]


def test_target_transforms(table):
    counts_df = table([-2, 0, 3, None], "bigint")
    assert collect_column(counts_df, targets.clamp_nonnegative(F.col("x"))) == [
        0,
        0,
        3,
        None,
    ]
    assert collect_column(counts_df, targets.log_target("x")) == pytest.approx(
        [None, None, math.log(3), None]
    )
    assert collect_column(counts_df, targets.log_target("x", 5.0)) == pytest.approx(
        [None, math.log(5), math.log(8), None]
    )


@pytest.mark.parametrize(
    "value",
    ["it's a \\ `test` ${x}", 1e-300, -0.1, -(2**63), True, None, [[1.5, None], [2.0]]],
)
def test_sql_literal_round_trip(spark, value):
    assert collect_column(spark.range(1), F.expr(sql.literal(value))) == [value]


def test_rsq_is_squared_correlation_and_null_for_constant(spark):
    df = spark.range(1, 5).selectExpr(
        "id AS y", "id * 2 AS doubled", "0.1D AS constant"
    )
    assert df.agg(*metrics.error_metrics("y", "doubled")).first() == pytest.approx(
        (4, math.sqrt(7.5), 2.5, 1.0)
    )
    assert df.agg(metrics.rsq("y", "constant")).first() == (None,)


def test_levels_sort_by_value_with_first_as_baseline(table):
    hours_df = table([10, 2, 0, None, 2], "int")
    recipe = Recipe([nominal("x")])
    assert DesignMatrix(recipe).fit(hours_df).output_cols == ["x_2", "x_10"]
    assert collect_column(
        LevelIndexer(recipe).fit(hours_df).transform(table([10, 3, 0], "int")), "x_no"
    ) == [2, None, 0]


@pytest.mark.parametrize(
    ("training", "new", "scaled"), [([1, 2, 3], 4, 2), ([0.1] * 3, 0.1, 0), ([5], 7, 2)]
)
def test_scaling_uses_training_statistics(table, training, new, scaled):
    model = DesignMatrix(Recipe([numeric("x")])).fit(table(training, "double"))
    assert collect_column(model.transform(table([new], "double")), "x") == [scaled]


def test_recipe_inferred_from_schema_works_in_mllib_pipeline(shop_table, tmp_path):
    df = shop_table.selectExpr(
        "*", "timestamp_seconds(row_id * 9999) AS `sold at`", "shelf > 2 AS high"
    )
    recipe = Recipe.from_columns(
        df, exclude=["row_id", "signal", "label"], categories=["promoted"]
    )
    assert recipe.numbers.names == ["price", "shelf", "sold at"]
    assert recipe.categories.names == ["town", "promoted", "high"]

    assembler = VectorAssembler(
        inputCols=recipe.learn_levels(df).contrast_names, outputCol="features"
    )
    Pipeline(stages=[DesignMatrix(recipe), assembler, LinearRegression()]).fit(df).save(
        str(tmp_path / "model")
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert scored_df.agg(metrics.rsq("label", "prediction")).first()[0] > 0.4


def test_recipe_rejects_high_cardinality_categories_and_duplicate_names(spark):
    with pytest.raises(ValueError, match="more than"):
        Recipe([nominal("id")]).learn_levels(spark.range(MAX_LEVELS + 1))
    with pytest.raises(ValueError, match="repeat"):
        Recipe([numeric("x"), nominal("x")])
