"""Test selection of the distinct binned feature vectors (cells) that an ensemble must score."""

from ridecast.models import ensembles
from ridecast.operators.binning import CELL, Binning
from ridecast.operators.folds import Folds
from ridecast.operators.recipe import Recipe, nominal, numeric


def test_excludes_invalid_rows_without_recomputing_bins(spark, monkeypatch):
    rows = [
        (1, 0.5, "a"),
        (2, 0.7, "a"),
        (3, 2.0, "b"),
        (4, None, "a"),
        (5, float("inf"), "a"),
        (6, 0.5, "c"),
    ]
    input_df = Folds(2).assign(
        spark.createDataFrame(rows, "row_id bigint, price double, town string")
    )
    binning = Binning(
        Recipe([nominal("town", levels=("a", "b")), numeric("price")]), {"price": [1.0]}
    )
    query_plans = []
    original_checkpoint = ensembles.checkpoint

    def checkpoint_spy(df):
        query_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(ensembles, "checkpoint", checkpoint_spy)
    cells = ensembles.build_scoring_cells(binning.with_cell(input_df))
    assert {tuple(row[CELL]) for row in cells.collect()} == {(0, 0), (1, 1)}
    assert len(query_plans) == 1 and "Filter" not in query_plans[0]
