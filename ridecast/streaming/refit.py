"""Incremental elastic net fitting in a single pass over a stream of labelled rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from ridecast.models import solvers
from ridecast.models.coefficients import INTERCEPT
from ridecast.models.linear import ElasticNet
from ridecast.operators.moments import (
    cell_sums,
    encode_rows,
    can_collect_cells,
    moments_from_cells,
)
from ridecast.sources.tables import create_local_dataframe, read_or_empty, write_table
from ridecast.streaming.batches import run_available_now

COEFFICIENTS_SCHEMA = "term string, estimate double, n bigint"


def refit_on_stream(regressor: ElasticNet, stream: DataFrame, folder: str) -> DataFrame:
    """After each batch, overwrite ``<folder>/coefficients`` with the exact fit on the ``n`` rows seen so far.

    The streaming state holds sums for each combination of category levels, so its size is bounded by the recipe,
    which must declare all levels.
    """
    settings = regressor.settings
    path = posixpath.join(folder, "coefficients")
    recipe = settings.recipe
    if any(
        category.levels is None for category in recipe.categories
    ) or not can_collect_cells(recipe, folds=1):
        raise ValueError(
            "a streaming fit needs a recipe with few numbers and few, declared category levels"
        )

    def update_coefficients(cells: DataFrame, batch_id: int) -> None:
        moments = moments_from_cells(cells.toArrow(), recipe).select(recipe.contrasts)
        if moments.n:
            (coefs,) = solvers.elastic_net(
                moments, [(settings.penalty, settings.mixture)]
            )
            rows = (
                (term, value, int(moments.n))
                for term, value in zip([INTERCEPT, *recipe.contrast_names], coefs)
            )
            write_table(
                create_local_dataframe(
                    stream.sparkSession, rows, COEFFICIENTS_SCHEMA
                ).coalesce(1),
                path,
            )

    sums = cell_sums(
        encode_rows(regressor.study(stream).data.rows, recipe, settings.label_col),
        recipe,
    )
    run_available_now(
        sums.writeStream.outputMode("complete").foreachBatch(update_coefficients),
        folder,
    )
    return read_or_empty(stream.sparkSession, path, COEFFICIENTS_SCHEMA)
