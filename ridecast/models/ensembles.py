"""Shared Spark code for forests, boosting and BART: storing models as tables and scoring distinct cells.

A fitted ensemble is a table of shards whose partial predictions sum to the final prediction. It is never collected or
broadcast. Scoring co-partitions the input's distinct cells with the shards, then joins the sums back to the input rows.
"""

from __future__ import annotations

import functools
import itertools
import math
import posixpath
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.models.base import PREDICTIONS, RegressionModel, Regressor, ParamSets
from ridecast.models.training import NO_FOLD, TrainingSet
from ridecast.operators.binning import CELL, Binning, Cells
from ridecast.operators.blocks import (
    MAX_PARTITIONS,
    Arrays,
    iter_rows,
    serialize_arrays,
    deserialize_arrays,
)
from ridecast.operators.evaluation import require_predictions
from ridecast.operators.folds import FOLD
from ridecast.operators.joins import join_lookup
from ridecast.operators.matrices import matrix_to_lists
from ridecast.operators.stage import Setting
from ridecast.session import run_concurrently, get_core_count
from ridecast.sources.workspace import checkpoint

CELL_PREDICTION_SCHEMA = (
    f"{CELL} array<smallint>, {FOLD} int, {PREDICTIONS} array<double>"
)
SHARD_SCHEMA = "task int, piece binary"

# Use one slice per core, provided that each slice gets at least this many cells.
_MIN_SLICE_CELLS = 2**14
_MAX_SLICE_PREDICTIONS = 2**24

# A row group is read as one batch, and by default Parquet writes 100 shards to it before checking its size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


class EnsembleModel(RegressionModel):
    """A fitted ensemble. ``pieces`` holds the distributed model shards and is saved as a Parquet table."""

    cuts = Setting({}, "upper ends of the bins of each numeric predictor")
    outputs = Setting(1, "number of settings that were fitted")

    pieces: DataFrame

    @property
    def binning(self) -> Binning:
        return Binning(self.settings.recipe, self.settings.cuts)

    @abstractmethod
    def vote(self, cells: DataFrame) -> DataFrame:
        """Return one ``CELL_PREDICTION_SCHEMA`` row per row of :func:`build_scoring_cells`."""

    def predict_all(self, df: DataFrame) -> DataFrame:
        return _with_ensemble_predictions(df, {PREDICTIONS: self})

    def save_data(self, path: str) -> None:
        self.pieces.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            posixpath.join(path, "pieces")
        )

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.pieces = spark.read.parquet(posixpath.join(path, "pieces"))


class EnsembleRegressor(Regressor):
    """A tree ensemble trained on binned cells. All randomness derives from the seed, so task retries are deterministic."""

    max_bins = Setting(64, "most bins of a numeric predictor")
    seed = Setting(50, "seed of all random draws")

    @abstractmethod
    def vote_held_out(
        self, data: TrainingSet, param_sets: ParamSets, cells: DataFrame
    ) -> DataFrame:
        """Return one out-of-fold ``CELL_PREDICTION_SCHEMA`` row per row of :func:`build_scoring_cells`."""

    def predict_held_out(
        self, data: TrainingSet, param_sets: ParamSets, df: DataFrame
    ) -> DataFrame:
        binned_df = data.binning(self.settings.max_bins).with_cell(df)
        predictions_df = self.vote_held_out(
            data, param_sets, build_scoring_cells(binned_df)
        )
        joined_df = join_lookup(
            binned_df,
            predictions_df,
            [CELL, FOLD],
            "left",
            array_length=len(param_sets),
        )
        predictions = F.when(
            F.isnotnull(CELL), require_predictions(F.col(PREDICTIONS))
        ).alias(PREDICTIONS)
        return joined_df.select(*map(sql.quote, df.columns), predictions)


class AdditiveModel(EnsembleModel):
    """An ensemble in which each shard scores every cell in its ``held_out`` fold.

    A shard outputs one prediction column for each parameter set listed in its ``served`` array.
    """

    slice_cells = Setting(2**19, "most cells that one task scores at a time")

    @staticmethod
    @abstractmethod
    def predict_piece(shard: Arrays, codes: np.ndarray) -> np.ndarray:
        """Return one shard's contribution to the prediction for each cell."""

    def vote(self, cells: DataFrame) -> DataFrame:
        """Score the cells, streaming all shards to each slice so that partial predictions are summed locally."""
        params = self.settings
        predict_shard = self.predict_piece

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, rows in itertools.groupby(
                iter_rows(batches), lambda row: row["number"]
            ):
                if (serialized_block := next(rows)["block"]) is None:
                    continue
                block = Cells(**deserialize_arrays(serialized_block))
                sums = np.zeros((len(block.fold), params.outputs))
                scored = np.zeros(len(block.fold), bool)
                for shard in (deserialize_arrays(row["piece"]) for row in rows):
                    if len(
                        cell_indices := np.flatnonzero(block.fold == shard["held_out"])
                    ):
                        sums[np.ix_(cell_indices, shard["served"])] += predict_shard(
                            shard, block.codes[cell_indices]
                        )
                        scored[cell_indices] = True
                columns = (
                    matrix_to_lists(block.codes[scored]),
                    block.fold[scored],
                    matrix_to_lists(sums[scored]),
                )
                yield pa.record_batch(list(columns), [CELL, FOLD, PREDICTIONS])

        num_cells = cells.count()
        max_cells = min(params.slice_cells, _MAX_SLICE_PREDICTIONS // params.outputs)
        num_slices = math.ceil(
            max(
                min(num_cells / _MIN_SLICE_CELLS, get_core_count(cells)),
                num_cells / max_cells,
                1,
            )
        )
        shards_df = self.pieces.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
        )
        union_df = pack_blocks(assign_hash_blocks(cells, num_slices)).unionByName(
            shards_df, allowMissingColumns=True
        )
        partitioned_df = union_df.repartitionById(
            min(num_slices, MAX_PARTITIONS), "number"
        )
        return partitioned_df.sortWithinPartitions(
            "number", F.asc_nulls_first("task")
        ).mapInArrow(score_partition, CELL_PREDICTION_SCHEMA)


class AdditiveRegressor(EnsembleRegressor):
    """An ensemble whose shards are small enough to materialize for every fold before scoring."""

    model_type: ClassVar[type[AdditiveModel]]

    @abstractmethod
    def _train(
        self, data: TrainingSet, param_sets: ParamSets, by_fold: bool
    ) -> DataFrame:
        """Train per held-out fold or on all rows. Return ``SHARD_SCHEMA`` rows, which are applied in ``task`` order."""

    def fit_settings(self, data: TrainingSet, param_sets: ParamSets) -> AdditiveModel:
        return self._model(data, param_sets, by_fold=False)

    def vote_held_out(
        self, data: TrainingSet, param_sets: ParamSets, cells: DataFrame
    ) -> DataFrame:
        return self._model(data, param_sets, by_fold=True).vote(cells)

    def _model(
        self, data: TrainingSet, param_sets: ParamSets, by_fold: bool
    ) -> AdditiveModel:
        shards_df = self._train(data, param_sets, by_fold)
        binning = data.binning(self.settings.max_bins)
        model = self.model_type(
            binning.recipe, cuts=binning.cuts, outputs=len(param_sets)
        )
        model.pieces = checkpoint(shards_df)
        return model


def predict_with_models(df: DataFrame, models: Sequence[RegressionModel]) -> DataFrame:
    """Add the concatenated ``predictions`` of several models. All ensembles share a single join to the input rows."""
    models_by_name = {f"_model_{i}": model for i, model in enumerate(models)}
    ensembles = {
        name: model
        for name, model in models_by_name.items()
        if isinstance(model, EnsembleModel)
    }
    scored_df = _with_ensemble_predictions(df, ensembles) if ensembles else df
    for name in sorted(models_by_name.keys() - ensembles.keys()):
        scored_df = (
            models_by_name[name]
            .predict_all(scored_df)
            .withColumnRenamed(PREDICTIONS, name)
        )
    return scored_df.withColumn(
        PREDICTIONS, F.concat(F.array().cast("array<double>"), *models_by_name)
    ).drop(*models_by_name)


def build_scoring_cells(binned_df: DataFrame) -> DataFrame:
    """Materialize the distinct (cell, fold) pairs, with zeroed statistics to match the training cell schema."""
    return _materialize_distinct(binned_df.select(CELL, FOLD)).selectExpr(
        "*", "0L AS n", "0D AS total", "0D AS squares"
    )


def assign_hash_blocks(cells: DataFrame, num_blocks: int) -> DataFrame:
    """Hash the cells into blocks of roughly equal size, adding the block id as ``number``."""
    return cells.withColumn(
        "number", F.pmod(F.xxhash64(CELL, FOLD), F.lit(num_blocks)).cast("int")
    )


def pack_blocks(cells: DataFrame) -> DataFrame:
    """Group the cells by ``number`` and serialize each group into one ``(number, block)`` row."""

    def to_block(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "number": group["number"][:1],
                "block": [
                    serialize_arrays(Cells.from_arrow(group).ordered()._asdict())
                ],
            }
        )

    return cells.groupBy("number").applyInArrow(to_block, "number int, block binary")


def _materialize_distinct(keys_df: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint the rows, then drop any that contain a null.

    Nulls are dropped after the checkpoint. An earlier filter would be pushed down with a copy of the entire cell
    expression, generating a method too large for the JVM to compile.
    """
    return checkpoint(keys_df.distinct()).dropna()


def _with_ensemble_predictions(
    df: DataFrame, models: Mapping[str, EnsembleModel]
) -> DataFrame:
    """Add one predictions column per model, named by its key in ``models``.

    Models with the same binning share their cells. Each model scores each distinct cell once. The predictions are
    merged into a lookup table keyed by the observed cell combinations, and only that table is joined to the input.
    """
    binnings = [model.binning for model in models.values()]
    key_by_model = {
        name: f"{CELL}_{binnings.index(model.binning)}"
        for name, model in models.items()
    }
    binned_df = df
    join_keys = sorted(set(key_by_model.values()))
    for key, binning in dict(zip(key_by_model.values(), binnings)).items():
        binned_df = binning.with_cell(binned_df).withColumnRenamed(CELL, key)
    combinations = (
        [_materialize_distinct(binned_df.select(*join_keys))]
        if len(join_keys) > 1
        else []
    )
    source_df = [*combinations, binned_df][0].withColumn(FOLD, F.lit(NO_FOLD))
    cells_by_key = {
        key: build_scoring_cells(source_df.withColumnRenamed(key, CELL))
        for key in join_keys
    }

    def score_cells(name: str) -> DataFrame:
        predictions_df = models[name].vote(cells_by_key[key_by_model[name]])
        return predictions_df.select(
            F.col(CELL).alias(key_by_model[name]), F.col(PREDICTIONS).alias(name)
        )

    tables = [*combinations, *run_concurrently(df.sparkSession, score_cells, models)]
    lookup_df = functools.reduce(
        lambda left, right: left.join(right.hint("merge"), right.columns[0]), tables
    )
    joined_df = join_lookup(
        binned_df,
        lookup_df,
        join_keys,
        "left",
        sum(model.settings.outputs for model in models.values()),
    )
    return joined_df.select(*map(sql.quote, df.columns), *models)
