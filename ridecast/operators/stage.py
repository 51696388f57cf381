"""Base classes for this library's ``pyspark.ml`` stages."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable
from types import SimpleNamespace
from typing import Any, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession

from ridecast.operators.recipe import Predictor, Recipe
from ridecast.sources.tables import create_local_dataframe


class Setting(Param):
    """A ``Param`` that is declared with a default value and takes its name from its class attribute."""

    def __init__(self, default: Any, doc: str, type_converter: Any = None):
        super().__init__(Params._dummy(), "", doc, type_converter)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """A stage that takes its settings as keyword arguments and can be saved, alone or in a pipeline."""

    recipe = Setting(
        (), "the predictors, and how they derive from the input columns", Recipe
    )

    def __init__(self, recipe: Iterable[Predictor] = (), **settings: Any):
        super().__init__()
        self._setDefault(**{setting.name: setting.default for setting in self.params})
        self.configure(recipe=recipe, **settings)

    def configure(self, **settings: Any) -> Self:
        """Update the given settings in place."""
        return self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current setting values, as plain data that can be serialised to executors."""
        return SimpleNamespace(
            **{setting.name: value for setting, value in self.extractParamMap().items()}
        )

    def save_data(self, path: str) -> None:
        """Save any state other than the settings under ``path``."""

    def load_data(self, spark: SparkSession, path: str) -> None:
        """Load the state written by :meth:`save_data`."""

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the standard ML metadata directly, as the base class would use one Python worker per cluster core.
        stage, spark = self.instance, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": vars(stage.settings),
            "defaultParamMap": {},
        }
        create_local_dataframe(
            spark, [(json.dumps(metadata),)], "value string"
        ).write.text(posixpath.join(path, "metadata"))
        stage.save_data(path)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.load_data(self.sparkSession, path)
        return stage
