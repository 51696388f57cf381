"""Column role inference: one id, one outcome, and all other columns as predictors based on their data types."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ridecast.functions import sql
from ridecast.models.base import Regressor
from ridecast.operators.recipe import Recipe
from ridecast.operators.stage import Setting, Stage

NUMBER = "number"
CATEGORY = "category"
DAY = "day"
TIME = "time"

_ROLE_BY_TYPE = {
    NumericType: NUMBER,
    StringType: CATEGORY,
    BooleanType: CATEGORY,
    DateType: DAY,
    TimestampType: TIME,
    TimestampNTZType: TIME,
}

# SQL functions that extract the categorical features used in place of a date or timestamp column.
_CALENDAR_FEATURES = {DAY: ("dayofweek",), TIME: ("dayofweek", "hour")}

# Internal names of the id and outcome columns passed to the regressor.
_ID, _OUTCOME = "row_id", "label"


class TableModel(Stage, Model):
    """Transforms a table into ``(id, forecast)`` using the roles, levels and scaling learned in training.

    The input must contain the id and predictor columns; column order and extra columns are ignored. The forecast is
    null if any predictor is null, non-finite, or has a level unseen in training.
    """

    id_col = Setting("id", "the column that names a row")
    roles = Setting({}, "the role of each predictor column")
    log_outcome = Setting(
        True, "whether the model predicts the logarithm of the outcome"
    )

    fitted: PipelineModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.settings
        forecast = F.exp("prediction") if params.log_outcome else F.col("prediction")
        scored_df = self.fitted.transform(
            dataset.selectExpr(*_projection(dataset, params.id_col, params.roles))
        )
        return scored_df.select(F.col(_ID).alias("id"), forecast.alias("forecast"))

    def save_data(self, path: str) -> None:
        self.fitted.save(posixpath.join(path, "fitted"))

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.fitted = (
            PipelineModel.read().session(spark).load(posixpath.join(path, "fitted"))
        )


class TableRegressor(Stage, Estimator):
    """Fits any ``regressor`` on an arbitrary table, inferring the recipe from the schema.

    Numeric columns are used as is, and strings and booleans are categorical. Dates are converted to day of week, and
    timestamps to day of week and hour. Training uses all rows, including duplicates, with valid predictors and a
    finite outcome. If ``log_outcome`` is set, the outcome must also be positive.
    """

    id_col = Setting("id", "the column that names a row; it is never a predictor")
    outcome_col = Setting("outcome", "the column to predict")
    ignored = Setting(
        (),
        "further columns that are no predictors, such as other ids and parts of the outcome",
    )
    log_outcome = Setting(True, "whether to fit the logarithm of the outcome")

    def __init__(self, regressor: Regressor, **settings: object):
        self.regressor = regressor
        super().__init__(**settings)

    def _fit(self, dataset: DataFrame) -> TableModel:
        params = self.settings
        roles = infer_roles(
            dataset, [params.id_col, params.outcome_col, *params.ignored]
        )
        outcome_expr = f"{'ln' if params.log_outcome else 'double'}({sql.quote(params.outcome_col)}) AS {_OUTCOME}"
        train_df = dataset.selectExpr(
            outcome_expr, *_projection(dataset, params.id_col, roles)
        )
        calendar_cols = [
            name
            for name in train_df.columns
            if name.startswith(_CALENDAR_FEATURES[TIME])
        ]
        recipe = Recipe.from_columns(
            train_df, exclude=[_ID, _OUTCOME], categories=calendar_cols
        )
        regressor = self.regressor.copy().configure(
            recipe=recipe, label_col=_OUTCOME, prediction_col="prediction"
        )
        model = TableModel(
            recipe, id_col=params.id_col, roles=roles, log_outcome=params.log_outcome
        )
        model.fitted = PipelineModel([regressor.fit(train_df)])
        return model


def infer_roles(df: DataFrame, excluded: Iterable[str]) -> dict[str, str]:
    """Map each non-excluded column to its role. Unknown ``excluded`` names raise, as a typo could leak the outcome."""
    excluded = set(excluded)
    if unknown_cols := sorted(excluded - set(df.columns)):
        raise ValueError(f"the table has no columns {unknown_cols}")
    roles = {
        name: _role_for_type(df.schema[name].dataType)
        for name in sorted(set(df.columns) - excluded)
    }
    if unsupported_cols := [name for name, role in roles.items() if role is None]:
        raise ValueError(
            f"the columns {unsupported_cols} are of types that cannot be predictors; ignore them"
        )
    return roles


def _role_for_type(data_type: DataType) -> str | None:
    return next(
        (
            role
            for spark_type, role in _ROLE_BY_TYPE.items()
            if isinstance(data_type, spark_type)
        ),
        None,
    )


def _projection(df: DataFrame, id_col: str, roles: Mapping[str, str]) -> list[str]:
    """Build select expressions for the id and predictors, aliased to avoid collisions with columns a model adds."""
    types = {field.name: field.dataType for field in df.schema}
    if invalid := [
        name
        for name, role in roles.items()
        if name not in types or _role_for_type(types[name]) != role
    ]:
        raise ValueError(
            f"the columns {invalid} are missing, or are of another kind than in training"
        )
    exprs = [f"{sql.quote(id_col)} AS {_ID}"]
    for i, (name, role) in enumerate(roles.items()):
        expr = _normalise_column(sql.quote(name), types[name])
        exprs += [
            f"{func}({expr}) AS {func}_{i}" for func in _CALENDAR_FEATURES.get(role, ())
        ] or [f"{expr} AS x_{i}"]
    return exprs


def _normalise_column(column: str, data_type: DataType) -> str:
    """Build SQL independent of session time zone and collation: timestamps use UTC and categories binary collation."""
    if isinstance(data_type, TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return (
        f"collate(string({column}), 'UTF8_BINARY')"
        if _role_for_type(data_type) == CATEGORY
        else column
    )
