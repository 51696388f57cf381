"""Reproducible random folds for cross-validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.operators.ordering import number_rows

FOLD = "fold"


@dataclass(frozen=True)
class Folds:
    """Splits rows into ``count`` folds using a seeded hash of a unique id.

    A row's fold depends only on its id, so models cross-validated with equal ``Folds`` use the same folds
    without a shuffle or a stored assignment. A different ``repeat`` gives an independent split.
    """

    count: int
    id_col: str = "row_id"
    seed: int = 50
    repeat: int = 0

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError("cross-validation needs at least two folds")

    def column(self) -> Column:
        """Return the zero-based fold index: the first eight hex digits of MD5(``seed:repeat:id``), modulo ``count``."""
        hash_input = F.concat(
            F.lit(f"{self.seed}:{self.repeat}:"), F.col(self.id_col).cast("string")
        )
        return (
            F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("long")
            % self.count
        ).cast("int")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``fold`` column. Fold sizes are equal only on average."""
        return df.withColumn(FOLD, self.column())

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the ``fold`` column by round-robin assignment, so fold sizes differ by at most one. Requires a sort."""
        sort_key = F.xxhash64(F.lit(self.seed), F.lit(self.repeat), self.id_col)
        shuffled_df = number_rows(df, [sort_key, self.id_col], FOLD).rows
        return shuffled_df.withColumn(FOLD, (F.col(FOLD) % self.count).cast("int"))


def with_fold(df: DataFrame, folds: Folds | None) -> DataFrame:
    """Add the ``fold`` column. If ``folds`` is ``None``, all rows are assigned to fold 0."""
    return folds.assign(df) if folds else df.withColumn(FOLD, F.lit(0))
