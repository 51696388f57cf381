"""Recipes define which predictors a model uses and how each is derived from the input columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from ridecast.functions import sql

MAX_LEVELS = 1000


class Predictor(NamedTuple):
    """A named SQL expression, treated as categorical if ``nominal`` and as numeric otherwise.

    A numeric value is valid when finite. A categorical value is valid when it is in ``levels``. If ``levels`` is
    ``None``, they have not been learned yet and any non-null value is valid.
    """

    name: str
    expression: str
    nominal: bool = False
    levels: tuple | None = None

    @property
    def valid(self) -> str:
        """SQL predicate that is true where the predictor is valid."""
        if not self.nominal:
            return sql.is_finite(self.expression)
        if self.levels is None:
            return f"({self.expression}) IS NOT NULL"
        return (
            f"({self.expression}) IN ({', '.join(map(sql.literal, self.levels))})"
            if self.levels
            else "false"
        )

    @property
    def value(self) -> str:
        """SQL expression for the numeric value or categorical level; null where invalid."""
        return self._where_valid(self.expression if self.nominal else self.code)

    @property
    def code(self) -> str:
        """SQL expression for the numeric value or zero-based level index. Assumes the row is valid."""
        if not self.nominal:
            return f"double({self.expression})"
        if not self.levels:
            return "int(NULL)"
        first_level = self.levels[0]
        if type(first_level) is int and self.levels == tuple(
            range(first_level, first_level + len(self.levels))
        ):
            return f"int(({self.expression}) - ({first_level}))"
        map_entries = ", ".join(
            f"{sql.literal(level)}, {index}" for index, level in enumerate(self.levels)
        )
        return f"try_element_at(map({map_entries}), {self.expression})"

    @property
    def checked_code(self) -> str:
        """Same as :attr:`code`, but null where the predictor is invalid."""
        return self._where_valid(self.code)

    def _where_valid(self, expression: str) -> str:
        return f"IF({self.valid}, {expression}, NULL)"


class Term(NamedTuple):
    """A design matrix column: a numeric predictor, or the indicator for the level at index ``place``."""

    name: str
    predictor: Predictor
    place: int | None = None


def numeric(name: str, expression: str | None = None) -> Predictor:
    """Create a numeric predictor. ``expression`` defaults to the input column called ``name``."""
    return Predictor(name, expression or sql.quote(name))


def nominal(
    name: str, expression: str | None = None, levels: Iterable | None = None
) -> Predictor:
    """Create a categorical predictor with ``levels`` in the given order. If omitted, they are learned in training."""
    return Predictor(
        name,
        expression or sql.quote(name),
        True,
        None if levels is None else tuple(levels),
    )


def interaction(name: str, *factors: Predictor) -> Predictor:
    """Create an interaction term as the product of ``factors``. Categorical values are cast to double."""
    return numeric(name, " * ".join(f"double({factor.value})" for factor in factors))


class Recipe(tuple):
    """An ordered, immutable list of predictors. It is plain data, and is saved with a model as JSON."""

    def __new__(cls, predictors: Iterable[Sequence] = ()):
        recipe = super().__new__(
            cls,
            (
                (
                    nominal(name, expression, levels)
                    if is_nominal
                    else numeric(name, expression)
                )
                for name, expression, is_nominal, levels in predictors
            ),
        )
        if len(set(recipe.names)) < len(recipe):
            raise ValueError(f"predictor names repeat: {recipe.names}")
        return recipe

    @classmethod
    def from_columns(
        cls, df: DataFrame, exclude: Iterable[str], categories: Iterable[str] = ()
    ) -> Recipe:
        """Build a recipe from all columns except those in ``exclude``, which must list the label and all id columns.

        Numeric columns stay numeric unless listed in ``categories``, timestamps become a trend in epoch seconds,
        and all other columns are categorical.
        """
        excluded_cols = set(exclude)
        categorical_cols = set(categories)

        def infer_predictor(name: str, dtype: object) -> Predictor:
            if isinstance(dtype, (TimestampType, TimestampNTZType)):
                return numeric(name, sql.epoch_seconds(sql.quote(name)))
            return (
                numeric(name)
                if isinstance(dtype, NumericType) and name not in categorical_cols
                else nominal(name)
            )

        return cls(
            infer_predictor(field.name, field.dataType)
            for field in df.schema
            if field.name not in excluded_cols
        )

    @property
    def names(self) -> list[str]:
        return [predictor.name for predictor in self]

    @property
    def numbers(self) -> Recipe:
        return Recipe(predictor for predictor in self if not predictor.nominal)

    @property
    def categories(self) -> Recipe:
        return Recipe(predictor for predictor in self if predictor.nominal)

    @property
    def terms(self) -> list[Term]:
        """The numeric predictors and one ``<name>_<level>`` indicator per level, including the baseline."""
        terms = []
        for predictor in self:
            if predictor.nominal:
                levels = enumerate(predictor.levels)
                terms += [
                    Term(f"{predictor.name}_{level}", predictor, index)
                    for index, level in levels
                ]
            else:
                terms.append(Term(predictor.name, predictor))
        return terms

    @property
    def contrasts(self) -> list[int]:
        """Indices of the terms left after dropping each categorical predictor's first level as the baseline."""
        return [index for index, term in enumerate(self.terms) if term.place != 0]

    @property
    def contrast_terms(self) -> list[Term]:
        return [term for term in self.terms if term.place != 0]

    @property
    def contrast_names(self) -> list[str]:
        return [term.name for term in self.contrast_terms]

    @property
    def valid(self) -> str:
        """SQL predicate that is true where all predictors are valid, and false or null otherwise."""
        return " AND ".join(predictor.valid for predictor in self) or "true"

    @property
    def checked_codes(self) -> list[str]:
        return [predictor.checked_code for predictor in self]

    @property
    def code_cols(self) -> list[str]:
        """Names of the columns added by :meth:`with_codes`."""
        return [f"_code_{index}" for index in range(len(self))]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add each predictor's ``checked_code`` as a column, so it is computed once and reused across terms."""
        return df.selectExpr(
            "*",
            *(
                f"{code} AS {name}"
                for code, name in zip(self.checked_codes, self.code_cols)
            ),
        )

    def plus(self, *predictors: Predictor) -> Recipe:
        return Recipe((*self, *predictors))

    def without(self, *names: str) -> Recipe:
        return Recipe(predictor for predictor in self if predictor.name not in names)

    def is_valid(self) -> Column:
        return F.expr(self.valid)

    def learn_levels(self, df: DataFrame, keep_declared: bool = True) -> Recipe:
        """Return a recipe with undeclared levels learned from ``df`` in one pass and sorted by value.

        If ``keep_declared`` is false, declared levels missing from ``df`` are also dropped. Raises ``ValueError``
        if a predictor has more than ``MAX_LEVELS`` levels, which usually means an id column was not excluded.
        """
        predictors_to_fit = [
            p for p in self.categories if p.levels is None or not keep_declared
        ]
        if not predictors_to_fit:
            return self
        levels_by_name = dict(
            zip(
                (p.name for p in predictors_to_fit),
                _distinct_values(df, predictors_to_fit),
            )
        )

        def resolve_levels(predictor: Predictor) -> Predictor:
            seen = levels_by_name[predictor.name]
            return predictor._replace(
                levels=[
                    level for level in predictor.levels or sorted(seen) if level in seen
                ]
            )

        return Recipe(
            resolve_levels(p) if p.name in levels_by_name else p for p in self
        )

    def expand(self, encoded: np.ndarray) -> np.ndarray:
        """One-hot encode a matrix's level indices, giving one column per term. Extra columns are passed through."""
        blocks = [
            (
                column == np.arange(len(predictor.levels))[:, None]
                if predictor.nominal
                else column
            )
            for predictor, column in zip(self, encoded.T)
        ]
        return np.vstack([*blocks, encoded.T[len(self) :]]).T


def _distinct_values(df: DataFrame, predictors: Sequence[Predictor]) -> list[set]:
    # Explode each distinct combination into one row per predictor, with the other columns null. This preserves each
    # predictor's type, and the number of collected rows is the sum of the cardinalities rather than their product.
    def build_sparse_struct(active_index: int) -> str:
        return f"struct({', '.join(f'IF({i == active_index}, x{i}, NULL)' for i in range(len(predictors)))})"

    distinct_df = df.selectExpr(
        *(f"{predictor.value} AS x{i}" for i, predictor in enumerate(predictors))
    ).distinct()
    exploded_df = distinct_df.selectExpr(
        f"inline({sql.array(map(build_sparse_struct, range(len(predictors))))})"
    )
    rows = (
        exploded_df.distinct().limit((MAX_LEVELS + 1) * len(predictors) + 1).collect()
    )
    level_sets = [
        {row[index] for row in rows} - {None} for index in range(len(predictors))
    ]
    high_cardinality = [
        predictor.name
        for predictor, levels in zip(predictors, level_sets)
        if len(levels) > MAX_LEVELS
    ]
    if high_cardinality:
        raise ValueError(
            f"categories with more than {MAX_LEVELS} levels: {high_cardinality}"
        )
    return level_sets
