"""Helpers for building Spark SQL expression strings.

Recipes store their expressions as strings rather than as ``Column`` objects, so that they can be declared
without a session and saved with a model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

# Escape dollar signs too, because Spark substitutes ${name} even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value or nested list as a SQL literal. ``None`` and NaN become a null double."""
    if isinstance(value, (list, tuple)):
        return array(literal(item) for item in value)
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "double(NULL)"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL literal")


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def is_finite(expression: str) -> str:
    """Build a predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs(double({expression})) < double('inf')"


def epoch_seconds(timestamp: str) -> str:
    """Build an expression for exact wall-clock seconds since 1970-01-01 00:00:00, in any session time zone."""
    elapsed = (
        f"CAST({timestamp} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return f"CAST({elapsed} AS DECIMAL(20, 6))"


def merge_level(expression: str, level: object, into: object) -> str:
    """Merge one category level into another, preserving nulls."""
    return f"IF({expression} = {literal(level)}, {literal(into)}, {expression})"
