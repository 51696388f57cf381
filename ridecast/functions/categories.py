"""Map category codes to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.functions import sql


def label_category(
    expression: str, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Look up the value of a SQL expression in ``labels``, returning ``default`` for null and unknown codes.

    Labels are matched by code, not by position, so they remain correct when a table lacks some of the codes.
    """
    cases = " ".join(
        f"WHEN {sql.literal(code)} THEN {sql.literal(name)}"
        for code, name in labels.items()
    )
    fallback = "NULL" if default is None else sql.literal(default)
    return F.expr(f"CASE {expression} {cases} ELSE {fallback} END")
