"""Target transforms between raw counts and the scales used for training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.functions import sql


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.expr(sql.is_finite(sql.quote(column)))


def log_target(column: str, offset: float = 0.0) -> Column:
    """Return ``ln(count + offset)``, or null for negative counts and for zero without an offset."""
    count = F.col(column)
    return F.when(count >= 0, F.log(count + offset))


def clamp_nonnegative(value: Column) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
