"""Calendar fields of wall-clock timestamps, independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.functions import sql
from ridecast.functions.categories import label_category

WEEKDAYS = {1: "Sun", 2: "Mon", 3: "Tue", 4: "Wed", 5: "Thu", 6: "Fri", 7: "Sat"}


def format_timestamp(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, including the time at midnight.

    ``date_format`` would convert through the session time zone and shift times that fall in a daylight-saving gap.
    """
    return F.substring_index(F.col(column).cast("string"), ".", 1)


def weekday_name(column: str) -> Column:
    return label_category(f"dayofweek({sql.quote(column)})", WEEKDAYS)


def epoch_seconds(column: str) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, rounded down."""
    return F.floor(F.expr(sql.epoch_seconds(sql.quote(column)))).cast("long")


def is_full_hour(column: str) -> Column:
    """Return true where minutes, seconds and fractional seconds are all zero."""
    return F.expr(sql.epoch_seconds(sql.quote(column))) % 3600 == 0
