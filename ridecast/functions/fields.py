"""Strict CSV field parsing with built-in expressions.

Spark's casts accept text such as ``NaN``, ``1d`` or ``2024-1-1``. These values indicate malformed input,
so each field must match its type's pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
BYTE_ORDER_MARK = "\ufeff"
MISSING_VALUE = "NA"

_INTEGER = r"[+-]?+\d++"
_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# Matches a comma and the following field. Possessive quantifiers keep matching linear in the line length;
# an unterminated quote consumes the rest of the line.
_FIELD = r',((?:[^,"]++|"[^"]*+"?+)*+)'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields on commas outside double quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def strip_field(field: Column) -> Column:
    """Strip leading and trailing whitespace and quotes from a raw field."""
    return F.btrim(field, F.lit(WHITE_SPACE + '"'))


def is_missing(text: Column) -> Column:
    """Return true if a stripped field represents null."""
    return text.isin("", MISSING_VALUE)


def is_blank(line: Column) -> Column:
    """Return true if a line is null or contains only whitespace."""
    return line.isNull() | (F.btrim(line, F.lit(WHITE_SPACE)) == "")


def is_header(first_field: Column, first_column_name: str) -> Column:
    """Return true if a line's raw first field matches the first column name, ignoring any byte-order mark."""
    return (
        strip_field(F.ltrim(first_field, F.lit(BYTE_ORDER_MARK))) == first_column_name
    )


def parse_field(text: Column, type_name: str) -> Column:
    """Cast a stripped field to the given SQL type, returning null if it is missing or malformed."""
    if type_name not in _PATTERNS:
        return F.when(~is_missing(text), text.try_cast(type_name))
    return F.when(text.rlike(rf"\A{_PATTERNS[type_name]}\z"), text.try_cast(type_name))
