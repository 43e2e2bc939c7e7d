"""Access to nested values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col


def nested_field(col: str | Column, key: str) -> Column:
    """One field of a struct column; a NULL struct or field gives NULL."""
    return as_col(col).getField(key)


def map_value(col: str | Column, key: str) -> Column:
    """One value of a map column; a missing key gives NULL."""
    return F.try_element_at(as_col(col), F.lit(key))
