from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> Column:
    """Reference a top-level column whose name may hold dots, spaces or brackets."""
    return F.col("`" + name.replace("`", "``") + "`")
