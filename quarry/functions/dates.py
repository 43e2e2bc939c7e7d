"""Date parsing expressions.

Spark's datetime patterns accept some text that a strict reading of a layout
rejects (for example extra digits in a year), so every parser here first checks
the exact shape with a regular expression and then lets ``try_to_date`` reject
impossible calendar dates such as 31 February. Bad text gives NULL instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col
from quarry.functions.text import first_token

# (Spark pattern, exact layout) pairs for the date layouts the jobs meet.
MONTH_FIRST = ("MM-dd-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
DAY_FIRST = ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
DAY_FIRST_PADDED = ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
ISO_DAY = ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def parse_date(col: str | Column, layout: tuple[str, str] = MONTH_FIRST) -> Column:
    """Parse text written in ``layout`` into a date; anything else gives NULL."""
    pattern, shape = layout
    c = as_col(col)
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def is_valid_date(col: str | Column, layout: tuple[str, str]) -> Column:
    """True when the text is a real date written exactly in ``layout``; NULL-safe."""
    return F.coalesce(parse_date(col, layout).isNotNull(), F.lit(False))


def parse_date_strict(col: str | Column, layout: tuple[str, str] = DAY_FIRST) -> Column:
    """Parse a date and fail the job on any non-NULL text that does not parse.

    NULL input passes through as NULL.
    """
    c = as_col(col)
    parsed = parse_date(c, layout)
    message = F.concat(F.lit(f"date not in the form {layout[0]}: "), c)
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_date_lenient(col: str | Column) -> Column:
    """Parse a day-first date; bad text gives NULL."""
    return parse_date(col, DAY_FIRST)


def iso_date(col: str | Column) -> Column:
    """The calendar date as written before the 'T' of an ISO 8601 timestamp.

    Time and offset are ignored on purpose: converting to a zone first would move
    late-evening times to the next day.
    """
    return parse_date(first_token(col, "T"), ISO_DAY)
