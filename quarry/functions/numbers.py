"""Numeric expressions: price text, integer text and row totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col
from quarry.functions.text import replace_text, trim_chars

PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_decimal(col: str | Column, dtype: str = "decimal(18,2)") -> Column:
    """Read plain decimal text (digits, one optional point, optional sign).

    Thousands separators, exponents, words and surrounding text give NULL.
    """
    c = as_col(col)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(dtype))


def parse_price(col: str | Column, symbol: str = "£", dtype: str = "decimal(18,2)") -> Column:
    """Remove a currency symbol and read the rest as a decimal; bad text gives NULL."""
    return parse_decimal(replace_text(col, symbol, ""), dtype)


def parse_integer(col: str | Column, trim: str = " \t\n\r") -> Column:
    """Read integer text as a 32-bit int, or NULL when it is not one.

    After removing ``trim`` characters at both ends the text must be an optional
    sign and ASCII digits within the signed 32-bit range; leading zeros are fine.
    """
    t = trim_chars(col, trim)
    wide = F.when(t.rlike(INTEGER_TEXT), t.try_cast("decimal(38,0)"))
    return F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))


def integer_error(col: str | Column, trim: str = " \t\n\r") -> Column:
    """Why integer text is refused, or NULL when it is accepted (NULL is accepted)."""
    c = as_col(col)
    t = trim_chars(c, trim)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(~t.rlike(INTEGER_TEXT), F.lit("not an integer"))
        .when(parse_integer(c, trim).isNull(), F.lit("outside the 32-bit integer range"))
    )


def row_sum(*cols: str | Column) -> Column:
    """Add columns; a NULL in any of them makes the total NULL."""
    return reduce(lambda a, b: a + b, [as_col(c) for c in cols])
