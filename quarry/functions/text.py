"""String cleaning expressions.

Every function returns a Column built from Spark's built-in functions, so the
work stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col


def regex_replace(col: str | Column, pattern: str, repl: str) -> Column:
    """Replace every match of a Java regular expression, also inside longer values."""
    return F.regexp_replace(as_col(col), pattern, repl)


def replace_text(col: str | Column, text: str, repl: str = "") -> Column:
    """Replace every occurrence of a literal, case-sensitive text."""
    return F.replace(as_col(col), F.lit(text), F.lit(repl))


def remove_phrases(col: str | Column, phrases: Iterable[str]) -> Column:
    """Delete literal, case-sensitive phrases one after the other, in the given order."""
    out = as_col(col)
    for phrase in phrases:
        out = F.replace(out, F.lit(phrase), F.lit(""))
    return out


def remove_control_chars(col: str | Column, chars: str = "\n\t\r") -> Column:
    """Delete the given characters (newline, tab and carriage return by default)."""
    return F.translate(as_col(col), chars, "")


def strip_whitespace(col: str | Column) -> Column:
    """Strip Unicode white space from both ends, as Python's ``str.strip()`` does.

    ``F.trim`` removes only spaces, so tabs and newlines would survive it. The
    Unicode white-space class is widened by the four separator controls
    U+001C..U+001F, which Python also counts as white space.
    """
    return F.regexp_replace(as_col(col), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def trim_chars(col: str | Column, chars: str = " \t\n\r") -> Column:
    """Remove the given characters from both ends, and nothing else."""
    cls = "".join("\\" + c if c in "\\]^-" else c for c in chars)
    cls = cls.replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r")
    return F.regexp_replace(as_col(col), f"^[{cls}]+|[{cls}]+$", "")


def first_token(col: str | Column, delimiter: str) -> Column:
    """Text before the first occurrence of a literal delimiter, or the whole text.

    NULL stays NULL. The delimiter is not a regular expression, so ``.`` splits
    on a dot.
    """
    return F.substring_index(as_col(col), delimiter, 1)
