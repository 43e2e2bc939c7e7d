"""Row and column operators over DataFrames.

Each operator is a plain function from DataFrame to DataFrame, so they chain with
``DataFrame.transform``. None of them shuffles except where noted; ordering
operators need an explicit order so that results never depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions._cols import as_col, quoted
from quarry.session import stored


def _check_names(df: DataFrame, names: Iterable[str]) -> None:
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; table has {df.columns}")


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep named columns and aliased expressions."""
    return df.select(*[quoted(c) if isinstance(c, str) else c for c in cols])


def drop_columns(df: DataFrame, names: Iterable[str], missing: str = "error") -> DataFrame:
    """Remove columns by exact name.

    Spark silently ignores an unknown name, which hides misspellings, so this
    raises unless ``missing='ignore'``.
    """
    names = list(names)
    if missing != "ignore":
        _check_names(df, names)
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def replace_with_last(df: DataFrame, old: str, new: str, expr: Column) -> DataFrame:
    """Drop column ``old`` and append ``expr`` as ``new`` at the end.

    Done in one projection, so it also works when the two names differ only in
    case, which Spark would otherwise treat as the same column.
    """
    _check_names(df, [old])
    rest = [quoted(c) for c in df.columns if c != old]
    return df.select(*rest, expr.alias(new))


def drop_nested(df: DataFrame) -> DataFrame:
    """Remove every struct, array and map column, so the table fits a flat format."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, nested)]
    return df.select(*[quoted(n) for n in keep])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, including names with spaces, dots and brackets."""
    _check_names(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns, or replace columns of the same name in place."""
    return df.withColumns(dict(exprs))


def _with_safe_names(df: DataFrame, fn, subset: Sequence[str] | None) -> DataFrame:
    # na.drop and na.fill parse their column names, so names holding dots or
    # brackets fail; run them under positional names and restore the originals.
    names = df.columns
    safe = [f"_c{i}" for i in range(len(names))]
    sub = None if subset is None else [safe[names.index(s)] for s in subset]
    return fn(df.toDF(*safe), sub).toDF(*names)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with NULL (or NaN) in any top-level column, or in ``subset``.

    NULLs inside a struct, array or map value do not count.
    """
    if subset is not None:
        _check_names(df, subset)
    return _with_safe_names(df, lambda d, sub: d.na.drop("any", subset=sub), subset)


def fill_nulls(df: DataFrame, value: Any = 0, exclude: Iterable[str] = ()) -> DataFrame:
    """Fill missing cells with ``value`` converted to each column's type.

    Numbers get the value, text gets its string form and booleans get
    ``bool(value)``, so ``fill_nulls(df, 0)`` puts 0, '0' and false. Other
    types (dates, nested values) and the ``exclude`` columns stay as they are.
    """
    exclude = set(exclude)
    _check_names(df, exclude)
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        t = f.dataType
        if f.name in exclude:
            out.append(c)
        elif isinstance(t, T.NumericType):
            out.append(F.coalesce(c, F.lit(value).cast(t)).alias(f.name))
        elif isinstance(t, T.StringType):
            out.append(F.coalesce(c, F.lit(str(value))).alias(f.name))
        elif isinstance(t, T.BooleanType):
            out.append(F.coalesce(c, F.lit(bool(value))).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def filter_equals(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Keep rows whose column equals a parameter; Catalyst pushes it to the scan."""
    return df.where(quoted(col) == F.lit(value))


def coerce_records(
    df: DataFrame,
    schema: Mapping[str, str],
    parsers: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Type incoming text fields, keeping the row and reporting what failed.

    ``schema`` maps field names to Spark SQL types. A field absent from the input
    is NULL. A field that holds a value which does not convert gives NULL and an
    entry in the ``error`` column (NULL when the row is clean). ``parsers`` may
    give a stricter converter (a function from Column to Column) for a field.
    """
    parsers = dict(parsers or {})
    typed, problems = {}, []
    for name, dtype in schema.items():
        if name in df.columns:
            raw = quoted(name)
            conv = parsers[name](raw) if name in parsers else raw.try_cast(dtype)
            typed[name] = conv.cast(dtype)
            problems.append(
                F.when(raw.isNotNull() & conv.isNull(), F.lit(f"{name}: not a valid {dtype}"))
            )
        else:
            typed[name] = F.lit(None).cast(dtype)
    error = F.concat_ws("; ", *problems) if problems else F.lit("")
    # One projection, so the error test sees the raw values, not the typed ones.
    return df.withColumns({**typed, "error": F.nullif(error, F.lit(""))})


def sql_over_tables(
    spark: SparkSession, text: str, args: Mapping[str, Any] | None = None, **tables: DataFrame
) -> DataFrame:
    """Run SQL text where ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(text, args=dict(args) if args else None, **tables)


def _sort_key(c: str | Column) -> Column:
    return quoted(c).asc_nulls_first() if isinstance(c, str) else c


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order.

    Plain names sort ascending with NULLs first; Columns are used as given. The
    default order is every column in table order. Spark plans this as a top-k
    (TakeOrderedAndProject): each task keeps ``n`` rows and one task merges them,
    so nothing is fully sorted.
    """
    keys = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[_sort_key(k) for k in keys]).limit(n)


def _sample_groups(n: int) -> int:
    """Random groups to deal rows into so that some group holds none of the first ``n`` rows.

    The odds against it are below 1 in 10**17.
    """
    groups = 64
    while groups * math.exp(-n / groups) < 40:
        groups += groups // 16
    return groups


def cap_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep the first ``n`` rows in a fixed order, as before a capped load.

    Columns sort ascending with NULLs first; those not named in ``order_by`` settle ties,
    in table order. The rows can't hold maps.

    Dealt into random groups, the last of the groups' first rows comes after the first
    ``n`` rows of the table, but only about twice as far down the order. The leading
    column alone is bounded that way first, if it is a number, and then the whole row.
    The rows up to there are kept and equal ones counted, so the last merge gets about
    ``2 * n`` rows from the whole table, also where a million rows share the first key
    or are copies of each other.
    """
    names = list(dict.fromkeys([*(order_by if order_by is not None else df.columns), *df.columns]))
    place = F.struct(*[quoted(c) for c in names])
    groups = _sample_groups(n)
    while True:
        dealt = F.floor(F.rand() * groups)
        narrowed, rows = False, df
        if isinstance(df.schema[names[0]].dataType, T.NumericType):
            leading = quoted(names[0])
            firsts = df.groupBy(dealt).agg(F.min(leading).alias("_first"))
            found, bound = firsts.agg(F.count("_first"), F.max("_first")).first()
            if found == groups:
                narrowed, rows = True, df.where(leading.isNull() | (leading <= F.lit(bound)))
        rows = rows.select(place.alias("_row"))
        found, bound = rows.groupBy(dealt).agg(F.min("_row").alias("_first")).agg(F.count("_first"), F.max("_first")).first()
        if found == groups:
            last = df.sparkSession.createDataFrame([(bound,)], T.StructType([T.StructField("_last", rows.schema["_row"].dataType)]))
            narrowed, rows = True, rows.join(F.broadcast(last), F.col("_row") <= F.col("_last"))
        counted = stored(rows.groupBy("_row").agg(F.count(F.lit(1)).alias("_copies")))
        if not narrowed or (counted.agg(F.sum("_copies")).first()[0] or 0) >= n:
            break
        groups *= 2
    before = F.sum("_copies").over(Window.orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_copies")
    wanted = counted.withColumn("_left", F.lit(n) - before).where("_left > 0")
    copies = wanted.select("_row", F.explode(F.sequence(F.lit(1), F.least("_copies", "_left"))))
    out = copies.select(*[F.col("_row").getField(c).alias(c) for c in df.columns])
    return out.orderBy(*[_sort_key(c) for c in names]).limit(n)


def take_groups(summary: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Keep ``n`` rows of an aggregate, chosen by group key order."""
    return preview(summary, n, order_by)


def first_matches(df: DataFrame, n: int, pos: str = "pos") -> DataFrame:
    """Keep the first ``n`` extracted values of each page (``pos`` counts from 0)."""
    return df.where(F.col(pos) < n)


def append_records(base: DataFrame, new: DataFrame) -> DataFrame:
    """Existing rows plus new ones, matched by name; duplicates stay."""
    return base.unionByName(new, allowMissingColumns=True)


def zip_by_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("page_id",), pos: str = "pos"
) -> DataFrame:
    """Pair the i-th left row with the i-th right row of each key, stopping at the shorter side.

    Used when the two sides come from different sources; when both lists come
    from the same row, :func:`zip_arrays` pairs them without a shuffle.
    """
    return left.join(right, [*keys, pos], "inner")


def zip_arrays(a: str | Column, b: str | Column, names: tuple[str, str] = ("a", "b")) -> Column:
    """Pair two arrays element by element, stopping at the shorter one.

    ``arrays_zip`` alone pads the shorter array with NULL, which would invent pairs.
    """
    a, b = as_col(a), as_col(b)
    n = F.least(F.size(a), F.size(b))
    return F.arrays_zip(F.slice(a, 1, n).alias(names[0]), F.slice(b, 1, n).alias(names[1]))
