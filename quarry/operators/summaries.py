"""Grouped summaries and column profiles.

All grouped aggregates use Spark's hash aggregate with a partial (map-side)
step, so a hot key costs one small partial row per task before the shuffle
rather than one shuffled row per input row. NULL keys form their own group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions._cols import quoted
from quarry.operators.ranks import FINAL_WINDOW_ROWS, REFINE_BINS, values_at_ranks

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_SIZE = 16384
MERGE_TASKS = 256


def _keys(keys: str | Sequence[str]) -> list[Column]:
    return [quoted(keys)] if isinstance(keys, str) else [quoted(k) for k in keys]


def count_by(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows per key: the key columns and ``count``."""
    return df.groupBy(*_keys(keys)).count()


def group_sizes(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows per key, returning only ``count``; the key is grouped on but not kept."""
    return count_by(df, keys).select("count")


def mean_by(df: DataFrame, keys: str | Sequence[str], col: str, alias: str) -> DataFrame:
    """Mean of the non-NULL values per key; a group with none gives NULL."""
    return df.groupBy(*_keys(keys)).agg(F.avg(quoted(col)).cast("double").alias(alias))


def mean_by_strict(df: DataFrame, keys: str | Sequence[str], col: str, alias: str) -> DataFrame:
    """Mean per key, where one missing value makes the whole group's mean missing."""
    c = quoted(col)
    strict = F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))
    return df.groupBy(*_keys(keys)).agg(strict.cast("double").alias(alias))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column; NULL is one value."""
    return df.select(quoted(col)).distinct()


def bar_series(
    df: DataFrame, label: str, value: str, combine: str = "sum", alias: str | None = None
) -> DataFrame:
    """The (label, value) table behind a bar chart.

    Repeated labels stack (``sum``), or overlap so that the tallest shows (``max``).
    """
    agg = {"sum": F.sum, "max": F.max}[combine]
    return df.groupBy(quoted(label)).agg(agg(quoted(value)).alias(alias or value))


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column with its 1-based position, its Spark SQL type and its non-NULL count.

    One aggregate pass counts every column at once; the wide row is then turned
    into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(quoted(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"n{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries))


def numeric_columns(df: DataFrame, integral_only: bool = False) -> list[str]:
    """Names of the numeric columns, in table order."""
    kinds = T.IntegralType if integral_only else T.NumericType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # One (column, value) row per non-missing cell. NaN counts as missing.
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column"), quoted(c).cast("double").alias("value"))
            for c in columns
        ]
    )
    return (
        df.select(F.inline(pairs))
        .withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
        .where(F.col("value").isNotNull())
    )


def _exact_quartiles(
    values: DataFrame | Callable[[list[str]], DataFrame],
    stats: list,
    bins: int = REFINE_BINS,
    final_rows: int = FINAL_WINDOW_ROWS,
) -> dict:
    """Quartiles by linear interpolation at position p*(count-1) of the ascending values, exactly.

    ``stats`` holds (column, count, min, max) per column; returns column -> (q25, median, q75).
    The values at the neighbouring ranks come from :func:`values_at_ranks`.
    """
    needs, ranks, spans = {}, {}, {}
    for column, count, vmin, vmax in stats:
        if not count:
            continue
        spans[column] = (count, vmin, vmax)
        for p in QUARTILES:
            at = p * (count - 1)
            lo, hi = math.floor(at), math.ceil(at)
            needs[(column, p)] = (lo, hi, at - lo)
            ranks.setdefault(column, set()).update((lo, hi))
    value_at = values_at_ranks(values, spans, {c: sorted(r) for c, r in ranks.items()}, bins, final_rows)
    out = {}
    for column, count, _, _ in stats:
        if not count:
            continue
        qs = []
        for p in QUARTILES:
            lo, hi, frac = needs[(column, p)]
            v_lo, v_hi = value_at[(column, lo)], value_at[(column, hi)]
            qs.append(v_lo + (v_hi - v_lo) * frac)
        out[column] = tuple(qs)
    return out


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    exact: bool = True,
    final_rows: int = FINAL_WINDOW_ROWS,
    bins: int = REFINE_BINS,
) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per numeric column.

    Statistics skip NULL and NaN and come back as doubles, all NULL for a column
    with no values; ``std`` is NULL below two values. With ``exact=True`` the
    quartiles interpolate linearly between neighbouring values; with ``exact=False``
    they are approximate, see :func:`approx_quartiles_by`. ``final_rows`` and
    ``bins`` tune the exact search (see :func:`_exact_quartiles`).
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    values = _long_values(df, columns)
    aggs = [F.count("value"), F.avg("value"), F.stddev_samp("value"), F.min("value"), F.max("value")]
    # One row per column: a small result, collected once and reused below.
    found = {r[0]: tuple(r[1:]) for r in values.groupBy("column").agg(*aggs).collect()}
    if exact:
        stats = [(c, v[0], v[3], v[4]) for c, v in found.items()]
        quart = _exact_quartiles(lambda cols: _long_values(df, cols), stats, bins, final_rows)
    else:
        quart = {r[0]: (r.q25, r.median, r.q75) for r in approx_quartiles_by(values, "column", "value").collect()}
    rows = []
    for c in columns:
        count, mean, std, vmin, vmax = found.get(c, (0, None, None, None, None))[:5]
        q25, median, q75 = quart.get(c, (None, None, None))
        rows.append((c, count, mean, std, vmin, q25, median, q75, vmax))
    schema = (
        "column string, count bigint, mean double, std double, min double, "
        "q25 double, median double, q75 double, max double"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def approx_quartiles_by(df: DataFrame, keys: str | Sequence[str], col: str) -> DataFrame:
    """Per group: the number of non-missing values ``n`` and their approximate quartiles.

    Each quartile is one of the group's values. Its rank is off by 0.04 % of the group's
    size in 99 of 100 cases and practically never by 0.1 %; groups of up to 16,384
    values are exact. Every task sketches its part of a group, 256 tasks merge these
    sketches and one merges the rest, so no task gets a sketch from every input task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    names = [f"_k{i}" for i in range(len(keys))]
    value = F.nanvl(quoted(col).cast("double"), F.lit(None).cast("double"))
    rows = df.select(
        *[quoted(k).alias(n) for k, n in zip(keys, names)],
        (F.spark_partition_id() % MERGE_TASKS).alias("_slot"),
        value.alias("_v"),
    )
    parts = rows.groupBy(*names, "_slot").agg(F.count("_v").alias("_n"), F.kll_sketch_agg_double("_v", SKETCH_SIZE).alias("_s"))
    merged = parts.groupBy(*names).agg(F.sum("_n").alias("n"), F.kll_merge_agg_double("_s", SKETCH_SIZE).alias("_s"))

    def quantile(p: float) -> Column:
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("_s", F.lit(p)))

    return merged.select(
        *[F.col(n).alias(k) for k, n in zip(keys, names)],
        "n",
        *[quantile(p).alias(name) for p, name in zip(QUARTILES, ("q25", "median", "q75"))],
    )
