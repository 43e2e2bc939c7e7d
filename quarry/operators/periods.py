"""Rows in time order: periods of an unchanged value, and repeats within a short time.

A key can hold any share of the rows (records without an id all share one key), so no
function here orders all rows of a key in one task. Time is cut into slices first; the
slices are worked on side by side, and only their short results meet per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions._cols import quoted

SLICE_GAPS = 60


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Neighbouring runs (_value, _from, _to, _rows) of each key become one where the value is equal.
    in_order = Window.partitionBy(*keys).orderBy("_from")
    opens = F.lag(F.lit(True)).over(in_order).isNull() | ~F.lag("_value").over(in_order).eqNullSafe(F.col("_value"))
    numbered = runs.withColumn("_opens", opens.cast("int"))
    numbered = numbered.withColumn("_run", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.first("_value").alias("_value"),
        F.min("_from").alias("_from"),
        F.max("_to").alias("_to"),
        F.sum("_rows").alias("_rows"),
    )


def value_periods(
    rows: DataFrame, keys: Sequence[str], value: str, time: str, then_by: Sequence[str] = (), count: str = "rows"
) -> DataFrame:
    """Each key's periods of unchanged value: ``keys, period, value, first_seen, last_seen, count``.

    The rows of a key are ordered by ``time``, then the ``then_by`` columns. Rows that
    follow each other with an equal value (NULL equals NULL) form a period, so a return
    to an earlier value starts a new one. Periods are numbered from 1 in time order.

    Each day's rows are condensed on their own before a key's days are put together, so
    a key with a large share of the rows is spread over as many tasks as it has days.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    at = F.struct(quoted(time).alias("time"), *[quoted(c) for c in then_by])
    runs = rows.select(
        *[quoted(k).alias(n) for k, n in zip(keys, names)],
        F.to_date(quoted(time)).alias("_day"),
        quoted(value).alias("_value"),
        at.alias("_from"),
        at.alias("_to"),
        F.lit(1).cast("bigint").alias("_rows"),
    )
    days = _merge_runs(runs, [*names, "_day"]).drop("_day", "_run")
    return _merge_runs(days, names).select(
        *[F.col(n).alias(k) for k, n in zip(keys, names)],
        F.col("_run").cast("int").alias("period"),
        F.col("_value").alias(value),
        F.col("_from.time").alias("first_seen"),
        F.col("_to.time").alias("last_seen"),
        F.col("_rows").alias(count),
    )


def _seconds(time: Column) -> Column:
    # Whole seconds since 1970 of a time without zone, free of the session's time zone.
    return F.unix_date(F.to_date(time)) * F.lit(86400).cast("bigint") + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def repeats_within(
    rows: DataFrame, content: Sequence[str], time: str, id_column: str, seconds: int, earlier: str = "earlier_id"
) -> DataFrame:
    """Rows whose closest earlier row with equal content is at most ``seconds`` older.

    Adds that row's id as ``earlier``. Rows are ordered by ``time``, then ``id_column``;
    contents are equal when all ``content`` columns are, and NULL equals NULL. ``time``
    has no time zone.

    Time is cut into slices 60 times as long as the gap, so the rows of one very frequent
    content are spread over many tasks. A row near the end of a slice is also shown to
    the next one, as the first row there may repeat it; about one row in 60 is copied.
    """
    names = [f"_k{i}" for i in range(len(content))]
    width = max(seconds, 1) * SLICE_GAPS
    at = _seconds(quoted(time))
    own = F.floor(at / width)
    slices = F.when(at >= (own + 1) * width - seconds, F.array(own, own + 1)).otherwise(F.array(own))
    keyed = rows.select("*", *[quoted(c).alias(n) for c, n in zip(content, names)], own.alias("_own"))
    keyed = keyed.withColumn("_slice", F.explode(slices))
    in_order = Window.partitionBy(*names, "_slice").orderBy(quoted(time), quoted(id_column))
    before = F.lag(F.struct(quoted(time).alias("time"), quoted(id_column).alias("id"))).over(in_order)
    found = keyed.withColumn("_before", before).where(F.col("_slice") == F.col("_own"))
    close = quoted(time) - F.col("_before.time") <= F.make_dt_interval(secs=F.lit(seconds))
    return found.where(close).select(*[quoted(c) for c in rows.columns], F.col("_before.id").alias(earlier))
