"""Exact order statistics without sorting a whole column in one task.

Given (column, value) rows, :func:`values_at_ranks` returns the value found at
chosen 0-based ranks of each column's ascending values. Sorting a column in a
single task (a window over the whole column) or holding all its distinct values
in memory (the ``percentile`` aggregate) does not scale, so each wanted rank is
found by narrowing a value window instead. One pass counts the window's values
in buckets, and the bucket that holds the rank becomes the next window. Each pass
is a parallel scan with a map-side partial aggregate. Only bucket counts are
shuffled, and one row per wanted rank reaches the driver. Once a window holds at
most ``final_rows`` values, a sort of just those values finishes the search.
Windows that coincide (for example the first window of every rank of a column)
are searched together, so each value is read once per pass.

A window that spans more than a factor of two is cut by sign and sixteenths of a
power of two, every other one into ``bins`` buckets of equal width. A double has
52 bits below its power of two and 1,024 buckets settle 10 of them, so a search
needs at most seven passes, whatever the values are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REFINE_BINS = 1024
FINAL_WINDOW_ROWS = 1_000_000
POWER_PARTS = 16


def _within_factor_two(low: float, high: float) -> bool:
    return 0 < low <= high <= 2 * low < math.inf or -math.inf < 2 * high <= low <= high < 0


def _power_bucket(value: Column) -> Column:
    """A number that never falls as the value grows, and differs for values a factor of two apart."""
    part = F.floor(F.least(F.log2(F.abs(value)), F.lit(1024.0)) * POWER_PARTS) + 1100 * POWER_PARTS
    return F.when(value == 0, 0).otherwise(F.signum(value).cast("int") * part)


def _tables(spark, windows: dict, wanted: list):
    w_rows = [(wid, col, lo, hi, not _within_factor_two(lo, hi)) for wid, (col, lo, hi) in windows.items()]
    w_table = spark.createDataFrame(w_rows, "wid int, w_column string, w_lo double, w_hi double, w_wide boolean")
    r_table = spark.createDataFrame(wanted, "target int, r_wid int, w_rank long")
    return w_table, r_table


def _in_windows(values: DataFrame, windows: DataFrame) -> DataFrame:
    # The window table has at most one row per wanted rank, a size set by the
    # caller and not by the data, so it is broadcast.
    cond = (
        (F.col("column") == F.col("w_column"))
        & (F.col("value") >= F.col("w_lo"))
        & (F.col("value") <= F.col("w_hi"))
    )
    return values.join(F.broadcast(windows), cond, "inner")


def _locate(counts: DataFrame, order: str, weight: str, ranks: DataFrame) -> DataFrame:
    # Running totals per window in ``order``; keep the row whose rank range holds each wanted rank.
    w = Window.partitionBy("wid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumn("upto", F.sum(weight).over(w))
    cond = (
        (F.col("wid") == F.col("r_wid"))
        & (F.col("upto") - F.col(weight) <= F.col("w_rank"))
        & (F.col("w_rank") < F.col("upto"))
    )
    return running.join(F.broadcast(ranks), cond, "inner")


def _refine(values: DataFrame, windows: dict, wanted: list, bins: int) -> dict:
    """One pass: for each wanted rank, the bucket of its window holding it, as a new window."""
    w_table, r_table = _tables(values.sparkSession, windows, wanted)
    even = F.least(F.width_bucket("value", "w_lo", "w_hi", F.lit(bins)), F.lit(bins))
    bucket = F.when(F.col("w_wide"), _power_bucket(F.col("value"))).otherwise(even)
    hist = (
        _in_windows(values, w_table)
        .groupBy("wid", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    )
    located = _locate(hist, "bucket", "cnt", r_table).collect()
    return {
        r["target"]: (r["vmin"], r["vmax"], r["w_rank"] - (r["upto"] - r["cnt"]), r["cnt"])
        for r in located
    }


def _finish(values: DataFrame, windows: dict, wanted: list) -> dict:
    """The value at each wanted rank, by sorting only the values inside the windows.

    Each window holds at most ``final_rows`` values by construction, and equal
    values are first combined into one row with their multiplicity, so the
    sort per window is bounded and shrinks further with repeated values.
    """
    w_table, r_table = _tables(values.sparkSession, windows, wanted)
    counted = _in_windows(values, w_table).groupBy("wid", "value").agg(F.count(F.lit(1)).alias("m"))
    return {r["target"]: r["value"] for r in _locate(counted, "value", "m", r_table).collect()}


def _group_windows(state: dict, columns: dict, targets) -> tuple[dict, list]:
    ids: dict = {}
    wanted = []
    for t in targets:
        lo, hi, rank, _ = state[t]
        wid = ids.setdefault((columns[t], lo, hi), len(ids))
        wanted.append((t, wid, rank))
    return {wid: key for key, wid in ids.items()}, wanted


def values_at_ranks(
    values: DataFrame | Callable[[list[str]], DataFrame],
    stats: Mapping[str, tuple[int, float, float]],
    ranks: Mapping[str, Sequence[int]],
    bins: int = REFINE_BINS,
    final_rows: int = FINAL_WINDOW_ROWS,
) -> dict[tuple[str, int], float]:
    """The value at each wanted 0-based rank of each column's ascending non-NULL values.

    ``values`` has columns ``column`` (string) and ``value`` (double, no NULLs),
    or is a function that builds those rows for a list of columns; then each
    pass reads only the columns whose search is still open, so later passes
    scan less. ``stats`` gives each column's (count, min, max); ``ranks`` the
    ranks wanted per column, each below that column's count. Returns
    (column, rank) -> value.
    """

    def rows_for(targets_left) -> DataFrame:
        if isinstance(values, DataFrame):
            return values
        return values(sorted({columns[t] for t in targets_left}))

    targets = {}
    for column, wanted in ranks.items():
        count, vmin, vmax = stats[column]
        for rank in wanted:
            targets.setdefault((column, rank), (vmin, vmax, rank, count))
    keys = list(targets)
    columns = {i: k[0] for i, k in enumerate(keys)}
    state = {i: targets[k] for i, k in enumerate(keys)}  # target -> (lo, hi, rank within, count)
    found: dict[int, float] = {}
    while True:
        for i, (lo, hi, _, _) in state.items():
            if i not in found and lo == hi:
                found[i] = lo
        wide = [i for i, s in state.items() if i not in found and s[3] > final_rows]
        if not wide:
            break
        state.update(_refine(rows_for(wide), *_group_windows(state, columns, wide), bins))
    rest = [i for i in state if i not in found]
    if rest:
        found.update(_finish(rows_for(rest), *_group_windows(state, columns, rest)))
    return {keys[i]: v for i, v in found.items()}
