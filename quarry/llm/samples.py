"""Bounded samples of rows to train small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def hashed_sample(rows: DataFrame, key: Column, strata: Column, size: int) -> tuple[DataFrame, list]:
    """About ``size`` rows of each stratum, and the strata found, in order.

    A row is taken when the hash of its key falls under its stratum's threshold, so the
    sample doesn't depend on how the rows are stored. The thresholds come from one count
    per stratum, so the sample stays this small however large the table grows. NULL
    strata are left out.
    """
    rows = rows.withColumn("_stratum", strata).filter("_stratum IS NOT NULL")
    counts = {r["_stratum"]: r["count"] for r in rows.groupBy("_stratum").count().collect()}
    taken = F.lit(False)
    for stratum, n in counts.items():
        taken |= (F.col("_stratum") == F.lit(stratum)) & (F.pmod(F.xxhash64(key), F.lit(BUCKETS)) < int(BUCKETS * size / n) + 1)
    return rows.filter(taken).drop("_stratum"), sorted(counts)
