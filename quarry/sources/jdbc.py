"""Database sources over JDBC.

A table is read in parallel ranges of a numeric column; without one, Spark uses
a single connection and a single task for the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RangePartitioning:
    """Split a read into ``partitions`` ranges of ``column`` between the bounds.

    The bounds only shape the ranges; rows outside them are still read, by the
    first and last ranges.
    """

    column: str
    lower: int
    upper: int
    partitions: int


def _reader(spark: SparkSession, conn: Mapping[str, str], fetch_size: int):
    return spark.read.format("jdbc").options(**dict(conn)).option("fetchsize", fetch_size)


def scan_jdbc_table(
    spark: SparkSession,
    conn: Mapping[str, str],
    table: str,
    partitioning: RangePartitioning | None = None,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """Read a whole table. ``conn`` holds ``url`` and, as needed, ``user``, ``password``, ``driver``.

    Further reader ``options`` pass through, for example ``pushDownPredicate='false'``
    for databases that cannot filter some column types.
    """
    reader = _reader(spark, conn, fetch_size).options(**options).option("dbtable", table)
    return _partitioned(reader, partitioning)


def scan_jdbc_query(
    spark: SparkSession,
    conn: Mapping[str, str],
    sql: str,
    partitioning: RangePartitioning | None = None,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """Read the result of a query that the database evaluates.

    The query is wrapped as a derived table, which, unlike the ``query`` option,
    can be split into parallel ranges.
    """
    sub = f"({sql}) quarry_subquery"
    reader = _reader(spark, conn, fetch_size).options(**options).option("dbtable", sub)
    return _partitioned(reader, partitioning)


def _partitioned(reader, partitioning: RangePartitioning | None) -> DataFrame:
    if partitioning is not None:
        reader = (
            reader.option("partitionColumn", partitioning.column)
            .option("lowerBound", partitioning.lower)
            .option("upperBound", partitioning.upper)
            .option("numPartitions", partitioning.partitions)
        )
    return reader.load()
