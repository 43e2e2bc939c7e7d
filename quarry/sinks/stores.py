"""Database, warehouse, document-store and catalog sinks.

Writes to outside stores are at-least-once: Spark may rerun a failed task, and a
rerun of an append repeats its rows. Overwrite and create modes are safe to
repeat as whole jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.sinks.files import publish_version


def _jdbc(df: DataFrame, conn: Mapping[str, str], table: str, batch_size: int, partitions: int | None):
    w = df.write.format("jdbc").options(**dict(conn)).option("dbtable", table)
    w = w.option("batchsize", batch_size)
    if partitions:
        # Bounds the number of open connections; Spark coalesces to this many tasks.
        w = w.option("numPartitions", partitions)
    return w


def sink_jdbc_overwrite(
    df: DataFrame,
    conn: Mapping[str, str],
    table: str,
    batch_size: int = 10000,
    partitions: int | None = None,
    truncate: bool = False,
) -> None:
    """Replace a database table with the rows."""
    _jdbc(df, conn, table, batch_size, partitions).option("truncate", truncate).mode(
        "overwrite"
    ).save()


def sink_jdbc_create(
    df: DataFrame,
    conn: Mapping[str, str],
    table: str,
    batch_size: int = 10000,
    partitions: int | None = None,
) -> None:
    """Create and fill a database table, failing if it already exists."""
    _jdbc(df, conn, table, batch_size, partitions).mode("errorifexists").save()


def sink_warehouse(
    df: DataFrame,
    conn: Mapping[str, str],
    schema: str,
    table: str,
    batch_size: int = 10000,
    partitions: int | None = None,
) -> None:
    """Create and fill a schema-qualified warehouse table, failing if it exists."""
    sink_jdbc_create(df, conn, f"{schema}.{table}", batch_size, partitions)


def sink_documents(df: DataFrame, target: str, format: str = "json", **options: str) -> None:
    """Append one document per row to a collection; a rerun appends the rows again.

    ``format`` is a document-store connector name, or ``json`` to append JSON
    Lines files to a folder that stands for the collection.
    """
    w = df.write.format(format).mode("append").options(**options)
    if format == "json":
        w = w.option("ignoreNullFields", False)
    w.save(target)


def register_table(
    spark: SparkSession, namespace: str, table: str, location: str, format: str = "parquet"
) -> None:
    """Point an external catalog table at ``location``, creating namespace and table if missing.

    Only metadata changes; no files are removed. A managed table of the same name
    (whose files the catalog owns) is refused rather than repointed.
    """
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        kind = spark.catalog.getTable(f"{namespace}.{table}").tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{namespace}.{table} is a {kind} table; refusing to repoint it")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{namespace}.{table}")
    else:
        spark.sql(f"CREATE TABLE {name} USING {format} LOCATION '{location}'")


def sink_catalog_table(
    spark: SparkSession,
    df: DataFrame,
    namespace: str,
    table: str,
    uri: str,
    format: str = "parquet",
) -> str:
    """Publish ``df`` as a new version under ``uri`` and point the catalog table at it.

    Readers of the table switch to the new files once they are complete;
    earlier versions stay where they are. Returns the new version's path.
    """
    path = publish_version(df, uri, format)
    register_table(spark, namespace, table, path, format)
    return path
