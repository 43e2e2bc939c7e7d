"""File sinks: Parquet, CSV, JSON records and object stores, plus versioned publishing.

Every sink takes a save mode and defaults to failing on an existing path; a
caller who wants Spark to replace a path passes ``mode='overwrite'`` knowingly.
The jobs themselves never delete: a recurring output is published as a new
``version=`` folder under its base path, and readers take the newest complete
version (:func:`read_latest`), so a rerun replaces what readers see while a
failed run leaves the previous version in place. Rows go from the executors
straight to storage; nothing is collected on the driver.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COLUMN = "version"


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str] | None):
    w = df.write.mode(mode)
    return w.partitionBy(*partition_by) if partition_by else w


def sink_parquet(
    df: DataFrame, uri: str, mode: str = "errorifexists", partition_by: Sequence[str] | None = None
) -> None:
    """Write Parquet; by default fail if the path exists."""
    _writer(df, mode, partition_by).parquet(uri)


def sink_csv(
    df: DataFrame, uri: str, mode: str = "errorifexists", partition_by: Sequence[str] | None = None
) -> None:
    """Write CSV with a header and no row index.

    Quotes inside cells are doubled, and spaces at both ends of a cell are kept
    (Spark's writer trims them unless told not to).
    """
    (
        _writer(df, mode, partition_by)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(uri)
    )


def sink_json_records(
    df: DataFrame, uri: str, mode: str = "errorifexists", partition_by: Sequence[str] | None = None
) -> None:
    """Write one JSON object per row (JSON Lines), keeping NULL fields as null.

    Lines rather than one array per file, so that readers can split the files.
    """
    _writer(df, mode, partition_by).option("ignoreNullFields", False).json(uri)


def sink_json_array(df: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """Write all rows as one JSON array of objects in a single file, NULL fields kept.

    Meant for small summaries (a few groups): every row is gathered into one
    value, so one task writes it. Large tables belong in :func:`sink_json_records`.
    """
    array = F.to_json(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in df.columns])), {"ignoreNullFields": "false"})
    df.agg(array.alias("value")).write.mode(mode).text(uri)


def sink_object_store(
    df: DataFrame, uri: str, format: str = "parquet", mode: str = "errorifexists", **options: str
) -> None:
    """Publish straight to a bucket through its Hadoop file system (s3a://, gs://, abfs://).

    ``format`` is a Spark source name, or ``json-array`` for :func:`sink_json_array`.
    """
    if format == "csv":
        sink_csv(df, uri, mode)
    elif format == "json":
        sink_json_records(df, uri, mode)
    elif format == "json-array":
        sink_json_array(df, uri, mode)
    else:
        df.write.format(format).mode(mode).options(**options).save(uri)


def new_version_path(base: str) -> str:
    """A fresh ``version=`` folder under ``base``; names sort in time order."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{base.rstrip('/')}/{VERSION_COLUMN}={stamp}-{uuid.uuid4().hex[:8]}"


def newest_complete(
    spark: SparkSession, base: str, column: str, order: Callable[[str], object] = str
) -> str | None:
    """The ``column=value`` folder under ``base`` with the largest value among those written completely."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{column}=*/_SUCCESS")
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []
    folders = [status.getPath().getParent().toString() for status in found]
    return max(folders, key=lambda folder: order(folder.rsplit("=", 1)[1]), default=None)


def publish_version(df: DataFrame, base: str, format: str = "parquet") -> str:
    """Write ``df`` as a new version under ``base`` and return its path.

    Earlier versions stay untouched; :func:`read_latest` reads the newest one.
    """
    path = new_version_path(base)
    sink_object_store(df, path, format)
    return path


def read_latest(
    spark: SparkSession,
    base: str,
    format: str = "parquet",
    schema: str | T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """The newest version published under ``base`` by :func:`publish_version`.

    Only that version's folder is read, also when it has no rows. A run that failed
    while writing left no ``_SUCCESS`` file and is skipped in favour of the last
    complete version.
    """
    newest = newest_complete(spark, base, VERSION_COLUMN)
    if newest is None:
        raise FileNotFoundError(f"no complete version under {base}")
    reader = spark.read.format(format).options(**options)
    if format == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(newest)


def json_record(*cols: str | Column) -> Column:
    """One JSON object per row from the given columns (all by default), NULLs kept."""
    struct = F.struct(*cols) if cols else F.struct("*")
    return F.to_json(struct, {"ignoreNullFields": "false"})


def to_json_records(df: DataFrame, col: str = "record") -> DataFrame:
    """Add a column holding each row as a JSON object, NULL fields kept."""
    return df.withColumn(col, json_record(*[F.col(f"`{c}`") for c in df.columns]))
