"""File sources: CSV, Parquet, JSON records, object stores and document exports.

Readers take a declared schema wherever the layout is known: inference costs an
extra pass over the data and can change types from one file to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import read_table, table_path

__all__ = [
    "csv_rejects",
    "read_table",
    "scan_csv",
    "scan_csv_checked",
    "scan_csv_inferred",
    "scan_documents",
    "scan_json_records",
    "scan_object_store",
    "scan_parquet",
    "table_path",
]


def scan_csv(
    spark: SparkSession,
    uri: str,
    schema: str | T.StructType,
    header: bool,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV into declared columns by position.

    Header names, when present, are skipped and not checked against the schema.
    A cell that does not fit its type becomes NULL and the row stays. Doubled
    quotes inside quoted cells are read as one quote.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(uri)
    )


CORRUPT_RECORD = "_corrupt_record"


def scan_csv_checked(
    spark: SparkSession,
    uri: str,
    schema: str | T.StructType,
    header: bool,
) -> DataFrame:
    """Read CSV like :func:`scan_csv`, keeping the raw text of every line that did not fit.

    The result has the declared columns plus ``_corrupt_record``: NULL for a
    clean line, the line's text when a cell did not fit its type (that cell is
    NULL, the rest are kept). Spark fills this column reliably only when the
    whole line is parsed, so the result is materialised once with a reliable
    ``checkpoint()`` into the session's checkpoint folder, and later queries,
    including ones that read only the rejects, read that copy.
    """
    from quarry.session import checkpoint_root

    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_raw = T.StructType([*declared.fields, T.StructField(CORRUPT_RECORD, T.StringType())])
    df = (
        spark.read.schema(with_raw)
        .option("header", header)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .csv(uri)
    )
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def csv_rejects(checked: DataFrame) -> DataFrame:
    """The lines of a :func:`scan_csv_checked` result whose cells did not all fit."""
    return checked.where(F.col(CORRUPT_RECORD).isNotNull())


def scan_csv_inferred(
    spark: SparkSession,
    uri: str,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read CSV taking names from the header and types from the values.

    Costs an extra pass to infer types; prefer :func:`scan_csv`. An empty cell is
    NULL; any further ``null_tokens`` are turned into NULL after the read, since
    the reader accepts only one token.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .csv(uri)
    )
    if null_tokens:
        tokens = list(null_tokens)
        df = df.select(
            *[
                (F.when(~F.col(f"`{f.name}`").isin(tokens), F.col(f"`{f.name}`")).alias(f.name))
                if isinstance(f.dataType, T.StringType)
                else F.col(f"`{f.name}`")
                for f in df.schema.fields
            ]
        )
    return df


def scan_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read a Parquet dataset (a file or a folder of files)."""
    return spark.read.parquet(uri)


def scan_json_records(
    spark: SparkSession, uri: str, schema: str | T.StructType, layout: str
) -> DataFrame:
    """Read JSON records matched to the schema by name; a missing key is NULL.

    ``layout`` is ``'lines'`` (one object per line, splittable) or ``'array'`` (a
    whole file holding one JSON array, read as one unit). Reading lines as an
    array silently returns one row, so the layout is not guessed.
    """
    if layout not in ("lines", "array"):
        raise ValueError("layout must be 'lines' or 'array'")
    return spark.read.schema(schema).option("multiLine", layout == "array").json(uri)


def scan_object_store(
    spark: SparkSession,
    uri: str,
    format: str,
    schema: str | T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read an object in place from any Hadoop file system URI (s3a://, gs://, file://).

    Tasks read their byte ranges straight from the store; nothing is downloaded
    to one machine first.
    """
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def scan_documents(
    spark: SparkSession,
    source: str,
    schema: str | T.StructType,
    format: str = "json",
    drop_id: bool = True,
    **options: str,
) -> DataFrame:
    """Read every document of a collection with declared fields.

    ``format`` is a document-store connector name, or ``json`` for an export in
    JSON Lines. The store's ``_id`` is left out unless ``drop_id`` is false.
    """
    df = spark.read.format(format).schema(schema).options(**options).load(source)
    return df.drop("_id") if drop_id and "_id" in df.columns else df
