"""Intermediate tables in the folder that the whole cluster shares, and rows told apart for good."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

__all__ = ["numbered", "stored"]

FILE_ROWS = 1 << 40


def numbered(docs: DataFrame) -> DataFrame:
    """``row``, a number that each row keeps, and ``doc``, a struct of all its columns.

    Rows of Parquet files are numbered by file and by place in the file, whichever way
    Spark splits the files among tasks. That changes with the number of cores, so the
    numbers of ``monotonically_increasing_id`` can't be matched between two reads. Any
    other table is numbered once and stored. The list of files, one short row for each,
    is broadcast.
    """
    doc = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]).alias("doc")
    try:
        placed = docs.select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_place"), doc)
    except AnalysisException:
        return stored(docs.select(F.monotonically_increasing_id().alias("row"), doc))
    files = placed.select("_path").distinct()
    files = stored(files.withColumn("_file", F.row_number().over(Window.orderBy("_path")).cast("long")))
    return placed.join(F.broadcast(files), "_path").select((F.col("_file") * FILE_ROWS + F.col("_place")).alias("row"), "doc")
