"""Exact duplicates: one stable keeper for every distinct text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import numbered
from quarry.session import checkpoint_root, read_table

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def squeeze_spaces(text: Column) -> Column:
    """Replace every run of ASCII white space by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Every input row with the columns that ``exact_duplicates`` adds; own ones of those names are replaced."""
    own = [c for c in docs.columns if c.lower() not in ADDED]
    return exact_duplicates(docs, **options).select(*(F.col("doc").getField(c).alias(c) for c in own), *ADDED)


def drop_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """The documents without those whose text a document with a smaller id has."""
    return exact_duplicates(docs, **options).filter("kept").select("doc.*")


def exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Every row as the struct ``doc``, with its keeper: ``keep_id, group_size, kept, text_sha256``.

    Texts are grouped by a 128-bit fingerprint and by their bytes, so two texts that
    share a fingerprint stay apart. Tasks combine their copies before the shuffle, so a
    text that fills a third of the table costs one row per task. The row with the
    smallest id stays; of rows that repeat that id, the first in the table's files, and rows
    without an id come last.
    """
    checkpoint_root(docs.sparkSession)
    rows = numbered(docs).withColumn("text", squeeze_spaces(F.col("doc").getField(text_column)))
    rows = rows.withColumn("print", fingerprint(F.col("text")))
    key = F.col("doc").getField(id_column)
    order = F.struct(key.isNull().alias("last"), key.alias("id"), F.col("row").alias("row"))

    def summed(part: DataFrame, *more: str) -> DataFrame:
        groups = part.groupBy("print", "text").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
        return groups.select("print", *more, "keep", "group_size", F.sha2("text", 256).alias("text_sha256"))

    def joined(part: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
        return part.join(groups, list(keys)).select(
            "doc",
            F.col("keep.id").alias("keep_id"),
            "group_size",
            (F.col("keep.row") == F.col("row")).alias("kept"),
            "text_sha256",
        )

    groups = summed(rows).checkpoint()
    shared = groups.groupBy("print").count().filter("count > 1").select("print")
    if shared.isEmpty():
        return joined(rows, groups, "print")
    shared = shared.checkpoint()
    apart = rows.join(shared, "print", "left_semi")
    return joined(rows.join(shared, "print", "left_anti"), groups, "print").unionByName(
        joined(apart, summed(apart, "text"), "print", "text")
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stands for its text and how many share it."""
    marked = mark_exact_duplicates(read_table(spark, tables_dir, "documents"))
    return marked.select("doc_id", *ADDED)


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY t) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       row_number() OVER (PARTITION BY t ORDER BY doc_id) = 1 AS kept,
       sha256(t) AS text_sha256
FROM texts
"""
