"""Exact duplicates against SQL, and hand-made cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, mark_exact_duplicates
from tests.oracle import assert_same_rows, duckdb_rows


def test_document_copies_match_sql(spark, sf_medium):
    assert_same_rows(document_copies(spark, sf_medium).collect(), duckdb_rows(sf_medium, DOCUMENT_COPIES_SQL))


def odd_table(spark, scratch, name):
    rows = [
        (5, "same  text", "a"), (2, "same\n\ttext", None), (9, "same text", "c"), (1, "other", "d"),
        (7, None, "e"), (6, "", "f"), (4, "twice", "g"), (4, "twice", "g"), (None, "twice", "h"),
        (None, "no id", None), (None, "no id", None), (3, "long " * 50_000, "i"), (8, "long " * 50_000 + "x", "j"),
    ]
    path = f"{scratch}/{name}"
    spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4).write.parquet(path)
    return spark.read.parquet(path)


def check_odd(out):
    rows = {}
    for r in out.collect():
        rows.setdefault(r.doc_id, []).append(r)
    assert {i: (rows[i][0].keep_id, rows[i][0].group_size, rows[i][0].kept) for i in (1, 2, 5, 9, 6, 7, 3, 8)} == {
        1: (1, 1, True), 2: (2, 3, True), 5: (2, 3, False), 9: (2, 3, False),
        6: (6, 2, True), 7: (6, 2, False), 3: (3, 1, True), 8: (8, 1, True),
    }
    assert sorted(r.kept for r in rows[4]) == [False, True]
    assert sorted((r.keep_id or 0, r.kept) for r in rows[None]) == [(0, False), (0, True), (4, False)]


def test_odd_rows(spark, scratch):
    check_odd(mark_exact_duplicates(odd_table(spark, scratch, "copies")))


def test_texts_that_share_a_fingerprint_stay_apart(spark, scratch):
    docs = odd_table(spark, scratch, "collisions")
    check_odd(mark_exact_duplicates(docs, fingerprint=lambda text: F.substring(F.md5(text), 1, 1)))
    check_odd(mark_exact_duplicates(docs, fingerprint=lambda text: F.lit("one")))


def test_empty_table(spark):
    assert mark_exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
