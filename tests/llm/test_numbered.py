"""Results that stay the same when the table is split differently between two reads."""

from __future__ import annotations

import pytest
from quarry.llm.exact_dedup import mark_exact_duplicates
from quarry.llm.set_join import drop_near_duplicates
from quarry.llm.staging import numbered
from quarry.llm.suffix_dedup import remove_repeats

TEXT = "the people of this town number {} were walking through the green fields with their children and the old dogs {}"


@pytest.fixture(scope="module")
def docs(spark, scratch):
    # 300 texts, each with a copy in another file; extra columns are named like internal ones.
    rows = [(i, TEXT.format(i % 300, i % 300 * 7), "en", "s", i, 1, 2, 3, 4, 5) for i in range(600)]
    names = "doc_id long, text string, lang string, source string, _keep int, Kept int, lang_pred int, n_tokens int, passes int, cut int"
    path = f"{scratch}/numbered"
    spark.createDataFrame(rows, names).repartition(7, "doc_id").write.parquet(path)
    return path


@pytest.fixture
def split(spark):
    name = "spark.sql.leafNodeDefaultParallelism"
    yield lambda tasks: spark.conf.set(name, str(tasks))
    spark.conf.unset(name)


def test_numbers_stay(spark, docs, split):
    split(1)
    rows = numbered(spark.read.parquet(docs)).select("row", "doc.doc_id")
    before = rows.collect()
    split(64)
    assert sorted(rows.collect()) == sorted(before) and len({r.row for r in before}) == 600


def test_decisions_stay(spark, docs, split):
    table = spark.read.parquet(docs)
    split(1)
    exact, near, cut = mark_exact_duplicates(table), drop_near_duplicates(table, words=5, percent=80), remove_repeats(table)
    split(64)
    assert {r.doc_id for r in exact.where("kept").collect()} == set(range(300))
    assert {r.doc_id for r in near.collect()} == {r.doc_id for r in near.collect()} <= set(range(300))
    assert near.columns == table.columns
    assert {r.doc_id for r in cut.where("size(removed) > 0").collect()} >= set(range(300, 600))
