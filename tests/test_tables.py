"""Table operators and summaries on hand-built rows with NULLs, repeats and odd names."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.summaries import (
    approx_quartiles_by,
    bar_series,
    count_by,
    describe_numeric,
    distinct_values,
    group_sizes,
    mean_by,
    mean_by_strict,
    profile_columns,
)
from quarry.operators.tables import (
    append_records,
    cap_rows,
    coerce_records,
    drop_columns,
    drop_nested,
    drop_null_rows,
    fill_nulls,
    filter_equals,
    first_matches,
    preview,
    rename_columns,
    replace_with_last,
    sql_over_tables,
    zip_arrays,
    zip_by_position,
)
from quarry.functions import first_token


def test_drop_and_rename_reject_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])
    assert drop_columns(df, ["c", "b"], missing="ignore").columns == ["a"]
    with pytest.raises(ValueError):
        rename_columns(df, {"c": "d"})
    assert rename_columns(df, {"a": "Sp. Atk"}).columns == ["Sp. Atk", "b"]


def test_drop_null_rows_with_dotted_names_and_structs(spark):
    df = spark.createDataFrame(
        [(1, (1, None)), (None, (1, 2)), (3, None), (4, (5, 6))],
        "`Sp. Atk` int, s struct<x:int,y:int>",
    )
    got = drop_null_rows(df).collect()
    assert [r[0] for r in got] == [1, 4]
    assert drop_null_rows(df, subset=["Sp. Atk"]).count() == 3


def test_fill_nulls_by_type(spark):
    df = spark.createDataFrame([(None, None, None, None)], "n bigint, s string, b boolean, keep string")
    row = fill_nulls(df, 0, exclude=["keep"]).first()
    assert (row.n, row.s, row.b, row.keep) == (0, "0", False, None)


def test_project_and_derive(spark):
    from quarry.operators.tables import derive_columns, project

    df = spark.createDataFrame([(1, "a")], "`Sp. Atk` int, s string")
    assert project(df, "Sp. Atk", F.upper("s").alias("u")).first() == (1, "A")
    out = derive_columns(df, {"s": F.lit("b"), "n": F.col("`Sp. Atk`") * 2})
    assert out.columns == ["Sp. Atk", "s", "n"] and out.first() == (1, "b", 2)


def test_drop_nested_keeps_flat_columns(spark):
    df = spark.createDataFrame([(1, [1], {"a": 1}, (1,))], "a int, b array<int>, c map<string,int>, d struct<x:int>")
    assert drop_nested(df).columns == ["a"]


def test_replace_with_last_handles_case_only_renames(spark):
    df = spark.createDataFrame([("2025-01-02", 1)], "Date string, x int")
    out = replace_with_last(df, "Date", "date", first_token("Date", "-"))
    assert out.columns == ["x", "date"]
    assert out.first().date == "2025"


def test_filter_equals_is_pushed_to_the_scan(spark, scratch):
    path = f"{scratch}/filter_pushdown"
    spark.createDataFrame([("Asia", 1), ("asia", 2)], "c string, v int").write.mode("overwrite").parquet(path)
    df = filter_equals(spark.read.parquet(path), "c", "Asia")
    assert [r.v for r in df.collect()] == [1]
    from tests.test_functions import physical_plan

    assert "PushedFilters: [IsNotNull(c), EqualTo(c,Asia)]" in physical_plan(df)


def test_coerce_records_reports_errors(spark):
    df = spark.createDataFrame([("12", "x"), ("12.5", "y"), ("abc", None), (None, "z")], "price string, title string")
    out = coerce_records(df, {"price": "int", "title": "string", "extra": "int"}).collect()
    assert [r.price for r in out] == [12, None, None, None]
    assert [r.error is None for r in out] == [True, False, False, True]
    assert all(r.extra is None for r in out)


def test_sql_over_tables(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0)], "k string, v double")
    got = sql_over_tables(spark, "SELECT k, AVG(v) AS m FROM {t} GROUP BY k", t=df).first()
    assert got.m == 2.0


def test_preview_is_top_k_with_nulls_first(spark):
    df = spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (1, "a"), (2, "b")], "k int, s string")
    assert [r.k for r in preview(df, 3, ["k", "s"]).collect()] == [None, 1, 1]
    from tests.test_functions import physical_plan

    assert "TakeOrderedAndProject" in physical_plan(cap_rows(df, 2, ["k"]))


def test_capped_rows_equal_a_full_sort(spark, sf_medium):
    raw = spark.read.parquet(f"{sf_medium}/sales_records.parquet").repartition(100)
    order = ["order_id", *[c for c in raw.columns if c != "order_id"]]
    keys = [F.col(c).asc_nulls_first() for c in order]
    for n in (1, 20, 5000):
        assert cap_rows(raw, n, order).collect() == raw.orderBy(*keys).limit(n).collect()
    floats = spark.createDataFrame(
        [(float("nan"), 1), (None, 2)] + [(float(i % 7), i) for i in range(40)], "x double, i int"
    ).repartition(70)
    for n in (1, 3, 20, 41, 100):
        assert str(cap_rows(floats, n, ["x", "i"]).collect()) == str(floats.orderBy("x", "i").limit(n).collect())


def test_capped_rows_with_more_null_keys_than_wanted(spark):
    rows = spark.range(5000).repartition(90).selectExpr("if(id % 2 = 0, NULL, id) AS k", "id AS v")
    assert [r.v for r in cap_rows(rows, 1500, ["k", "v"]).collect()] == list(range(0, 3000, 2))


def test_the_last_merge_of_a_capped_slice_stays_small(spark, monkeypatch):
    from quarry.operators import tables

    kept, store = [], tables.stored

    def counting(rows):
        kept.append(store(rows))
        return kept[-1]

    monkeypatch.setattr(tables, "stored", counting)
    # Most keys are NULL, and one row has 200,000 copies.
    ids = spark.range(300_000).repartition(30)
    rows = ids.selectExpr("if(id % 10 = 0, id, NULL) AS k", "if(id < 100000, id, 150) AS v")
    got = [(r.k, r.v) for r in cap_rows(rows, 5000, ["k", "v"]).collect()]
    assert got == [(None, i) for i in range(1, 150) if i % 10] + [(None, 150)] * (5000 - 135)
    assert kept[-1].count() < 20_000
    distinct = cap_rows(ids.selectExpr("id AS k"), 5000)
    assert [r.k for r in distinct.collect()] == list(range(5000))
    assert 5000 <= kept[-1].count() < 20_000


def test_first_matches_and_positional_zip(spark):
    titles = spark.createDataFrame([(1, 0, "t0"), (1, 1, "t1"), (1, 2, "t2")], "page_id long, pos int, title string")
    prices = spark.createDataFrame([(1, 0, "p0"), (1, 1, "p1")], "page_id long, pos int, price string")
    assert zip_by_position(titles, prices).count() == 2
    assert first_matches(titles, 2).count() == 2
    arr = spark.createDataFrame([(["a", "b", "c"], ["x", "y"])], "a array<string>, b array<string>")
    zipped = arr.select(zip_arrays("a", "b", ("t", "p")).alias("z")).first().z
    assert [(e.t, e.p) for e in zipped] == [("a", "x"), ("b", "y")]


def test_append_keeps_duplicates(spark):
    base = spark.createDataFrame([("a", 1)], "title string, price int")
    new = spark.createDataFrame([("a", 1)], "title string, price int")
    assert append_records(base, new).count() == 2


def test_counts_and_means_with_null_keys(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", None), ("a", 20.0), (None, 1.0)], "k string, v double")
    counts = {r.k: r["count"] for r in count_by(df, "k").collect()}
    assert counts == {"a": 3, None: 1}
    assert sorted(r["count"] for r in group_sizes(df, "k").collect()) == [1, 3]
    means = {r.k: r.m for r in mean_by(df, "k", "v", "m").collect()}
    assert means == {"a": 15.0, None: 1.0}
    strict = {r.k: r.m for r in mean_by_strict(df, "k", "v", "m").collect()}
    assert strict == {"a": None, None: 1.0}
    assert distinct_values(df, "k").count() == 2


def test_bar_series_stacks_or_overlaps(spark):
    df = spark.createDataFrame([("a", 2), ("a", 3)], "label string, value int")
    assert bar_series(df, "label", "value", "sum").first().value == 5
    assert bar_series(df, "label", "value", "max").first().value == 3


def test_describe_numeric_matches_pandas(spark):
    rows = [(1, 1.5), (2, None), (3, float("nan")), (4, 7.25), (4, -2.0)]
    df = spark.createDataFrame(rows, "i int, d double")
    got = {r.column: r for r in describe_numeric(df).collect()}
    for col in ("i", "d"):
        s = pd.Series([r[0 if col == "i" else 1] for r in rows], dtype="float64").dropna()
        want = s.describe()
        r = got[col]
        assert r["count"] == want["count"]
        assert r.mean == pytest.approx(want["mean"])
        assert r.std == pytest.approx(want["std"])
        assert r.q25 == pytest.approx(want["25%"]) and r.median == pytest.approx(want["50%"])
        assert r.q75 == pytest.approx(want["75%"]) and r["max"] == want["max"]


def test_describe_numeric_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (4, 5)], "a int, b int")
    got = {r.column: r for r in describe_numeric(df).collect()}
    a = got["a"]
    assert (a.mean, a.q25, a.median, a.q75) == (2.5, 1.75, 2.5, 3.25)
    assert a.std == pytest.approx(1.290994, rel=1e-6)
    b = got["b"]
    assert b["count"] == 1 and b.std is None and b.q25 == 5.0
    empty = spark.createDataFrame([(None,)], "c int")
    c = describe_numeric(empty).first()
    assert c["count"] == 0 and c.mean is None and c.q25 is None


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=60),
    st.sampled_from([(1_000_000, 1024), (3, 2)]),
)
def test_describe_numeric_matches_pandas_on_random_columns(spark, data, tuning):
    df = spark.createDataFrame([(v,) for v in data], "x int")
    got = describe_numeric(df, final_rows=tuning[0], bins=tuning[1]).first()
    s = pd.Series([v for v in data if v is not None], dtype="float64")
    assert got["count"] == len(s)
    if len(s) == 0:
        assert got.mean is None and got.q25 is None
        return
    want = s.describe()
    for mine, theirs in ((got.mean, want["mean"]), (got.q25, want["25%"]), (got.median, want["50%"]),
                         (got.q75, want["75%"]), (got["min"], want["min"]), (got["max"], want["max"])):
        assert mine == pytest.approx(theirs)
    if len(s) > 1:
        assert got.std == pytest.approx(want["std"])
    else:
        assert got.std is None


def test_results_do_not_depend_on_partitioning(spark, sf_medium):
    from quarry.plans import books, sales
    from tests.oracle import normalized

    raw = spark.read.parquet(f"{sf_medium}/sales_records.parquet")
    spread = raw.repartition(13, "source_file")
    for fn in (sales.date_pattern_check, sales.order_corrections):
        assert normalized(fn(raw).collect()) == normalized(fn(spread).collect())
    # Sums of doubles depend on their order, so means agree to rounding only.
    for fn in (sales.region_profit, sales.country_profit):
        a = sorted(fn(raw).collect(), key=lambda r: repr(r[0]))
        b = sorted(fn(spread).collect(), key=lambda r: repr(r[0]))
        assert [r[:-1] for r in a] == [r[:-1] for r in b]
        assert [r[-1] for r in a] == pytest.approx([r[-1] for r in b], rel=1e-12)
    for a, b in zip(
        describe_numeric(raw, ["units_sold", "total_profit"]).collect(),
        describe_numeric(spread, ["units_sold", "total_profit"]).collect(),
    ):
        exact = ("column", "count", "min", "q25", "median", "q75", "max")
        assert [a[k] for k in exact] == [b[k] for k in exact]
        assert (a.mean, a.std) == pytest.approx((b.mean, b.std), rel=1e-12)
    order = ["order_id", *[c for c in raw.columns if c != "order_id"]]
    assert cap_rows(raw, 100, order).collect() == cap_rows(spread, 100, order).collect()
    pages = spark.read.parquet(f"{sf_medium}/book_pages.parquet")
    assert normalized(books.book_listing(pages).collect()) == normalized(
        books.book_listing(pages.repartition(5)).collect()
    )


def test_approx_quartiles_rank_bound(spark):
    values = [float((i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame([("g", v) for v in values] + [("empty", None)], "k string, v double")
    got = {r.k: r for r in approx_quartiles_by(df, "k", "v").collect()}
    ordered = sorted(values)
    n = len(values)
    for p, q in ((0.25, got["g"].q25), (0.5, got["g"].median), (0.75, got["g"].q75)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
        assert min(abs(r - p * n) for r in ranks) <= max(1, 0.001 * n)
    assert got["empty"].n == 0 and got["empty"].median is None


def test_profile_columns(spark):
    df = spark.createDataFrame([("", None), (None, 1)], "s string, `n.x` bigint")
    got = [tuple(r) for r in profile_columns(df).collect()]
    assert got == [("s", 1, "string", 1), ("n.x", 2, "bigint", 1)]


def test_quartile_search_is_bounded_for_any_values(spark, monkeypatch):
    import random

    import numpy as np

    from quarry.operators import ranks

    passes, refine = [], ranks._refine
    monkeypatch.setattr(ranks, "_refine", lambda *given: passes.append(given) or refine(*given))
    pick = random.Random(4)
    spread = [pick.choice([-1, 1]) * 10.0 ** pick.uniform(-300, 300) for _ in range(3000)]
    close = [1.0 + i * 2**-52 for i in range(3000)]
    edges = [5e-324, -5e-324, 0.0, float("inf"), float("-inf"), 1.7e308] * 500
    df = spark.createDataFrame(list(zip(spread, close, edges)), "spread double, close double, edges double")
    got = {r.column: r for r in describe_numeric(df, final_rows=1, bins=1024).collect()}
    assert len(passes) <= 7
    for name, values in (("spread", spread), ("close", close)):
        assert [got[name][q] for q in ("q25", "median", "q75")] == pytest.approx(
            np.percentile(values, [25, 50, 75]).tolist(), rel=1e-15
        )
    assert (got["edges"].q25, got["edges"].median) == (-5e-324, 0.0)


def test_exact_quartiles_by_refinement_match_numpy(spark):
    import numpy as np

    # Heavy-tailed values with many repeats, so buckets are uneven and ranks fall inside runs.
    vals = [float(int(1.7 ** (i % 37)) % 997) * (1 + (i % 3)) for i in range(6000)] + [1e12, -5.5]
    df = spark.createDataFrame([(v, i % 11) for i, v in enumerate(vals)], "d double, k int")
    got = {r.column: r for r in describe_numeric(df, final_rows=50, bins=8).collect()}
    for col, data in (("d", vals), ("k", [i % 11 for i in range(len(vals))])):
        for name, p in (("q25", 25), ("median", 50), ("q75", 75)):
            assert got[col][name] == pytest.approx(float(np.percentile(np.array(data, dtype=float), p)), rel=1e-12)


def test_latest_landings_settle_ties_and_keep_repeats_and_lines_without_id(spark):
    from quarry.plans import sales

    rows = [
        (1, "old", 1, "a"),
        (1, "new", 2, "a"),
        (1, "tie", 2, "b"),
        (1, "tie", 2, "b"),
        (2, "only", None, None),
        (3, "undated", None, "z"),
        (3, "dated", 1, "a"),
        (None, "x", 1, "a"),
        (None, "y", 2, "a"),
    ]
    raw = spark.createDataFrame(rows, "order_id long, item string, ingested_at long, source_file string")
    kept = sorted(r["item"] for r in sales.latest_landings(raw).collect())
    assert kept == ["dated", "new", "only", "tie", "tie", "x", "y"]
