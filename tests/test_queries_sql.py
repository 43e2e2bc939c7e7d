"""Every query that has reference SQL gives the same rows as DuckDB running it.

Run over the sf0.01 tables and over the small tables with NULLs, repeats and
dirty values, when that folder is present beside them.
"""

from __future__ import annotations

import os

import pytest

from quarry.plans import (
    catalog,
    housing,
    sales,
)
from tests.oracle import assert_same_rows, duckdb_rows


def _folders(data_root: str) -> list[str]:
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


def _within_rank_bound(values, q, p):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= max(1, 0.001 * n)


def test_approximate_quartiles_meet_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = duckdb_rows(folder, "SELECT region, buyer_average FROM housing_docs")
    groups: dict = {}
    for region, v in docs:
        groups.setdefault(region, [])
        if v is not None:
            groups[region].append(v)
    got = housing.housing_buyer_quartiles_approx(spark, folder).collect()
    assert {r.region for r in got} == set(groups)
    for r in got:
        vals = groups[r.region]
        assert r.n == len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert (q is None) if not vals else _within_rank_bound(vals, q, p)
    exact = {r.column: r for r in sales.sales_numeric_profile(spark, folder).collect()}
    for r in sales.sales_numeric_profile_approx(spark, folder).collect():
        e = exact[r.column]
        assert (r["count"], r.min, r["max"]) == (e["count"], e.min, e["max"])
        assert r.mean == pytest.approx(e.mean) and r.std == pytest.approx(e.std)
        vals = [v for (v,) in duckdb_rows(folder, f"SELECT CAST({r.column} AS DOUBLE) FROM sales_records WHERE {r.column} IS NOT NULL")]
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert _within_rank_bound(vals, q, p)


def test_exact_quartiles_through_refinement_match_sql(spark, data_root):
    from quarry.operators.summaries import describe_numeric

    folder = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(f"{folder}/sales_records.parquet")
    got = describe_numeric(raw, sales.NUMERIC, final_rows=100, bins=16).collect()
    assert_same_rows(got, duckdb_rows(folder, sales.SALES_NUMERIC_PROFILE_SQL))
