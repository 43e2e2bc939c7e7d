"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if v is None:
        return ("null",)
    return ("s", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _same(a, b) -> bool:
    x, y = _norm(a), _norm(b)
    # Sums of doubles depend on their order, so two of them may round to either side.
    return x == y or (x[0] == y[0] == "f" and math.isclose(x[1], y[1], rel_tol=2e-8))


def _in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: repr(tuple(_norm(v) for v in r)))


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = _in_order(spark_rows), _in_order(duck_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(map(_same, x, y)), f"first difference: {x} != {y}"
