"""Sources and sinks: round trips through files, an embedded database and a catalog.

The database is an in-memory Derby instance inside the test's own JVM; no
server is started.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from quarry.plans import conflicts, sales, series
from quarry.sinks import (
    publish_version,
    read_latest,
    sink_catalog_table,
    sink_csv,
    sink_documents,
    sink_jdbc_create,
    sink_jdbc_overwrite,
    sink_json_records,
    sink_parquet,
    sink_warehouse,
    to_json_records,
)
from quarry.sources.files import scan_csv, scan_csv_inferred, scan_documents, scan_json_records
from quarry.sources.jdbc import RangePartitioning, scan_jdbc_query, scan_jdbc_table
from tests.oracle import normalized


def derby(name: str) -> dict[str, str]:
    return {"url": f"jdbc:derby:memory:{name};create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def fresh() -> str:
    return tempfile.mkdtemp(prefix="sink-")


def test_csv_round_trip_keeps_quotes_spaces_and_pound(spark):
    out = fresh() + "/csv"
    df = spark.createDataFrame([('a "q", b', "  padded  ", "£1.00"), (None, "x", "y")], "a string, b string, c string")
    sink_csv(df, out)
    with pytest.raises(PySparkException):
        sink_csv(df, out)
    sink_csv(df, out, mode="overwrite")
    back = scan_csv(spark, out, "a string, b string, c string", header=True)
    assert normalized(back.collect()) == normalized(df.collect())


def test_csv_bad_cell_becomes_null(spark):
    path = fresh() + "/in.csv"
    with open(path, "w") as f:
        f.write("n,s\n2.5,a\n3,b\n")
    rows = scan_csv(spark, path, "n int, s string", header=True).collect()
    assert [(r.n, r.s) for r in rows] == [(None, "a"), (3, "b")]
    inferred = scan_csv_inferred(spark, path, null_tokens=["b"]).collect()
    assert [r.s for r in inferred] == ["a", None]


def test_checked_csv_keeps_rejected_lines(spark):
    from quarry.sources.files import csv_rejects, scan_csv_checked

    path = fresh() + "/landed.csv"
    # Lines made up for the test: clean lines, and a decimal and a word where an integer is declared.
    with open(path, "w") as f:
        f.write("n,s\n1,a\n2.5,b\n3,c\nx,d\n")
    checked = scan_csv_checked(spark, path, "n int, s string", header=True)
    rejects = csv_rejects(checked).select("_corrupt_record").collect()
    assert sorted(r[0] for r in rejects) == ["2.5,b", "x,d"]
    assert [(r.n, r.s) for r in checked.orderBy("s").collect()] == [(1, "a"), (None, "b"), (3, "c"), (None, "d")]


def test_json_records_round_trip(spark):
    out = fresh() + "/json"
    df = spark.createDataFrame([(i, None if i == 2 else f"v{i}") for i in range(4)], "id int, v string")
    sink_json_records(df, out)
    lines = [json.loads(line) for f in os.listdir(out) if f.endswith(".json") for line in open(f"{out}/{f}")]
    assert {"id": 2, "v": None} in lines
    back = scan_json_records(spark, out, "id int, v string", layout="lines")
    assert back.count() == 4
    with pytest.raises(ValueError):
        scan_json_records(spark, out, "id int", layout="guess")


def test_json_array_of_records(spark):
    from quarry.sinks.files import sink_json_array

    def written(path):
        parts = [f for f in os.listdir(path) if f.startswith("part-")]
        return [json.loads(line) for p in parts for line in open(f"{path}/{p}") if line.strip()]

    out = fresh() + "/array"
    sink_json_array(spark.createDataFrame([(True, 3), (None, 1)], "legendary boolean, count bigint"), out)
    (array,) = written(out)
    assert sorted(array, key=repr) == sorted([{"legendary": True, "count": 3}, {"legendary": None, "count": 1}], key=repr)
    empty = fresh() + "/empty"
    sink_json_array(spark.createDataFrame([], "a int"), empty)
    assert written(empty) == [[]]


def test_to_json_records_keeps_nulls(spark):
    df = spark.createDataFrame([(None, "t", 3)], "product_id bigint, title string, price int")
    rec = json.loads(to_json_records(df).first().record)
    assert rec == {"product_id": None, "title": "t", "price": 3}


def test_parquet_default_mode_fails_on_existing_path(spark):
    out = fresh() + "/pq"
    df = spark.range(3)
    sink_parquet(df, out)
    with pytest.raises(PySparkException):
        sink_parquet(df, out)
    sink_parquet(df, out, mode="overwrite")
    assert spark.read.parquet(out).count() == 3


def test_jdbc_create_overwrite_and_documents(spark):
    conn = derby("sinks1")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    sink_jdbc_create(df, conn, "T1")
    with pytest.raises(PySparkException):
        sink_jdbc_create(df, conn, "T1")
    sink_jdbc_overwrite(df, conn, "T2")
    sink_jdbc_overwrite(df, conn, "T2")
    assert scan_jdbc_table(spark, conn, "T2").count() == 2
    sink_warehouse(df, conn, "WH", "T3")
    assert scan_jdbc_table(spark, conn, "WH.T3").count() == 2
    coll = fresh() + "/collection"
    sink_documents(df, coll)
    sink_documents(df, coll)
    assert scan_documents(spark, coll, "id int, name string").count() == 4


def test_parallel_subquery_read(spark, sf_small):
    conn = derby("conflicts")
    raw = spark.read.parquet(f"{sf_small}/conflict_reports.parquet").drop("Notes")
    sink_jdbc_overwrite(raw, conn, "CONFLICTS")
    parts = RangePartitioning("event_id", 0, 2000, 4)
    df = scan_jdbc_query(spark, conn, "SELECT * FROM CONFLICTS WHERE \"Fatalities\" >= 0 OR \"Fatalities\" IS NULL", parts)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == raw.count()


def test_catalog_table_is_repointed_and_nothing_is_deleted(spark):
    out = fresh() + "/catalog_detail"
    first = spark.createDataFrame([("North", 1.5)], "region string, average double")
    second = spark.createDataFrame([("North", 2.5), ("South", 1.0)], "region string, average double")
    v1 = sink_catalog_table(spark, first, "quarry_test_ns", "summary", out)
    v2 = sink_catalog_table(spark, second, "quarry_test_ns", "summary", out)
    assert spark.table("quarry_test_ns.summary").count() == 2
    assert spark.read.parquet(v1).count() == 1 and v1 != v2
    managed = spark.createDataFrame([(1,)], "x int")
    managed.write.saveAsTable("quarry_test_ns.owned")
    with pytest.raises(ValueError):
        sink_catalog_table(spark, managed, "quarry_test_ns", "owned", out + "_owned")


def test_versions_are_read_newest_first(spark):
    base = fresh() + "/published"
    publish_version(spark.createDataFrame([(1,)], "x int"), base)
    publish_version(spark.createDataFrame([(2,), (3,)], "x int"), base, "csv")
    publish_version(spark.createDataFrame([(4,), (5,), (6,)], "x int"), base, "csv")
    latest = read_latest(spark, base, "csv", "x int").collect()
    assert sorted(r.x for r in latest) == [4, 5, 6]


def _write_export(spark, df, path):
    sink_csv(df.coalesce(1), path)


def test_sales_job_from_csv_export_to_warehouse(spark, sf_small):
    export = fresh() + "/export"
    raw = spark.read.parquet(f"{sf_small}/sales_records.parquet")
    _write_export(spark, raw, export)
    out = fresh()
    conn = derby("warehouse")
    outputs = sales.run_sales_profit_job(spark, export, out, warehouse=conn, warehouse_schema="WH")
    expected = sales.type_sales(raw)
    assert outputs["detail"].count() == expected.count()
    assert scan_jdbc_table(spark, conn, "WH.SALES_DATA").count() == min(10000, raw.count())
    back = read_latest(spark, f"{out}/summary", "csv", "region string, mean_profit double")
    assert back.count() == sales.region_profit(raw).count()
    with pytest.raises(PySparkException):
        sales.run_sales_profit_job(spark, export, out, warehouse=conn, warehouse_schema="WH")


def test_conflict_job_stages_and_publishes(spark, sf_small):
    conn = derby("conflict_job")
    raw = spark.read.parquet(f"{sf_small}/conflict_reports.parquet")
    sink_jdbc_overwrite(raw.drop("count"), conn, "REPORTS")
    out = fresh()
    conflicts.run_conflict_job(
        spark, conn, "SELECT * FROM REPORTS", RangePartitioning("event_id", 0, 2000, 3), out, out + "/published"
    )
    assert spark.read.parquet(out + "/published").count() == raw.count()
    assert "count" not in spark.read.parquet(out + "/detail").columns


def test_series_job(spark, sf_small):
    export = fresh() + "/series"
    raw = spark.read.parquet(f"{sf_small}/energy_series.parquet")
    _write_export(spark, raw, export)
    out = fresh()
    outputs = series.run_series_job(spark, export, out, conn=derby("series"), table="SERIES")
    assert outputs["summary"].count() <= 10
    parts = [
        os.path.join(root, f) for root, _, files in os.walk(out + "/summary") for f in files if f.startswith("part-")
    ]
    records = [rec for p in parts for line in open(p) if line.strip() for rec in json.loads(line)]
    assert len(parts) == 1 and len(records) == outputs["summary"].count()
    assert set(records[0]) == {"series_title_2", "mean_value"}
