"""Whole jobs from their raw inputs to their published outputs, plus fetching and object-store URIs.

Exports are rendered from the test tables into CSV or JSON Lines first, so each
job reads the dirty form; the expected results come from the queries over the
landed tables.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from quarry.plans import books, catalog, creatures, housing, landing, sales, shop
from quarry.sinks import sink_csv, sink_jdbc_overwrite, sink_json_records, sink_object_store
from quarry.sources.files import scan_object_store
from quarry.sources.jdbc import scan_jdbc_table
from tests.oracle import normalized


def derby(name: str) -> dict[str, str]:
    return {"url": f"jdbc:derby:memory:{name};create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def fresh() -> str:
    return tempfile.mkdtemp(prefix="job-")


def test_fetch_lands_one_row_per_url_with_errors(spark):
    folder = fresh()
    for i in range(3):
        with open(f"{folder}/page-{i}.html", "w") as f:
            f.write(f"<article><h3>Book {i}</h3><div class='product_price'>£1{i}.00</div></article>")
    urls = [f"file://{folder}/page-{i}.html" for i in range(3)] + [f"file://{folder}/missing.html"] * 2
    table = spark.createDataFrame([(u,) for u in urls], "url string")

    def read_file(url, headers, timeout):
        with open(url[len("file://"):], "rb") as f:
            return 200, f.read()

    landed = landing.land_pages(spark, landing.listing_urls(table), fresh() + "/landed", transport=read_file)
    rows = {r.url: r for r in landed.collect()}
    assert len(rows) == 4
    assert rows[urls[0]].status == 200 and "Book 0" in rows[urls[0]].body
    assert rows[urls[3]].status is None and "FileNotFoundError" in rows[urls[3]].error
    pages = landed.where("body IS NOT NULL").select(F.monotonically_increasing_id().alias("page_id"), F.col("body").alias("html"))
    assert sorted(r.price for r in books.book_listing(pages).collect()) == [10, 11, 12]


def test_fetch_retries_transient_failures(spark):
    from quarry.sources.web import fetch_urls

    def flaky(url, headers, timeout):
        # Made-up responses: the first request to each URL is refused as busy.
        seen = flaky.calls.setdefault(url, 0)
        flaky.calls[url] = seen + 1
        if url.endswith("/down"):
            raise ConnectionError("refused")
        if seen == 0:
            return 503, b"busy"
        return 200, f"ok after {seen + 1}".encode()

    flaky.calls = {}
    urls = spark.createDataFrame([("http://h.example/a",), ("http://h.example/down",)], "url string")
    rows = {r.url: r for r in fetch_urls(urls, partitions=1, transport=flaky, retries=2, backoff=0.01).collect()}
    assert (rows["http://h.example/a"].status, rows["http://h.example/a"].body) == (200, "ok after 2")
    down = rows["http://h.example/down"]
    assert down.status is None and "ConnectionError" in down.error
    no_retry = fetch_urls(urls, partitions=1, transport=flaky, retries=0, backoff=0.01).collect()
    assert {r.url: r.status for r in no_retry}["http://h.example/a"] == 503


def test_failed_requests_wait_together(spark):
    from quarry.sources.web import fetch_urls

    def down(url, headers, timeout):
        raise ConnectionError("refused")

    urls = spark.range(800).selectExpr("concat('http://h.example/', id) AS url")
    start = time.monotonic()
    rows = fetch_urls(urls, partitions=1, transport=down, retries=2, backoff=0.1).collect()
    assert len(rows) == 800 and all("ConnectionError" in r.error for r in rows)
    # One after another, the waits of eight threads would take 30 seconds.
    assert time.monotonic() - start < 15


def test_command_line_publishes_a_version(spark, sf_small):
    from quarry.__main__ import main
    from quarry.sinks import read_latest

    out = fresh() + "/region_profit"
    path = main(["plans.sales:sales_region_profit", sf_small, out, "--format", "csv"])
    assert path.startswith(out + "/version=")
    got = read_latest(spark, out, "csv", "region string, mean_profit double")
    assert got.count() == sales.sales_region_profit(spark, sf_small).count()


def test_object_store_uris(spark, sf_small):
    uri = "file://" + fresh() + "/bucket/series"
    raw = spark.read.parquet(f"{sf_small}/energy_series.parquet")
    sink_object_store(raw, uri, "parquet")
    sink_object_store(raw, uri, "parquet", mode="overwrite")
    assert scan_object_store(spark, uri, "parquet").count() == raw.count()
    sink_object_store(raw.select("reference", "period"), uri + "-csv", "csv")
    assert scan_object_store(spark, uri + "-csv", "csv", header="true").count() == raw.count()


def test_book_and_product_jobs(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/book_pages.parquet")
    conn = derby("books")
    out = books.run_book_prices_job(spark, pages, fresh(), conn, "BOOKS")
    want = normalized(books.book_prices(spark, sf_small).collect())
    assert normalized(out["detail"].collect()) == want
    books.run_book_prices_job(spark, pages, fresh(), conn, "BOOKS")
    assert scan_jdbc_table(spark, conn, "BOOKS").count() == len(want)
    shop_pages = spark.read.parquet(f"{sf_small}/shop_pages.parquet")
    out = shop.run_product_prices_job(spark, shop_pages, fresh())
    assert normalized(out["series"].collect()) == normalized(shop.product_price_series(spark, sf_small).collect())


def test_book_site_job_requests_each_url_once_and_keeps_failures(spark):
    log = fresh()

    def site(url, headers, timeout):
        # A made-up site: one listing page, one missing page, one host that is down.
        with open(f"{log}/requests", "a") as f:
            f.write(url + "\n")
        if url.endswith("/down"):
            raise ValueError("host is down")
        status = 404 if url.endswith("/gone") else 200
        return status, b"<article><h3>A</h3><div class='product_price'>In stock \xc2\xa312.50</div></article>"

    urls = [f"http://books.example/{name}" for name in ("list", "gone", "list", "down")]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    conn, out_dir = derby("site"), fresh()
    out = books.run_book_site_job(spark, table, out_dir, conn, "SITE", transport=site)
    landed = {r.url.rsplit("/", 1)[1]: r for r in out["landed"].collect()}
    assert {name: r.status for name, r in landed.items()} == {"list": 200, "gone": 404, "down": None}
    assert "host is down" in landed["down"].error
    assert [(r.url, r.pos, r.title, float(r.price)) for r in out["detail"].collect()] == [(urls[0], 0, "A", 12.5)]
    with open(f"{log}/requests") as f:
        requests = f.read().split()
    assert requests.count(urls[0]) == 1 and requests.count(urls[1]) == 1
    again = books.run_book_site_job(spark, table.limit(1), out_dir, conn, "SITE", transport=site)
    assert scan_jdbc_table(spark, conn, "SITE").count() == again["detail"].count() == 1


def test_book_site_job_answers_from_recorded_pages(spark):
    recorded = [("u", "<article><h3>A</h3></article><article></article>"), ("v", None), ("w", "no books")]
    table = spark.createDataFrame(recorded, "url string, answer string")
    out = books.run_book_site_job(spark, table, fresh(), answer_col="answer")
    assert sorted((r.url, r.pos, r.title, r.price) for r in out["detail"].collect()) == [("u", 0, "A", None), ("u", 1, None, None)]
    assert [(r.url, r.error.split(":")[0]) for r in out["landed"].where("error IS NOT NULL").collect()] == [("v", "LookupError")]


def test_corrected_sales_job(spark, sf_small):
    from quarry.sinks import read_latest

    export, out_dir = fresh() + "/sales", fresh()
    sink_csv(spark.read.parquet(f"{sf_small}/sales_records.parquet"), export)
    for _ in range(2):
        sales.run_sales_corrected_job(spark, export, out_dir)
    want = sales.sales_corrected_detail(spark, sf_small)
    back = read_latest(spark, f"{out_dir}/detail", "csv", want.schema)
    assert normalized(back.collect()) == normalized(want.collect())
    monthly = read_latest(spark, f"{out_dir}/monthly", "csv", "month date, region string, lines long, units long, revenue double, cost double, profit double")
    assert normalized(monthly.collect()) == normalized(sales.sales_monthly_results(spark, sf_small).collect())


# Raw header names of the merged roster export, as a spreadsheet tool writes them.
RAW_HEADER = {
    "creature_no": "#", "type_1": "Type 1", "type_2": "Type 2", "sp_atk": "Sp. Atk",
    "sp_def": "Sp. Def", "legendary": "Legendary", "unnamed_0_x": "Unnamed: 0_x",
    "unnamed_0_1_x": "Unnamed: 0.1_x", "unnamed_0_y": "Unnamed: 0_y", "unnamed_0_1_y": "Unnamed: 0.1_y",
    "unnamed_0_11": "Unnamed: 0.11", "unnamed_0_1_1_1": "Unnamed: 0.1.1.1",
    "unnamed_0_1_1_1_1": "Unnamed: 0.1.1.1.1",
}


def test_creature_jobs_from_a_raw_export(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/creature_stats.parquet")
    export = fresh() + "/roster"
    sink_csv(raw.withColumnsRenamed(RAW_HEADER).coalesce(1), export)
    collection = fresh() + "/documents"
    out = creatures.run_creature_documents_job(spark, export, fresh(), collection)
    assert out["detail"].count() == creatures.creature_documents(spark, sf_small).count()
    assert not [c for c in out["detail"].columns if c.startswith("Unnamed")]
    creatures.run_creature_documents_job(spark, export, fresh(), collection)
    assert spark.read.json(collection).count() == 2 * out["detail"].count()
    prof = creatures.run_creature_profile_job(spark, export, fresh())
    assert "#" not in prof["detail"].columns and "special_attack" in prof["detail"].columns
    assert prof["detail"].count() == out["detail"].count()
    totals = creatures.run_creature_totals_job(spark, export, fresh())
    want = normalized(creatures.creature_totals(spark, sf_small).collect())
    assert normalized(totals["detail"].collect()) == want


def test_housing_job_publishes_catalog_tables(spark, sf_small):
    collection = fresh() + "/housing"
    sink_json_records(spark.read.parquet(f"{sf_small}/housing_docs.parquet"), collection)
    out = housing.run_housing_job(spark, collection, fresh(), namespace="housing_job_test")
    assert spark.table("housing_job_test.detail").count() == out["detail"].count()
    want = normalized(housing.housing_region_means(spark, sf_small).collect())
    assert normalized(spark.table("housing_job_test.summary").collect()) == want


def test_housing_job_with_a_bad_date_publishes_nothing(spark, sf_small):
    from pyspark.errors import PySparkException

    collection = fresh() + "/housing_bad"
    docs = spark.read.parquet(f"{sf_small}/housing_docs.parquet")
    # One document with an impossible date, made up for the test.
    bad = docs.limit(1).withColumn("Date", F.lit("31/2/2025"))
    sink_json_records(docs.unionByName(bad), collection)
    with pytest.raises(PySparkException):
        housing.run_housing_job(spark, collection, fresh(), namespace="housing_bad_test")
    assert not spark.catalog.tableExists("housing_bad_test.detail")
    assert not spark.catalog.tableExists("housing_bad_test.summary")


def test_second_sales_job_and_catalog_job(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/sales_records.parquet")
    export = fresh() + "/sales"
    sink_csv(raw.coalesce(1), export)
    conn = derby("sales_clean")
    out = sales.run_sales_clean_job(spark, export, fresh(), conn, "SALES_CLEAN")
    assert scan_jdbc_table(spark, conn, "SALES_CLEAN").count() == sales.sales_clean(spark, sf_small).count()
    assert normalized(out["summary"].collect()) == normalized(sales.sales_clean_profit(spark, sf_small).collect())
    products = spark.read.parquet(f"{sf_small}/catalog_products.parquet")
    sink_jdbc_overwrite(products, derby("catalog"), "PRODUCTS")
    posts = spark.read.parquet(f"{sf_small}/catalog_posts.parquet")
    result = catalog.run_catalog_job(spark, derby("catalog"), "PRODUCTS", posts)
    want = normalized(catalog.catalog_records(spark, sf_small).drop("record").collect())
    assert normalized(result["records"].drop("record").collect()) == want
    assert os.path.isdir(export)
