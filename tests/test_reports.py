"""Reports over several landings or tables, on hand-made rows and over the landed tables."""

from __future__ import annotations

import datetime
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import arrivals, books, catalog, conflicts, housing, sales
from quarry.session import read_table
from quarry.sinks import sink_csv
from quarry.sources.jdbc import scan_jdbc_table
from tests.oracle import normalized

day = datetime.date


def at(month: int, day_of_month: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2025, month, day_of_month, hour)


def sales_lines(spark, rows):
    """Lines from (region, item_type, orderdate, order_id, total_profit, ingested_at), the rest constant."""
    full = [(r, "Land", i, "Online", "H", d, o, "1/2/2025", 1, 1.0, 1.0, 1.0, 1.0, p, "f", t) for r, i, d, o, p, t in rows]
    return spark.createDataFrame(full, sales.SALES_SCHEMA)


def test_a_late_correction_moves_only_todays_figures(spark):
    rows = [
        ("N", "x", "01-05-2025", 1, 10.0, at(1, 6)),
        ("N", "x", "01-05-2025", 1, 7.0, at(2, 7, 23)),  # in time: published and replaced later
        ("N", "x", "02-05-2025", 1, 1.0, at(2, 8)),  # moves the order to February, after January closed
        ("N", "x", "5/1/2025", None, 100.0, at(1, 9)),
        ("N", "x", "5/1/2025", None, 100.0, at(1, 9)),
        ("N", "x", "5/1/2025", None, float("nan"), at(2, 8)),
        (None, "x", "01-31-2025", 2, None, at(5, 1)),
        ("N", "x", "N/A", 3, 5.0, at(1, 1)),
    ]
    got = {(r.month, r.region): tuple(r[2:]) for r in sales.month_restatements(sales_lines(spark, rows)).collect()}
    assert got == {
        (day(2025, 1, 1), "N"): (2, 107.0, 2, 100.0),
        (day(2025, 2, 1), "N"): (1, 1.0, 1, 1.0),
        (day(2025, 1, 1), None): (0, None, 1, None),
    }
    assert sales.month_restatements(sales_lines(spark, [])).count() == 0


def test_warehouse_ids_follow_the_wording(spark):
    regions = ["N", " N\t", "n", None, ""]
    rows = [(r, t, "01-05-2025", None, 1.0, at(1, 1)) for r in regions for t in ("Toys", " toys", None, "")]
    lines = sales.warehouse_lines(sales_lines(spark, rows))
    star = {name: table.collect() for name, table in sales.warehouse_star(lines).items()}
    assert len(star["sales"]) == len(rows)
    assert {(r.order_date, r.ship_date) for r in star["sales"]} == {(day(2025, 1, 5), day(2025, 2, 1))}
    assert sorted(map(str, (r.region for r in star["places"]))) == ["", "N", "None", "n"]
    assert sorted(map(str, (r.item_type for r in star["items"]))) == ["", "None", "Toys"]
    alone = sales.warehouse_lines(sales_lines(spark, rows[:1])).first()
    assert alone.place_id in {r.place_id for r in star["places"] if r.region == "N"}
    clash = lines.withColumn("place_id", F.lit(1))
    with pytest.raises(Exception, match="two wordings share the place_id 1"):
        sales.warehouse_star(clash)["places"].collect()


def test_warehouse_job_reruns_without_doubling(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="star-")
    raw = read_table(spark, sf_small, sales.TABLE)
    sink_csv(raw, f"{folder}/export")
    conn = {"url": "jdbc:derby:memory:star;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for _ in range(2):
        out = sales.run_sales_warehouse_job(spark, f"{folder}/export", f"{folder}/out", conn, "APP")
    loaded = scan_jdbc_table(spark, conn, "APP.sales")
    assert loaded.count() == out["sales"].count() == sales.sales_warehouse_star(spark, sf_small).count()
    joined = out["sales"].join(out["places"], "place_id").join(out["items"], "item_id")
    assert joined.count() == loaded.count()
    worded = joined.groupBy("region", "country").count().collect()
    trimmed = sales.latest_landings(raw).distinct().groupBy(F.trim("region"), F.trim("country")).count().collect()
    assert normalized(worded) == normalized(trimmed)


def test_hotspots_count_calendar_days(spark):
    dates = [
        ("A", "2025-01-01", 1), ("A", "2025-01-01 23:59:59", None), ("A", "30/01/2025", 2), ("A", "2025-01-31", None),
        ("A", "2025-03-02", None), ("A", "2025-01-01 24:00:00", 9), ("A", "2025-02-30", 9), ("A", "1/1/2025", 9),
        ("A", "2025-01-01  10:00:00", 9), ("A", None, 9), (None, "2025-01-01", 9), ("a", "2025-01-01", None),
    ]
    df = spark.createDataFrame(dates, "Location string, Date string, Fatalities int")
    got = {(r.Location, r.day): tuple(r[2:]) for r in conflicts.hotspots(df).collect()}
    assert got == {
        ("A", day(2025, 1, 1)): (2, 1, 0),
        ("A", day(2025, 1, 30)): (3, 3, 0),
        ("A", day(2025, 1, 31)): (2, 2, 2),
        ("A", day(2025, 3, 2)): (1, None, 2),
        ("a", day(2025, 1, 1)): (1, None, 0),
    }


def test_gaps_between_arrivals(spark):
    def landed(*days_):
        return spark.createDataFrame([(at(1, d, 5),) for d in days_], "seen timestamp_ntz"), "seen"

    sources = {"a": landed(1, 1, 4, 5, 7), "b": landed(3), "c": landed(), "d": landed(6, 7)}
    found = arrivals.arrival_days(sources)
    got = arrivals.missing_days(found).collect()
    assert found.count() == 7
    assert sorted(tuple(r) for r in got) == [
        ("a", day(2025, 1, 2), day(2025, 1, 3), 2, False),
        ("a", day(2025, 1, 6), day(2025, 1, 6), 1, False),
        ("b", day(2025, 1, 4), day(2025, 1, 7), 4, True),
    ]
    assert arrivals.missing_days(arrivals.arrival_days({"c": landed()})).count() == 0


def page(*listed: tuple[str, str]) -> str:
    return "".join(f"<article><h3>{t}</h3><div class='product_price'>{p}</div></article>" for t, p in listed)


def test_market_prices_use_the_latest_pages(spark):
    pages = [
        (1, "v", at(1, 1), page(("Tea", "£1.00"))),
        (2, "v", at(1, 2), page(("Tea", "£3.50"), ("Tea", "£4.00"), ("Jam", "Free"))),
        (3, "u", at(1, 2), page(("tea", "£0.50"), ("Rum", "£9.00"))),
        (4, "u", at(1, 2), page((" Tea ", "£3.50"), ("tea", "£2.00"))),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string")
    stored = [(1, "Tea\t", 5), (2, "Tea", None), (3, "Jam", 1), (4, None, 1), (5, "Rum", 1)]
    products = spark.createDataFrame(stored, "product_id long, title string, price int")
    prices = catalog.market_prices(products, books.current_offers(df))
    assert prices.schema["gap"].dataType.simpleString() == "decimal(19,2)"
    assert sorted(tuple(r) for r in prices.collect()) == [
        (1, "Tea\t", 5, 3, Decimal("3.50"), "u", Decimal("1.50")),
        (2, "Tea", None, 3, Decimal("3.50"), "u", None),
        (3, "Jam", 1, 0, None, None, None),
        (4, None, 1, 0, None, None, None),
        (5, "Rum", 1, 0, None, None, None),
    ]


def test_estimates_are_as_good_as_one_line_and_blind_to_own_prices(spark, sf_medium):
    docs = read_table(spark, sf_medium, housing.TABLE)
    found = {r._id: r for r in housing.price_estimates(docs).collect()}
    rows = docs.collect()
    assert len(found) == len(rows)
    assert all(np.isfinite(r.estimate) and r.price == (r.buyer_average if r.buyer_average else r.estimate) for r in found.values())
    known = [r for r in rows if r.buyer_average is not None and r.occupier_average_price is not None]
    x, y = (np.array([r[c] for r in known]) for c in ("occupier_average_price", "buyer_average"))
    slope, start = np.polyfit(x, y, 1)
    estimates = np.array([found[r._id].estimate for r in known])
    assert np.median(abs(estimates - y)) <= 1.1 * np.median(abs(start + slope * x - y))

    one = next(r for r in known if r.region)
    same = " AND ".join(f"`{c}` <=> own.`{c}`" for c in docs.columns if c not in ("_id", "buyer_average"))
    own = docs.where(F.col("_id") == one._id).alias("own")
    copies = docs.alias("d").join(own, F.expr(same.replace("`Date` <=>", "d.`Date` <=>").replace(" AND `", " AND d.`")))
    ids = [r[0] for r in copies.select("d._id").collect()]
    changed = docs.withColumn("buyer_average", F.when(F.col("_id").isin(ids), 1e9).otherwise(F.col("buyer_average")))
    again = {r._id: r for r in housing.price_estimates(changed).where(F.col("_id").isin(ids)).collect()}
    assert one._id in ids and all(again[i].estimate == pytest.approx(found[i].estimate, rel=1e-9) for i in ids)


def test_estimates_without_fields(spark):
    rows = [(str(i), "N" if i % 2 else "M", float(i % 2), float("nan"), i) for i in range(200)]
    rows += [("x", " n", None, None, 1), ("y", "new", float("inf"), float("inf"), 1), ("z", None, float("nan"), 5.0, 1)]
    df = spark.createDataFrame(rows, "_id string, region string, buyer_average double, occupier_average_price double, n int")
    got = {r._id: r for r in housing.price_estimates(df).collect()}
    assert (got["x"].estimate, got["x"].price, got["7"].estimate, got["8"].estimate) == (1.0, 1.0, 1.0, 0.0)
    assert got["y"].price in (0.0, 1.0) and got["z"].price in (0.0, 1.0)
    assert [r.estimate for r in housing.price_estimates(df.where("_id = '7'")).collect()] == [None]
