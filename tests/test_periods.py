"""Periods of unchanged values and quick repeats, on hand-made rows and against plain loops."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

from quarry.operators.periods import repeats_within, value_periods
from quarry.plans import books, catalog, exchanges, housing
from tests.oracle import normalized

T0 = datetime.datetime(2025, 3, 30, 1, 59)


def at(seconds: float) -> datetime.datetime:
    return T0 + datetime.timedelta(seconds=seconds)


def test_a_return_to_an_old_value_starts_a_new_period(spark):
    hours = [(0, 5), (1, 5), (30, None), (31, None), (60, 5), (90, 6), (91, 6)]
    rows = [("a", at(3600 * h), i, v) for i, (h, v) in enumerate(hours)] + [(None, at(0), 9, 1)]
    df = spark.createDataFrame(rows, "key string, seen timestamp_ntz, id int, price int")
    got = value_periods(df, ["key"], "price", "seen", ["id"]).collect()
    assert sorted(tuple(r) for r in got if r.key) == [
        ("a", 1, 5, at(0), at(3600), 2),
        ("a", 2, None, at(30 * 3600), at(31 * 3600), 2),
        ("a", 3, 5, at(60 * 3600), at(60 * 3600), 1),
        ("a", 4, 6, at(90 * 3600), at(91 * 3600), 2),
    ]
    assert [tuple(r) for r in got if r.key is None] == [(None, 1, 1, at(0), at(0), 1)]
    assert value_periods(df.limit(0), ["key"], "price", "seen").count() == 0


def test_periods_match_a_plain_loop(spark):
    pick = random.Random(5)
    rows = [(pick.choice("abb"), at(pick.randrange(0, 9 * 86400, 7200)), i, pick.choice([1, 1, 2, None])) for i in range(600)]
    want, last = [], {}
    for key, seen, _, value in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        run = last.get(key)
        if run is None or run[2] != value:
            run = last[key] = [key, run[1] + 1 if run else 1, value, seen, seen, 0]
            want.append(run)
        run[4], run[5] = seen, run[5] + 1
    df = spark.createDataFrame(rows, "key string, seen timestamp_ntz, id int, price int")
    assert normalized(value_periods(df, ["key"], "price", "seen", ["id"]).collect()) == normalized(want)


def test_repeats_within_the_gap_match_a_plain_loop(spark):
    pick = random.Random(6)
    rows = [(i, at(pick.randrange(0, 40_000) + pick.choice([0, 0.5])), pick.choice(["x", None, None, None]), None) for i in range(900)]
    rows += [(1000, at(50_000), "q", "1"), (1001, at(50_060), "q", "1"), (1002, at(50_120.000001), "q", "1")]
    df = spark.createDataFrame(rows, "id int, posted timestamp_ntz, title string, price string")
    want, last = {}, {}
    for i, posted, *content in sorted(rows, key=lambda r: (r[1], r[0])):
        before = last.get(tuple(content))
        if before and (posted - before[1]).total_seconds() <= 60:
            want[i] = before[0]
        last[tuple(content)] = (i, posted)
    got = repeats_within(df, ["title", "price"], "posted", "id", 60)
    assert {r.id: r.earlier_id for r in got.collect()} == want
    assert want[1001] == 1000 and 1002 not in want


def test_one_frequent_content_is_spread_over_time_slices(spark):
    from pyspark.sql import functions as F

    posts = spark.range(20_000).select(
        F.col("id").alias("post_id"),
        F.expr("timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 90)").alias("posted_at"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("price"),
    )
    assert catalog.double_posts(posts).count() == 0
    assert catalog.double_posts(posts, seconds=90).count() == 19_999


def page(*books_: tuple[str, str]) -> str:
    return "".join(f"<article><h3>{t}</h3><div class='product_price'>{p}</div></article>" for t, p in books_)


def test_book_price_history(spark):
    pages = [
        (1, "u", at(0), page(("A", "£2.00"), ("A", "£1.00"), ("B", "Free"))),
        (2, "u", at(90_000), page(("A", "£1.00"))),
        (3, "u", at(180_000), page(("A", "£3.00"), ("B", "£4.00"))),
        (4, "u", at(270_000), page(("A", "£1.00"))),
        (5, "v", at(0), page(("A", "£9.00"))),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string")
    got = books.price_history(df, books.book_listing(df)).collect()
    assert sorted((r.url, r.title, r.period, r.price, r.fetches) for r in got if r.price) == [
        ("u", "A", 1, Decimal("1.00"), 2), ("u", "A", 2, Decimal("3.00"), 1), ("u", "A", 3, Decimal("1.00"), 1),
        ("u", "B", 2, Decimal("4.00"), 1), ("v", "A", 1, Decimal("9.00"), 1),
    ]
    assert [(r.title, r.period, r.first_seen) for r in got if r.price is None] == [("B", 1, at(0))]


def test_histories_add_up_over_the_landed_tables(spark, sf_medium):
    periods = books.book_price_history(spark, sf_medium)
    listed = books.book_prices(spark, sf_medium).where("title IS NOT NULL").select("page_id", "title").distinct()
    assert periods.agg({"fetches": "sum"}).first()[0] == listed.count()
    statuses = exchanges.exchange_status_history(spark, sf_medium).collect()
    assert sum(r.records for r in statuses) == exchanges.exchange_listing(spark, sf_medium).count()
    by_period = {(r.id, r.period): r.active for r in statuses}
    assert all(by_period.get((i, p + 1), not active) != active for (i, p), active in by_period.items())


def test_region_trend_compares_by_calendar(spark):
    day = datetime.date
    rows = [
        ("N", day(2024, 1, 5), 100.0), ("N", day(2024, 1, 9), float("nan")), ("N", day(2024, 3, 1), 0.0),
        ("N", day(2025, 1, 31), 150.0), ("N", day(2025, 2, 1), 7.0), ("N", day(2025, 3, 1), 8.0), ("N", None, 1.0),
        (None, day(2024, 1, 1), None), (None, day(2025, 1, 1), 5.0),
    ]
    df = spark.createDataFrame(rows, "region string, date date, buyer_average double")
    got = {(r.region, r.month): tuple(r[2:]) for r in housing.region_trend(df).collect()}
    assert got == {
        ("N", day(2024, 1, 1)): (2, 100.0, None, None),
        ("N", day(2024, 3, 1)): (1, 0.0, None, None),
        ("N", day(2025, 1, 1)): (1, 150.0, 100.0, 1.5),
        ("N", day(2025, 2, 1)): (1, 7.0, None, None),
        ("N", day(2025, 3, 1)): (1, 8.0, 0.0, None),
        (None, day(2024, 1, 1)): (1, None, None, None),
        (None, day(2025, 1, 1)): (1, 5.0, None, None),
    }
