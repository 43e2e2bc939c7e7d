"""Did every source arrive every day? Daily runs that failed unnoticed leave gaps in the landed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions._cols import as_col
from quarry.plans import books, countries, exchanges, sales, shop
from quarry.session import read_table


# --- transforms -------------------------------------------------------------


def arrival_days(sources: Mapping[str, tuple[DataFrame, str | Column]]) -> DataFrame:
    """``source, day``: each day on which a source's table got a row, by its landing time."""
    days = [
        rows.select(F.lit(name).alias("source"), F.to_date(as_col(landed)).alias("day"))
        for name, (rows, landed) in sources.items()
    ]
    return reduce(DataFrame.union, days).where("day IS NOT NULL").distinct()


def missing_days(days: DataFrame) -> DataFrame:
    """The stretches of days without an arrival: ``source, first_day, last_day, days, ongoing``.

    A source is expected daily from its first arrival to the latest arrival of any source.
    A stretch that reaches that last day is ``ongoing``. A source that never arrived has no
    first day and so gives no row.
    """
    latest = days.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("source").orderBy("day"))
    spans = days.select("source", "day", following.alias("next"), latest.alias("latest"))
    gaps = spans.select(
        "source",
        F.date_add("day", 1).alias("first_day"),
        F.coalesce(F.date_sub("next", 1), "latest").alias("last_day"),
        F.col("next").isNull().alias("ongoing"),
    )
    length = F.date_diff("last_day", "first_day") + 1
    return gaps.where("first_day <= last_day").select("source", "first_day", "last_day", length.alias("days"), "ongoing")


# --- queries over the landed tables -------------------------------------------


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days on which a landed source brought nothing usable.

    Payloads that the exchange and country jobs refuse are no arrivals.
    """

    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    sources = {
        sales.TABLE: (table(sales.TABLE), "ingested_at"),
        books.TABLE: (table(books.TABLE), "fetched_at"),
        shop.TABLE: (table(shop.TABLE), "fetched_at"),
        exchanges.TABLE: (exchanges.readable_payloads(table(exchanges.TABLE)), "fetched_at"),
        countries.TABLE: (countries.usable_payloads(table(countries.TABLE)), "fetched_at"),
    }
    return missing_days(arrival_days(sources))


# --- reference SQL (DuckDB) for the queries above ------------------------------

LANDING_GAPS_SQL = f"""
WITH landed AS (
    SELECT 'sales_records' AS source, CAST(ingested_at AS DATE) AS day FROM sales_records
    UNION SELECT 'book_pages', CAST(fetched_at AS DATE) FROM book_pages
    UNION SELECT 'shop_pages', CAST(fetched_at AS DATE) FROM shop_pages
    UNION SELECT 'exchange_payloads', CAST(fetched_at AS DATE) FROM exchange_payloads
        WHERE payload_id NOT IN (SELECT payload_id FROM ({exchanges.EXCHANGE_BAD_PAYLOADS_SQL}))
    UNION SELECT 'country_payloads', CAST(fetched_at AS DATE) FROM country_payloads
        WHERE payload_id NOT IN (SELECT payload_id FROM ({countries.COUNTRY_PAYLOAD_ERRORS_SQL}))
), expected AS (
    SELECT source, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM landed), INTERVAL 1 DAY)) AS DATE) AS day
    FROM landed GROUP BY source
), silent AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY source ORDER BY day) AS INTEGER) AS stretch
    FROM (SELECT * FROM expected EXCEPT SELECT * FROM landed)
)
SELECT source, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(day) = (SELECT max(day) FROM landed) AS ongoing
FROM silent GROUP BY source, stretch
"""
