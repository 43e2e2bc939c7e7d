"""Shop listing jobs: product names and prices from fetched parts-shop pages.

Names are the ``title`` of the first link in each ``div.product-item``; prices
are the texts of ``div.price`` elements anywhere on the page. The two lists are
paired by position after keeping the first twelve prices. A stray price (a
sidebar, a product without a price) shifts later pairs; that is the intended
pairing, and an audit query lists every price text uncapped to show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_price
from quarry.operators.html import html_elements, html_lists
from quarry.operators.summaries import bar_series
from quarry.operators.tables import zip_arrays
from quarry.session import read_table
from quarry.sinks import publish_version

TABLE = "shop_pages"
KEPT_PRICES = 12

PAGE_LISTS = {
    "titles": ("div", "product-item", ("child_attr", "a", None, "title")),
    "prices": ("div", "price", ("text",)),
}


# --- transforms -------------------------------------------------------------


def page_lists(pages: DataFrame) -> DataFrame:
    """Per page, the product titles and the raw price texts, in document order."""
    return html_lists(pages, PAGE_LISTS)


def paired_prices(lists: DataFrame, kept: int = KEPT_PRICES) -> DataFrame:
    """Pair the i-th title with the i-th of the first ``kept`` prices, stopping at the shorter list.

    Both lists come from the same row, so pairing needs no join and no shuffle.
    Newline, tab and carriage-return characters are removed from each price,
    then the pound sign; the rest must be a plain decimal number, otherwise NULL.
    """
    cleaned = F.transform(F.slice("prices", 1, kept), lambda p: F.translate(p, "\n\t\r", ""))
    pairs = lists.select("page_id", F.posexplode(zip_arrays("titles", cleaned, ("product", "price_text"))))
    return pairs.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("col.product").alias("product"),
        parse_price(F.col("col.price_text"), "£", "decimal(18,2)").alias("price"),
    )


def price_texts(lists: DataFrame) -> DataFrame:
    """Every price element's raw text, uncapped: ``page_id, pos, text``."""
    return lists.select("page_id", F.posexplode("prices").alias("pos", "text")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "text"
    )


def item_links(pages: DataFrame) -> DataFrame:
    """Link target and title of the first link in each product item."""
    fields = {"href": ("child_attr", "a", None, "href"), "title": ("child_attr", "a", None, "title")}
    return html_elements(pages, "div", "product-item", fields)


# --- queries over the landed pages ------------------------------------------


def product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names paired by position with the first twelve prices of each page."""
    return paired_prices(page_lists(read_table(spark, tables_dir, TABLE)))


def product_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per product as a bar chart stacks it."""
    return bar_series(product_prices(spark, tables_dir), "product", "price", "sum", "price")


def shop_price_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price text on every page, for auditing the pairing."""
    return price_texts(page_lists(read_table(spark, tables_dir, TABLE)))


def shop_item_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link target and title of the first link inside each product item."""
    return item_links(read_table(spark, tables_dir, TABLE))


# --- whole job: sources and sinks bound ---------------------------------------


def run_product_prices_job(spark: SparkSession, pages: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parse landed pages once, write the paired detail as Parquet and the chart series from it."""
    detail = spark.read.parquet(publish_version(paired_prices(page_lists(pages)), f"{out_dir}/detail"))
    series = bar_series(detail, "product", "price", "sum", "price")
    publish_version(series, f"{out_dir}/series")
    return {"detail": detail, "series": series}
