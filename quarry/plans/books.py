"""Book listing jobs: titles and prices from fetched listing pages.

Each landed page lists books as ``article`` elements holding an ``h3`` title
and a ``div.product_price`` block whose text mixes the price with a stock note
and a button label. Fields are taken inside each article, so a book without a
price block gets a NULL price instead of shifting later prices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_price, remove_control_chars, remove_phrases, strip_whitespace
from quarry.operators.html import html_records
from quarry.operators.periods import value_periods
from quarry.operators.summaries import bar_series
from quarry.operators.tables import preview
from quarry.session import read_table
from quarry.plans.landing import land_pages, listing_urls
from quarry.sinks import publish_version, sink_jdbc_overwrite
from quarry.sources.web import Transport

TABLE = "book_pages"

# Labels printed inside a price block next to the price.
PRICE_NOISE = ["Add to basket", "In stock"]
BOOK_FIELDS = {
    "title_text": ("child_text", "h3", None),
    "price_text": ("child_text", "div", "product_price"),
}


# --- transforms -------------------------------------------------------------


def book_listing(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per article of every page: its id, ``pos, title, price``.

    The title loses its newline characters only. The price text loses newlines,
    then the stock and button labels, then white space at both ends and the
    pound sign; what remains must be a plain decimal number, otherwise NULL.
    """
    raw = html_records(pages, ("article", None), BOOK_FIELDS, id_col)
    price = parse_price(
        strip_whitespace(remove_phrases(remove_control_chars("price_text", "\n"), PRICE_NOISE)),
        "£",
        "decimal(18,2)",
    )
    return raw.select(
        id_col,
        "pos",
        remove_control_chars("title_text", "\n").alias("title"),
        price.alias("price"),
    )


def price_series(listing: DataFrame) -> DataFrame:
    """Price per title as a bar chart stacks it: repeated titles are summed."""
    return bar_series(listing, "title", "price", "sum", "price")


def cheapest(listing: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cheapest priced listings; ties broken by title, page and position."""
    priced = listing.where(F.col("price").isNotNull())
    return preview(priced, n, ["price", "title", "page_id", "pos"])


def current_offers(pages: DataFrame) -> DataFrame:
    """``url, title, price`` of every priced book on the latest page of each URL.

    The latest page has the greatest fetch time, then page id. It is found without the
    markup, so replaced pages are neither moved nor parsed.
    """
    newest = F.max(F.struct("fetched_at", "page_id")).alias("newest")
    latest = pages.groupBy("url").agg(newest).select("newest.page_id")
    listing = book_listing(pages.join(latest, "page_id", "left_semi"), "url")
    return listing.where("title IS NOT NULL AND price IS NOT NULL").select("url", "title", "price")


def price_history(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """The periods during which each listed title kept its price.

    ``listing`` holds the books of ``pages``. A book is a title at a URL. Each fetch of
    the page that lists it is one observation of its price, the lowest where the page
    lists the title more than once. A return to an earlier price starts a new period;
    fetches without the title end none.
    """
    seen = listing.where("title IS NOT NULL").groupBy("page_id", "title").agg(F.min("price").alias("price"))
    fetches = seen.join(pages.select("page_id", "url", "fetched_at"), "page_id")
    return value_periods(fetches, ["url", "title"], "price", "fetched_at", ["page_id"], count="fetches")


# --- queries over the landed pages ------------------------------------------


def book_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and cleaned price of every book on every landed page."""
    return book_listing(read_table(spark, tables_dir, TABLE))


def book_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-by-title bar series."""
    return price_series(book_prices(spark, tables_dir))


def cheapest_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cheapest priced book listings."""
    return cheapest(book_prices(spark, tables_dir))


def book_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each daily scrape overwrites: when every book had which price."""
    pages = read_table(spark, tables_dir, TABLE)
    return price_history(pages, book_listing(pages))


# --- whole jobs: sources and sinks bound ---------------------------------------


def run_book_prices_job(
    spark: SparkSession,
    pages: DataFrame,
    out_dir: str,
    conn: Mapping[str, str] | None = None,
    table: str = "book_prices",
) -> dict[str, DataFrame]:
    """Parse landed pages (no second fetch), publish the detail as Parquet and replace the database table.

    The database load reads the Parquet just written, so pages are parsed once.
    """
    detail = spark.read.parquet(publish_version(book_listing(pages), f"{out_dir}/detail"))
    if conn is not None:
        sink_jdbc_overwrite(detail, conn, table)
    return {"detail": detail, "series": price_series(detail)}


def run_book_site_job(
    spark: SparkSession,
    urls: DataFrame,
    out_dir: str,
    conn: Mapping[str, str] | None = None,
    table: str = "book_prices",
    headers: Mapping[str, str] | None = None,
    transport: Transport | None = None,
    answer_col: str | None = None,
) -> dict[str, DataFrame]:
    """The whole scrape, from a table of listing URLs to the published price table.

    Every distinct ``url`` is requested once. All responses are landed with status, body
    and error before any is parsed, so a failed URL stays visible and stops nothing.
    Books are read from the answers with a 2xx status, written as a new Parquet version
    and, with ``conn``, put in place of the database table. ``answer_col`` names a column
    of recorded answers to use instead of the network; it must be the same for a URL's
    repeats.
    """
    landed = land_pages(
        spark, listing_urls(urls, answer_col=answer_col), f"{out_dir}/landed", headers, transport=transport, answer_col=answer_col
    )
    answered = landed.where("status BETWEEN 200 AND 299").select("url", F.col("body").alias("html"))
    detail = spark.read.parquet(publish_version(book_listing(answered, "url"), f"{out_dir}/detail"))
    if conn is not None:
        sink_jdbc_overwrite(detail, conn, table)
    return {"landed": landed, "detail": detail}
