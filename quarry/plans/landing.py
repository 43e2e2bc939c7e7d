"""Landing fetched listing pages: one request per distinct URL, stored before parsing.

Parsing jobs read the landed bodies, never the network, so a rerun of a parse
does not repeat requests, and a failed request is kept as a row with its error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.session import read_table, state_dir
from quarry.sinks import publish_version
from quarry.sources.web import Transport, fetch_urls

PAGE_TABLES = ("book_pages", "shop_pages")


def listing_urls(*pages: DataFrame, answer_col: str | None = None) -> DataFrame:
    """Distinct URLs of one or more page tables, with their recorded answer if there is one."""
    columns = ["url"] if answer_col is None else ["url", answer_col]
    urls = pages[0].select(*columns)
    for more in pages[1:]:
        urls = urls.unionByName(more.select(*columns))
    return urls.dropDuplicates(["url"])


def fetch_listing_pages(
    urls: DataFrame,
    headers: Mapping[str, str] | None = None,
    partitions: int | None = None,
    transport: Transport | None = None,
    answer_col: str | None = None,
) -> DataFrame:
    """``url, status, body, error, fetched_at`` for every URL."""
    return fetch_urls(urls, "url", headers, partitions=partitions, transport=transport, answer_col=answer_col)


def land_pages(
    spark: SparkSession,
    urls: DataFrame,
    target: str,
    headers: Mapping[str, str] | None = None,
    partitions: int | None = None,
    transport: Transport | None = None,
    answer_col: str | None = None,
) -> DataFrame:
    """Fetch, publish the results as a new Parquet version under ``target``, and return them.

    Parsing jobs read this landed copy, so Spark re-running a parse never
    repeats a request.
    """
    fetched = fetch_listing_pages(urls, headers, partitions, transport, answer_col)
    return spark.read.parquet(publish_version(fetched, target))


def land_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every distinct listing URL of the book and shop pages once, and return the landed copy."""
    pages = [read_table(spark, tables_dir, t) for t in PAGE_TABLES]
    return land_pages(spark, listing_urls(*pages), state_dir(spark, "landing", tables_dir))
