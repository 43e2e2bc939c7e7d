"""Extraction from general fetched web pages (the ``pages`` table of raw HTML).

The same element extraction the listing jobs use, applied to arbitrary pages
with broken markup: advert texts, article headings and navigation links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.html import html_child_attr, html_child_text, html_select_text
from quarry.session import read_table

TABLE = "pages"


def page_ad_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All text of every ``div.ad`` of every page: ``page_id, pos, text``."""
    return html_select_text(read_table(spark, tables_dir, TABLE), "div", "ad")


def page_article_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the first ``h1`` of every ``article``, NULL without one: ``page_id, pos, text``."""
    return html_child_text(read_table(spark, tables_dir, TABLE), "article", None, "h1")


def page_nav_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target of the first link of every list item: ``page_id, pos, href``."""
    return html_child_attr(read_table(spark, tables_dir, TABLE), "li", None, "a", "href")
