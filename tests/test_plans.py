"""Physical plans: pruned scans, partial aggregation, top-k, and Python only where parsing needs it."""

from __future__ import annotations

import os

import pytest

from quarry.plans import books, pages, sales, shop
from tests.test_functions import physical_plan

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def test_summary_reads_two_columns_and_aggregates_partially(spark, sf_medium):
    plan = physical_plan(sales.sales_region_profit(spark, sf_medium))
    assert "ReadSchema: struct<region:string,total_profit:double>" in plan
    assert "partial_avg" in plan
    counts = physical_plan(sales.sales_country_counts(spark, sf_medium))
    assert "ReadSchema: struct<country:string>" in counts and "partial_count" in counts


def test_page_parsing_reads_only_id_and_markup(spark, sf_medium):
    for df in (books.book_prices(spark, sf_medium), shop.product_prices(spark, sf_medium), pages.page_ad_texts(spark, sf_medium)):
        plan = physical_plan(df)
        assert "MapInArrow" in plan
        assert "ReadSchema: struct<page_id:bigint,html:string>" in plan
    paired = physical_plan(shop.product_prices(spark, sf_medium))
    assert "SortMergeJoin" not in paired and "BroadcastHashJoin" not in paired


def test_previews_plan_as_top_k(spark, sf_medium):
    for df in (sales.sales_preview(spark, sf_medium), sales.sales_loaded_rows(spark, sf_medium), books.cheapest_books(spark, sf_medium)):
        assert "TakeOrderedAndProject" in physical_plan(df)
