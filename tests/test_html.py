"""HTML extraction: parsing rules on crafted markup, and the page jobs against plain Python."""

from __future__ import annotations

import os
from decimal import Decimal, InvalidOperation

import pytest

from quarry.operators.html import (
    extract_elements,
    html_child_attr,
    html_child_text,
    html_records,
    html_select_text,
    parse_html,
)
from quarry.plans import books, shop

# Markup made up for the test: comments and scripts holding tag-like text,
# unclosed tags, entities, and classes that only share a prefix.
TRICKY = """<html><body>
<!-- <div class="price">£1.00</div> -->
<script>var s = '<div class="price">£2.00</div>';</script>
<div class="price sale">£3.00<b>bold</div>
<div class="price-note">note</div>
<div class="PRICE">upper</div>
<ul><li><a href="/a?x=1&amp;y=2">one<li><a href='/b'>two</ul>
<article><h3><a title="T&#39;s">Caf&eacute;
 line</a></h3><div class="product_price">£4.00 In stock</div></article>
<article><h3>No price</h3></article>
<article><div class="product_price">£5.00</div></article>
"""


def test_class_tokens_comments_and_scripts():
    got = extract_elements(TRICKY, "div", "price", {"t": ("text",)})
    assert got == [["£3.00bold"]]


def test_unclosed_tags_end_with_their_parent():
    root = parse_html(TRICKY)
    links = [a.attrs.get("href") for a in root.find_all("a")]
    assert links[:2] == ["/a?x=1&y=2", "/b"]
    first_li = next(root.find_all("li"))
    assert first_li.text() == "onetwo"


def test_child_fields_and_missing_values():
    fields = {
        "title": ("child_text", "h3", None),
        "price": ("child_text", "div", "product_price"),
        "attr": ("child_attr", "a", None, "title"),
    }
    got = extract_elements(TRICKY, "article", None, fields)
    assert got == [
        ["Café\n line", "£4.00 In stock", "T's"],
        ["No price", None, None],
        [None, "£5.00", None],
    ]


def test_broken_documents_do_not_fail():
    for html in ["", "<div", "<div class='price'>£1", "</div></div>", None]:
        extract_elements(html or "", "div", "price", {"t": ("text",)})


def test_spark_wrappers(spark):
    pages = spark.createDataFrame([(1, TRICKY), (2, "<p>none</p>")], "page_id long, html string")
    assert [r.text for r in html_select_text(pages, "div", "price").collect()] == ["£3.00bold"]
    assert [r.text for r in html_child_text(pages, "article", None, "h3").collect()] == ["Café\n line", "No price", None]
    hrefs = html_child_attr(pages, "li", None, "a", "href").collect()
    assert [(r.pos, r.href) for r in hrefs] == [(0, "/a?x=1&y=2"), (1, "/b")]
    recs = html_records(pages, ("article", None), {"h": ("child_text", "h3", None)}).collect()
    assert [(r.page_id, r.pos) for r in recs] == [(1, 0), (1, 1), (1, 2)]


def _plain_decimal(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    try:
        return Decimal(text).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def _book_rows(pages):
    out = []
    for page_id, html in pages:
        fields = {"t": ("child_text", "h3", None), "p": ("child_text", "div", "product_price")}
        for pos, (title, price) in enumerate(extract_elements(html, "article", None, fields)):
            if price is not None:
                price = price.replace("\n", "").replace("Add to basket", "").replace("In stock", "")
                price = _plain_decimal(price.strip().replace("£", ""))
            out.append((page_id, pos, None if title is None else title.replace("\n", ""), price))
    return sorted(out, key=repr)


def _product_rows(pages):
    out = []
    for page_id, html in pages:
        root = parse_html(html)
        titles = [(el.find("a").attrs.get("title") if el.find("a") else None)
                  for el in root.find_all("div", "product-item")]
        prices = [el.text() for el in root.find_all("div", "price")][:12]
        for pos, (t, p) in enumerate(zip(titles, prices)):
            p = p.replace("\n", "").replace("\t", "").replace("\r", "").replace("£", "")
            out.append((page_id, pos, t, _plain_decimal(p)))
    return sorted(out, key=repr)


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    if os.path.isdir(os.path.join(data_root, "odd")):
        out.append(os.path.join(data_root, "odd"))
    return out


def _pages(spark, folder, table):
    return [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def test_book_prices_match_plain_python(spark, data_root):
    for folder in _folders(data_root):
        got = sorted((tuple(r) for r in books.book_prices(spark, folder).collect()), key=repr)
        assert got == _book_rows(_pages(spark, folder, "book_pages"))


def test_book_series_and_cheapest(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = _book_rows(_pages(spark, folder, "book_pages"))
    sums = {}
    for _, _, title, price in rows:
        if price is not None:
            sums[title] = (sums.get(title) or Decimal(0)) + price
        else:
            sums.setdefault(title, None)
    got = {r.title: r.price for r in books.book_price_series(spark, folder).collect()}
    assert got == sums
    priced = sorted((r for r in rows if r[3] is not None), key=lambda r: (r[3], r[2] is not None, r[2] or "", r[0], r[1]))
    want = [(r[0], r[1]) for r in priced[:20]]
    got = [(r.page_id, r.pos) for r in books.cheapest_books(spark, folder).collect()]
    assert got == want


def test_product_prices_match_plain_python(spark, data_root):
    for folder in _folders(data_root):
        got = sorted((tuple(r) for r in shop.product_prices(spark, folder).collect()), key=repr)
        assert got == _product_rows(_pages(spark, folder, "shop_pages"))


def test_shop_texts_and_links(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = _pages(spark, folder, "shop_pages")
    want_texts, want_links = [], []
    for page_id, html in pages:
        root = parse_html(html)
        want_texts += [(page_id, i, el.text()) for i, el in enumerate(root.find_all("div", "price"))]
        for i, el in enumerate(root.find_all("div", "product-item")):
            a = el.find("a")
            want_links.append((page_id, i, a.attrs.get("href") if a else None, a.attrs.get("title") if a else None))
    got_texts = [tuple(r) for r in shop.shop_price_texts(spark, folder).collect()]
    assert sorted(got_texts, key=repr) == sorted(want_texts, key=repr)
    got_links = [tuple(r) for r in shop.shop_item_links(spark, folder).collect()]
    assert sorted(got_links, key=repr) == sorted(want_links, key=repr)
    assert any("\t" in t for _, _, t in got_texts)


def test_general_pages_match_plain_python(spark, data_root):
    from quarry.plans import pages as page_queries

    folder = os.path.join(data_root, "sf0.01")
    pages = _pages(spark, folder, "pages")
    want_ads, want_heads, want_links = [], [], []
    for page_id, html in pages:
        root = parse_html(html)
        want_ads += [(page_id, i, el.text()) for i, el in enumerate(root.find_all("div", "ad"))]
        for i, el in enumerate(root.find_all("article")):
            h = el.find("h1")
            want_heads.append((page_id, i, h.text() if h else None))
        for i, el in enumerate(root.find_all("li")):
            a = el.find("a")
            want_links.append((page_id, i, a.attrs.get("href") if a else None))
    for fn, want in (
        (page_queries.page_ad_texts, want_ads),
        (page_queries.page_article_headings, want_heads),
        (page_queries.page_nav_links, want_links),
    ):
        got = [tuple(r) for r in fn(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len(want_ads) == len(pages)


def test_tag_names_in_any_case_survive_the_prefilter(spark):
    pages = spark.createDataFrame(
        [(1, "<ARTICLE><H3>Loud</H3></ARTICLE>"), (2, "<p>no match</p>"), (3, None)], "page_id long, html string"
    )
    got = [tuple(r) for r in html_child_text(pages, "article", None, "h3").collect()]
    assert got == [(1, 0, "Loud")]


@pytest.mark.parametrize("html", ["<div class='product-item'><a>no title</a></div>", "<div class='product-item'></div>"])
def test_missing_link_or_title_gives_null(spark, html):
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    row = shop.item_links(pages).first()
    assert row.title is None
