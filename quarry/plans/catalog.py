"""Catalog jobs: the stored product table plus validated posted rows, as JSON records.

Posted rows arrive with the price as text. A price is accepted when it is NULL,
or an optional sign and ASCII digits (after trimming spaces, tabs, newlines and
carriage returns) within the 32-bit range; everything else goes to a rejects
table with the reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import integer_error, parse_integer, strip_whitespace
from quarry.operators.periods import repeats_within
from quarry.operators.tables import append_records, coerce_records
from quarry.plans import books
from quarry.session import read_table
from quarry.sinks import json_record
from quarry.sources.jdbc import scan_jdbc_table

PRODUCTS = "catalog_products"
POSTS = "catalog_posts"
RECORD_COLUMNS = ["product_id", "title", "price"]


# --- transforms -------------------------------------------------------------


def typed_posts(posts: DataFrame) -> DataFrame:
    """Posts with ``price_int`` (the accepted integer) and ``error`` (NULL when accepted)."""
    return posts.withColumns(
        {"price_int": parse_integer("price"), "error": integer_error("price")}
    )


def accepted_posts(posts: DataFrame) -> DataFrame:
    """Accepted posts as catalog rows: no product id, the title, the price as an integer."""
    typed = typed_posts(posts)
    return typed.where(F.col("error").isNull()).select(
        "post_id", "title", F.col("price_int").alias("price")
    )


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Refused posts with the price text as posted and the reason."""
    typed = typed_posts(posts)
    return typed.where(F.col("error").isNotNull()).select(
        "post_id", "posted_at", "title", "price", "error"
    )


def catalog_with_posts(products: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored rows plus accepted posted rows, each also as a JSON record. Duplicates stay."""
    stored = products.select(*RECORD_COLUMNS)
    posted = accepted_posts(posts).select(
        F.lit(None).cast("bigint").alias("product_id"), "title", "price"
    )
    both = append_records(stored, posted)
    return both.withColumn("record", json_record(*RECORD_COLUMNS))


# --- queries over the landed tables -----------------------------------------


def catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as served: stored products plus accepted posts, with JSON records."""
    return catalog_with_posts(
        read_table(spark, tables_dir, PRODUCTS), read_table(spark, tables_dir, POSTS)
    )


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts refused because their price is not an integer."""
    return rejected_posts(read_table(spark, tables_dir, POSTS))


DOUBLE_POST_SECONDS = 60


def double_posts(posts: DataFrame, seconds: int = DOUBLE_POST_SECONDS) -> DataFrame:
    """Posts that repeat the title and price text of one posted at most ``seconds`` earlier.

    Texts are compared as posted. In a chain of quick repeats every post after the first
    is listed, each with the post just before it as ``earlier_post_id``.
    """
    columns = posts.select("post_id", "posted_at", "title", "price")
    return repeats_within(columns, ["title", "price"], "posted_at", "post_id", seconds, earlier="earlier_post_id")


def catalog_double_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that look like double submissions: the same content again within a minute."""
    return double_posts(read_table(spark, tables_dir, POSTS))


def market_prices(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Each product beside the current offers (``url, title, price``) of its title.

    Titles match when equal after white space at both ends is removed. ``lowest_url`` is
    the first URL that asks the lowest price, and ``gap`` the product's price minus that.
    Offers are condensed to one row per title first, so the join adds no rows.
    """
    best = F.min(F.struct("price", "url"))
    titles = offers.groupBy(strip_whitespace("title").alias("_title")).agg(
        F.count(F.lit(1)).alias("offers"), best.alias("_best")
    )
    stored = products.select(*RECORD_COLUMNS, strip_whitespace("title").alias("_title"))
    return stored.join(titles, "_title", "left").select(
        *RECORD_COLUMNS,
        F.coalesce("offers", F.lit(0)).alias("offers"),
        F.col("_best.price").alias("lowest"),
        F.col("_best.url").alias("lowest_url"),
        (F.col("price") - F.col("_best.price")).alias("gap"),
    )


def catalog_market_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stored price compares with what the listing pages ask for the same title."""
    offers = books.current_offers(read_table(spark, tables_dir, books.TABLE))
    return market_prices(read_table(spark, tables_dir, PRODUCTS), offers)


# --- whole job: sources bound -------------------------------------------------


def run_catalog_job(
    spark: SparkSession, conn: Mapping[str, str], table: str, posts: DataFrame
) -> dict[str, DataFrame]:
    """Read the stored table from its database and combine it with posted rows.

    Posted rows are returned, not written back; the caller chooses a sink.
    """
    products = scan_jdbc_table(spark, conn, table)
    typed = coerce_records(posts, {"title": "string", "price": "int"}, {"price": parse_integer})
    return {
        "records": catalog_with_posts(products, posts),
        "rejected": rejected_posts(posts),
        "doubles": double_posts(posts),
        "typed": typed,
    }


# --- reference SQL (DuckDB) for the queries above ------------------------------

_TRIMMED = "regexp_replace(price, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g')"
_ACCEPTED = (
    f"(price IS NULL OR (regexp_full_match({_TRIMMED}, '[+-]?[0-9]+') "
    f"AND TRY_CAST({_TRIMMED} AS HUGEINT) BETWEEN -2147483648 AND 2147483647))"
)

_POSTED_PRICE = f"CAST(TRY_CAST({_TRIMMED} AS HUGEINT) AS INTEGER)"
CATALOG_RECORDS_SQL = (
    "SELECT product_id, title, price, "
    "to_json(struct_pack(product_id := product_id, title := title, price := price)) AS record "
    "FROM catalog_products UNION ALL "
    f"SELECT NULL, title, {_POSTED_PRICE}, "
    f"to_json(struct_pack(product_id := NULL::BIGINT, title := title, price := {_POSTED_PRICE})) "
    f"FROM catalog_posts WHERE {_ACCEPTED}"
)
CATALOG_POST_INTAKE_SQL = (
    f"SELECT post_id, title, {_POSTED_PRICE} AS price FROM catalog_posts WHERE {_ACCEPTED}"
)
CATALOG_REJECTS_SQL = (
    "SELECT post_id, posted_at, title, price, "
    f"CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?[0-9]+') THEN 'outside the 32-bit integer range' "
    "ELSE 'not an integer' END AS error FROM catalog_posts "
    f"WHERE NOT {_ACCEPTED}"
)
CATALOG_DOUBLE_POSTS_SQL = (
    "SELECT post_id, posted_at, title, price, earlier_post_id FROM (SELECT *, lag(post_id) OVER w AS earlier_post_id, "
    "lag(posted_at) OVER w AS earlier FROM catalog_posts WINDOW w AS (PARTITION BY title, price ORDER BY posted_at, post_id)) "
    "WHERE posted_at - earlier <= INTERVAL 60 SECOND"
)
