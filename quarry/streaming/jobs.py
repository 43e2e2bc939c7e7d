"""The incremental forms of the batch jobs.

Each function runs one incremental step over a landed table (process what is
new, then stop) and returns the accumulated output, which equals the batch
job's result once every landed row has been consumed. ``state`` names the
folder for checkpoints and outputs; by default it is derived from the job name
and the source path under the session's checkpoint folder, so reruns find
their progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans import books, catalog, conflicts, creatures, exchanges, housing, sales, series
from quarry.session import table_path
from quarry.streaming.incremental import (
    OUTCOME,
    job_state,
    latest_snapshot,
    read_outcome,
    read_output,
    read_stream,
    refresh_incremental,
    run_available_outcomes,
    run_available_snapshots,
)

# Declared schemas of the landed tables that are read as streams.
CREATURE_SCHEMA = (
    "creature_no BIGINT, name STRING, type_1 STRING, type_2 STRING, total INT, hp INT, "
    "attack INT, defense INT, sp_atk INT, sp_def INT, speed INT, generation INT, legendary BOOLEAN, "
    "unnamed_0_x BIGINT, unnamed_0_1_x BIGINT, unnamed_0_y BIGINT, unnamed_0_1_y BIGINT, "
    "unnamed_0_11 BIGINT, unnamed_0_1_1_1 BIGINT, unnamed_0_1_1_1_1 BIGINT"
)
CONFLICT_SCHEMA = (
    "event_id BIGINT, Actors STRING, Date STRING, Location STRING, Fatalities INT, Notes STRING, count INT"
)
PAGE_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING"
PAYLOAD_SCHEMA = "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, source STRING, body STRING"
POST_SCHEMA = "post_id BIGINT, posted_at TIMESTAMP_NTZ, title STRING, price STRING"
TYPED_POST_SCHEMA = POST_SCHEMA + ", price_int INT, error STRING"


def _output_schema(
    spark: SparkSession, transform: Callable[[DataFrame], DataFrame], schema: str
) -> T.StructType:
    # The transform's result schema, found by planning it over an empty input.
    return transform(spark.createDataFrame([], schema)).schema


def _refresh(
    spark: SparkSession,
    job: str,
    tables_dir: str,
    table: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
    state: str | None,
    target_format: str = "parquet",
) -> DataFrame:
    src = table_path(tables_dir, table)
    folder = job_state(spark, job, src, state)
    refresh_incremental(
        spark, src, transform, f"{folder}/output", f"{folder}/checkpoint", schema,
        target_format=target_format,
    )
    out_schema = _output_schema(spark, transform, schema)
    return read_output(spark, f"{folder}/output", out_schema, target_format)


def sales_refresh_incremental(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Typed sales detail kept fresh from newly landed export lines."""
    return _refresh(spark, "sales_refresh_incremental", tables_dir, sales.TABLE,
                    sales.SALES_SCHEMA, sales.type_sales, state)


def housing_refresh_incremental(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Typed housing detail kept fresh; a batch with an unparsable date fails and adds nothing."""
    return _refresh(spark, "housing_refresh_incremental", tables_dir, housing.TABLE,
                    housing.HOUSING_SCHEMA, housing.type_housing, state)


def series_refresh_incremental(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Trimmed energy series detail kept fresh from newly landed rows."""
    return _refresh(spark, "series_refresh_incremental", tables_dir, series.TABLE,
                    series.SERIES_SCHEMA, series.series_trim, state)


def creature_refresh_incremental(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Complete creature rows appended as documents (JSON Lines) once each."""
    return _refresh(spark, "creature_refresh_incremental", tables_dir, creatures.TABLE,
                    CREATURE_SCHEMA, creatures.creature_detail, state, target_format="json")


def book_prices_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Book titles and prices extracted from pages as they are fetched."""
    return _refresh(spark, "book_prices_stream", tables_dir, books.TABLE,
                    PAGE_SCHEMA, books.book_listing, state)


def exchange_listing_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Flat exchange listing from payloads as they are fetched; unreadable bodies quarantined."""
    src = table_path(tables_dir, exchanges.TABLE)
    folder = job_state(spark, "exchange_listing_stream", src, state)
    run_available_outcomes(
        _listing_or_quarantine(read_stream(spark, src, PAYLOAD_SCHEMA)),
        f"{folder}/output",
        f"{folder}/checkpoint",
    )
    schema = _output_schema(spark, _listing, PAYLOAD_SCHEMA)
    return read_outcome(spark, f"{folder}/output", schema, "listing")


def _listing(payloads: DataFrame) -> DataFrame:
    return exchanges.flat_listing(exchanges.exchange_rows(payloads))


def _listing_or_quarantine(payloads: DataFrame) -> DataFrame:
    # Listing rows and refused payloads come from one read of each batch and go
    # to one sink, told apart by outcome.
    rows = exchanges.listing_with_refusals(payloads)
    outcome = F.when(F.col("readable"), F.lit("listing")).otherwise(F.lit("quarantine"))
    return rows.withColumn(OUTCOME, outcome).drop("readable")


def exchange_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Payloads the exchange stream refused, as written to its quarantine."""
    schema = "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, source STRING"
    return read_outcome(spark, f"{state}/output", schema, "quarantine")


def _posts_with_outcome(posts: DataFrame) -> DataFrame:
    typed = catalog.typed_posts(posts)
    outcome = F.when(F.col("error").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return typed.withColumn(OUTCOME, outcome)


def catalog_post_intake_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Accepted catalog posts as they arrive; refused posts go to a quarantine."""
    src = table_path(tables_dir, catalog.POSTS)
    folder = job_state(spark, "catalog_post_intake_stream", src, state)
    run_available_outcomes(
        _posts_with_outcome(read_stream(spark, src, POST_SCHEMA)), f"{folder}/output", f"{folder}/checkpoint"
    )
    accepted = read_outcome(spark, f"{folder}/output", TYPED_POST_SCHEMA, "accepted")
    return accepted.select("post_id", "title", F.col("price_int").alias("price"))


def catalog_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Posts the intake stream refused."""
    rejected = read_outcome(spark, f"{state}/output", TYPED_POST_SCHEMA, "rejected")
    return rejected.select("post_id", "posted_at", "title", "price", "error")


def sales_region_profit_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running mean profit per region; state is one sum and count per region."""
    src = table_path(tables_dir, sales.TABLE)
    folder = job_state(spark, "sales_region_profit_stream", src, state)
    lines = read_stream(spark, src, sales.SALES_SCHEMA)
    running = lines.groupBy("region").agg(
        F.sum("total_profit").alias("profit_sum"), F.count("total_profit").alias("profit_count")
    )
    run_available_snapshots(running, f"{folder}/snapshots", f"{folder}/checkpoint")
    latest = latest_snapshot(
        spark, f"{folder}/snapshots", "region STRING, profit_sum DOUBLE, profit_count BIGINT", ["region"]
    )
    mean = F.when(F.col("profit_count") > 0, F.col("profit_sum") / F.col("profit_count"))
    return latest.select("region", mean.alias("mean_profit"))


def actor_counts_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running event counts per actor; state is one count per actor."""
    src = table_path(tables_dir, conflicts.TABLE)
    folder = job_state(spark, "actor_counts_stream", src, state)
    reports = read_stream(spark, src, CONFLICT_SCHEMA).select("Actors")
    run_available_snapshots(reports.groupBy("Actors").count(), f"{folder}/snapshots", f"{folder}/checkpoint")
    return latest_snapshot(spark, f"{folder}/snapshots", "Actors STRING, count BIGINT", ["Actors"])
