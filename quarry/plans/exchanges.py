"""Exchange listing jobs: flatten landed API payloads into one row per exchange.

Each landed payload body should be a JSON array of exchange objects. Bodies
that are not (cut off, or not an array) go to a quarantine so no record is lost
silently. Nested fields are not carried into the flat listing; missing values
are filled with zero by type, except the update date, which is the calendar
date written before the 'T' of its timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import iso_date
from quarry.operators.periods import value_periods
from quarry.operators.summaries import count_by
from quarry.operators.tables import drop_nested, fill_nulls, project, replace_with_last
from quarry.session import read_table
from quarry.sinks import publish_version
from quarry.sources.web import json_array_rows, json_elements

TABLE = "exchange_payloads"

# Fields read from each exchange object. links, fiats and quotes are nested and
# are not part of the flat listing, so they are not parsed at all.
EXCHANGE_FIELDS = (
    "id STRING, name STRING, description STRING, active BOOLEAN, rank BIGINT, "
    "markets BIGINT, message STRING, last_updated STRING"
)


# --- transforms -------------------------------------------------------------


def exchange_rows(payloads: DataFrame) -> DataFrame:
    """One row per element of every body that is a JSON array, ``pos`` from 0."""
    return json_array_rows(payloads, "body", EXCHANGE_FIELDS, keep=["payload_id"])


def flat_listing(rows: DataFrame) -> DataFrame:
    """Flat columns only, NULLs filled by type, ``last_updated`` as the written date."""
    flat = fill_nulls(drop_nested(rows), 0, exclude=["last_updated"])
    return replace_with_last(flat, "last_updated", "last_updated", iso_date("last_updated"))


def bad_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is not a readable JSON array."""
    return payloads.where(json_elements("body").isNull()).select(
        "payload_id", "fetched_at", "source"
    )


def readable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is a readable JSON array, also an empty one."""
    return payloads.where(json_elements("body").isNotNull())


def listing_with_refusals(payloads: DataFrame) -> DataFrame:
    """The flat listing and the refused payloads from one pass over the payloads.

    ``readable`` tells the rows apart. A listing row holds the flat listing
    columns; a refused payload gives one row holding its ``payload_id``,
    ``fetched_at`` and ``source``. Used where reading the payloads twice, once
    for each output, would double the input read.
    """
    element = T.StructType.fromDDL(EXCHANGE_FIELDS)
    parsed = payloads.withColumn("_elements", json_elements("body"))
    exploded = parsed.select(
        "payload_id", "fetched_at", "source", F.col("_elements").isNotNull().alias("readable"),
        F.posexplode_outer("_elements").alias("pos", "_text"),
    ).withColumn("_element", F.from_json("_text", element))
    # posexplode_outer also yields one empty row for an empty array: keep it only when refused.
    kept = exploded.where(~F.col("readable") | F.col("pos").isNotNull())
    rows = kept.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_element").getField(f.name).alias(f.name) for f in element.fields],
        "fetched_at",
        "source",
        "readable",
    )
    filled = fill_nulls(rows, 0, exclude=["pos", "last_updated", "fetched_at", "source", "readable"])
    return replace_with_last(filled, "last_updated", "last_updated", iso_date("last_updated"))


def descriptions(listing: DataFrame) -> DataFrame:
    """Name and description of every listed exchange, after the fill."""
    return project(listing, "name", "description")


# --- queries over the landed table ------------------------------------------


def exchange_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per exchange object of every payload."""
    return flat_listing(exchange_rows(read_table(spark, tables_dir, TABLE)))


def exchange_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and description of every listed exchange."""
    return descriptions(exchange_listing(spark, tables_dir))


def exchange_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange records per last-updated date."""
    return count_by(exchange_listing(spark, tables_dir), "last_updated")


LISTING_COLUMNS = ["id", "name", "description", "active", "rank", "markets", "message", "last_updated"]


def latest_listing(payloads: DataFrame) -> DataFrame:
    """One row per exchange id: its listing from the most recently fetched payload.

    Ties on fetch time go to the larger payload id, then the later position.
    ``max_by`` keeps one candidate per id in each task before the shuffle, so an
    exchange present in every payload costs one row per task, not one per payload.
    """
    rows = json_array_rows(payloads, "body", EXCHANGE_FIELDS, keep=["payload_id", "fetched_at"])
    flat = flat_listing(rows)
    newest = F.max_by(
        F.struct(*LISTING_COLUMNS, "payload_id", "fetched_at"),
        F.struct("fetched_at", "payload_id", "pos"),
    )
    return flat.groupBy("id").agg(newest.alias("row")).select("row.*")


def status_history(payloads: DataFrame) -> DataFrame:
    """The periods during which each exchange stayed active or inactive.

    Listings are ordered by fetch time, payload and position. A missing status counts as
    inactive and a missing id as ``0``, as in the flat listing.
    """
    listed = json_array_rows(payloads, "body", "id STRING, active BOOLEAN", keep=["payload_id", "fetched_at"])
    filled = fill_nulls(listed, 0, exclude=["payload_id", "pos"])
    return value_periods(filled, ["id"], "active", "fetched_at", ["payload_id", "pos"], count="records")


def exchange_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each exchange was active or not, condensed from the repeated listings."""
    return status_history(read_table(spark, tables_dir, TABLE))


def exchange_latest_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current listing: each exchange once, as last fetched."""
    return latest_listing(read_table(spark, tables_dir, TABLE))


def exchange_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads quarantined because their body is not a JSON array."""
    return bad_payloads(read_table(spark, tables_dir, TABLE))


# --- whole job: sources and sinks bound ---------------------------------------


def run_exchange_job(
    spark: SparkSession, payloads: DataFrame, out_dir: str, publish_uri: str | None = None
) -> dict[str, DataFrame]:
    """Flatten landed payloads; write listing, descriptions, status history and refused payloads.

    The payloads are parsed once into a staged Parquet version; the CSV files
    and the published copies of listing and descriptions are written from it.
    """
    listing = spark.read.parquet(publish_version(flat_listing(exchange_rows(payloads)), f"{out_dir}/staged"))
    outputs = {
        "listing": listing,
        "descriptions": descriptions(listing),
        "status_history": status_history(payloads),
        "quarantine": bad_payloads(payloads),
    }
    for name in ("listing", "descriptions"):
        publish_version(outputs[name], f"{out_dir}/{name}", "csv")
        if publish_uri is not None:
            publish_version(outputs[name], f"{publish_uri}/{name}", "csv")
    for name in ("status_history", "quarantine"):
        publish_version(outputs[name], f"{out_dir}/{name}")
    return outputs


# --- reference SQL (DuckDB) for the queries above ------------------------------

_SHAPE = (
    '[{"id":"VARCHAR","name":"VARCHAR","description":"VARCHAR","active":"BOOLEAN",'
    '"rank":"BIGINT","markets":"BIGINT","message":"VARCHAR","last_updated":"VARCHAR"}]'
)
_DAY = "split_part(el.last_updated, 'T', 1)"
EXCHANGE_LISTING_SQL = (
    f"WITH p AS (SELECT payload_id, json_transform(body, '{_SHAPE}') AS arr FROM exchange_payloads "
    "WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'), "
    "e AS (SELECT payload_id, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS el FROM p) "
    "SELECT payload_id, CAST(pos AS INTEGER) AS pos, coalesce(el.id, '0') AS id, "
    "coalesce(el.name, '0') AS name, coalesce(el.description, '0') AS description, "
    "coalesce(el.active, false) AS active, coalesce(el.rank, 0) AS rank, "
    "coalesce(el.markets, 0) AS markets, coalesce(el.message, '0') AS message, "
    f"CASE WHEN regexp_full_match({_DAY}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN CAST(try_strptime({_DAY}, '%Y-%m-%d') AS DATE) END AS last_updated FROM e"
)
EXCHANGE_DESCRIPTIONS_SQL = f"SELECT name, description FROM ({EXCHANGE_LISTING_SQL})"
EXCHANGE_UPDATE_COUNTS_SQL = (
    f"SELECT last_updated, count(*) AS count FROM ({EXCHANGE_LISTING_SQL}) GROUP BY last_updated"
)
EXCHANGE_BAD_PAYLOADS_SQL = (
    "SELECT payload_id, fetched_at, source FROM exchange_payloads "
    "WHERE NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'ARRAY'"
)
EXCHANGE_LATEST_LISTING_SQL = (
    f"WITH p AS (SELECT payload_id, fetched_at, json_transform(body, '{_SHAPE}') AS arr "
    "FROM exchange_payloads WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'), "
    "e AS (SELECT payload_id, fetched_at, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS el FROM p), "
    "f AS (SELECT coalesce(el.id, '0') AS id, coalesce(el.name, '0') AS name, "
    "coalesce(el.description, '0') AS description, coalesce(el.active, false) AS active, "
    "coalesce(el.rank, 0) AS rank, coalesce(el.markets, 0) AS markets, "
    "coalesce(el.message, '0') AS message, "
    f"CASE WHEN regexp_full_match({_DAY}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN CAST(try_strptime({_DAY}, '%Y-%m-%d') AS DATE) END AS last_updated, "
    "payload_id, fetched_at, pos FROM e) "
    "SELECT id, name, description, active, rank, markets, message, last_updated, payload_id, fetched_at "
    "FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1"
)
EXCHANGE_STATUS_HISTORY_SQL = (
    f"WITH p AS (SELECT payload_id, fetched_at, json_transform(body, '{_SHAPE}') AS arr "
    "FROM exchange_payloads WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'), "
    "e AS (SELECT payload_id, fetched_at, generate_subscripts(arr, 1) AS pos, unnest(arr) AS el FROM p), "
    "f AS (SELECT coalesce(el.id, '0') AS id, coalesce(el.active, false) AS active, fetched_at, payload_id, pos FROM e), "
    "g AS (SELECT *, lag(active) OVER w IS DISTINCT FROM active AS opens FROM f "
    "WINDOW w AS (PARTITION BY id ORDER BY fetched_at, payload_id, pos)), "
    "h AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY fetched_at, payload_id, pos) AS period FROM g) "
    "SELECT id, period::INTEGER AS period, any_value(active) AS active, min(fetched_at) AS first_seen, "
    "max(fetched_at) AS last_seen, count(*) AS records FROM h GROUP BY id, period"
)
