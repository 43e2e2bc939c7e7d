"""Conflict event jobs: copy the reporting table out of its database and count events.

The job reads the table through a subquery in parallel ranges of ``event_id``,
stages the raw rows as Parquet, and publishes a detail whose date is the text
before the first dash, plus event counts per actor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import DAY_FIRST_PADDED, ISO_DAY, first_token, parse_date
from quarry.operators.summaries import count_by
from quarry.operators.tables import drop_columns, replace_with_last
from quarry.session import read_table
from quarry.sinks import publish_version
from quarry.sources.files import scan_parquet
from quarry.sources.jdbc import RangePartitioning, scan_jdbc_query

TABLE = "conflict_reports"
HOTSPOT_DAYS = 30


# --- transforms -------------------------------------------------------------


def conflict_detail(raw: DataFrame) -> DataFrame:
    """Drop the leftover ``count`` column if present; ``date`` is ``Date`` cut at its first dash."""
    detail = drop_columns(raw, ["count"], missing="ignore")
    return replace_with_last(detail, "Date", "date", first_token("Date", "-"))


def year_counts(raw: DataFrame) -> DataFrame:
    """Events per leading date token."""
    return raw.groupBy(first_token("Date", "-").alias("token")).count()


def report_day() -> Column:
    """The day of a report: ISO, alone or with a time of day, or day-first with slashes; else NULL."""
    timed = F.col("Date").rlike(r"^.{10} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}\z")
    iso = F.when(timed, F.substring("Date", 1, 10)).otherwise(F.col("Date"))
    return F.coalesce(parse_date(iso, ISO_DAY), parse_date("Date", DAY_FIRST_PADDED))


def hotspots(reports: DataFrame, days: int = HOTSPOT_DAYS) -> DataFrame:
    """Events and deaths of the last ``days`` days for each place and day with a report.

    ``events_before`` counts the events of as many days before those. Reports without a
    place or a readable date are left out; deaths that are not known are skipped.

    Reports are counted by place and day before any window, so a place with a large share
    of them brings one row a day to its window.
    """
    dated = reports.select("Location", report_day().alias("day"), "Fatalities")
    daily = dated.where("Location IS NOT NULL AND day IS NOT NULL").groupBy("Location", "day")
    daily = daily.agg(F.count(F.lit(1)).alias("events"), F.sum("Fatalities").alias("fatalities"))
    by_day = Window.partitionBy("Location").orderBy(F.unix_date("day"))
    recent = by_day.rangeBetween(1 - days, 0)
    before = by_day.rangeBetween(1 - 2 * days, -days)
    return daily.select(
        "Location",
        "day",
        F.sum("events").over(recent).alias("events"),
        F.sum("fatalities").over(recent).alias("fatalities"),
        F.coalesce(F.sum("events").over(before), F.lit(0)).alias("events_before"),
    )


# --- queries over the landed table ------------------------------------------


def conflict_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflict detail with the leading date token as text."""
    return conflict_detail(read_table(spark, tables_dir, TABLE))


def actor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per exact actor text."""
    return count_by(read_table(spark, tables_dir, TABLE), "Actors")


def conflict_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per leading date token."""
    return year_counts(read_table(spark, tables_dir, TABLE))


def conflict_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a conflict flares up: the last 30 days of each place beside the 30 before."""
    return hotspots(read_table(spark, tables_dir, TABLE))


# --- whole job: sources and sinks bound ---------------------------------------


def run_conflict_job(
    spark: SparkSession,
    conn: Mapping[str, str],
    source_sql: str,
    partitioning: RangePartitioning | None,
    out_dir: str,
    publish_uri: str | None = None,
) -> dict[str, DataFrame]:
    """Copy the table out in parallel ranges, stage it, and publish detail and counts.

    Staging as Parquet means the database is read once; the detail and the
    counts are then computed from the staged files.
    """
    raw = scan_jdbc_query(spark, conn, source_sql, partitioning)
    staged = scan_parquet(spark, publish_version(raw, f"{out_dir}/staged"))
    summary = count_by(staged, "Actors")
    detail = conflict_detail(staged)
    publish_version(summary, f"{out_dir}/summary", "csv")
    publish_version(detail, f"{out_dir}/detail")
    if publish_uri is not None:
        publish_version(detail, publish_uri)
    return {"detail": detail, "summary": summary}


# --- reference SQL (DuckDB) for the queries above ------------------------------

_TOKEN = "CASE WHEN \"Date\" IS NULL THEN NULL ELSE split_part(\"Date\", '-', 1) END"

CONFLICT_EVENTS_SQL = (
    f"SELECT event_id, \"Actors\", \"Location\", \"Fatalities\", \"Notes\", {_TOKEN} AS date "
    "FROM conflict_reports"
)
ACTOR_COUNTS_SQL = 'SELECT "Actors", count(*) AS count FROM conflict_reports GROUP BY "Actors"'
CONFLICT_YEAR_COUNTS_SQL = f"SELECT {_TOKEN} AS token, count(*) AS count FROM conflict_reports GROUP BY 1"
CONFLICT_HOTSPOTS_SQL = """
WITH reports AS (
    SELECT "Location", "Fatalities", CAST(CASE
        WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Date", '%Y-%m-%d')
        WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime("Date", '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match("Date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime("Date", '%d/%m/%Y') END AS DATE) AS day
    FROM conflict_reports
), days AS (SELECT DISTINCT "Location", day FROM reports WHERE "Location" IS NOT NULL AND day IS NOT NULL)
SELECT d."Location", d.day, count(*) FILTER (WHERE r.day > d.day - 30) AS events,
       CAST(sum(r."Fatalities") FILTER (WHERE r.day > d.day - 30) AS BIGINT) AS fatalities,
       count(*) FILTER (WHERE r.day <= d.day - 30) AS events_before
FROM days d JOIN reports r ON r."Location" = d."Location" AND r.day BETWEEN d.day - 59 AND d.day
GROUP BY ALL
"""
