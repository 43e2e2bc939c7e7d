"""Energy series jobs: trim the statistics CSV and average values per category.

The CSV is read with its declared schema by position. The detail drops six
unused columns and keeps the period's leading token (the year); the summary
keeps the first ten categories for export and charting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import first_token
from quarry.operators.summaries import mean_by
from quarry.operators.tables import drop_columns, take_groups
from quarry.session import read_table
from quarry.sinks import publish_version, sink_jdbc_create
from quarry.sources.files import scan_csv

TABLE = "energy_series"

# Declared layout of the statistics CSV, in file order.
SERIES_SCHEMA = (
    "reference STRING, period STRING, data_value INT, suppressed STRING, status STRING, "
    "units STRING, magnitude INT, subject STRING, `group` STRING, series_title_1 STRING, "
    "series_title_2 STRING, series_title_3 STRING, series_title_4 STRING, series_title_5 STRING"
)
UNUSED = ["series_title_3", "series_title_4", "series_title_5", "group", "suppressed", "subject"]
KEPT_GROUPS = 10


# --- transforms -------------------------------------------------------------


def series_trim(raw: DataFrame) -> DataFrame:
    """Drop the unused columns; ``period`` becomes its text before the first dot, placed last."""
    trimmed = drop_columns(raw, UNUSED)
    rest = [F.col(f"`{c}`") for c in trimmed.columns if c != "period"]
    return trimmed.select(*rest, first_token("period", ".").alias("period"))


def category_means(raw: DataFrame, groups: int = KEPT_GROUPS) -> DataFrame:
    """Mean data value per category, keeping the first ``groups`` categories by name."""
    means = mean_by(raw, "series_title_2", "data_value", "mean_value")
    return take_groups(means, groups, ["series_title_2"])


def period_means(detail: DataFrame) -> DataFrame:
    """Rows and mean data value per cut period."""
    return detail.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("data_value").alias("mean_value")
    )


# --- queries over the landed table ------------------------------------------


def series_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed energy series with the period cut at its first dot."""
    return series_trim(read_table(spark, tables_dir, TABLE))


def series_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean data value for the first ten categories."""
    return category_means(read_table(spark, tables_dir, TABLE))


def series_period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean data value per cut period."""
    return period_means(series_detail(spark, tables_dir))


# --- whole job: sources and sinks bound ---------------------------------------


def run_series_job(
    spark: SparkSession,
    csv_uri: str,
    out_dir: str,
    conn: Mapping[str, str] | None = None,
    table: str = "series_detail",
    header: bool = True,
) -> dict[str, DataFrame]:
    """Read the CSV by position, publish the kept means as JSON records and the detail as CSV and a new table."""
    raw = scan_csv(spark, csv_uri, SERIES_SCHEMA, header=header)
    # The CSV is parsed once; both outputs come from the staged copy.
    staged = spark.read.parquet(publish_version(raw, f"{out_dir}/staged"))
    outputs = {"summary": category_means(staged), "detail": series_trim(staged)}
    publish_version(outputs["summary"], f"{out_dir}/summary", "json-array")
    publish_version(outputs["detail"], f"{out_dir}/detail", "csv")
    if conn is not None:
        sink_jdbc_create(outputs["detail"], conn, table)
    return outputs


# --- reference SQL (DuckDB) for the queries above ------------------------------

_CUT = "CASE WHEN period IS NULL THEN NULL ELSE split_part(period, '.', 1) END"

SERIES_DETAIL_SQL = (
    "SELECT reference, data_value, status, units, magnitude, series_title_1, series_title_2, "
    f"{_CUT} AS period FROM energy_series"
)
SERIES_MEANS_SQL = (
    "SELECT series_title_2, avg(data_value) AS mean_value FROM energy_series "
    "GROUP BY series_title_2 ORDER BY series_title_2 ASC NULLS FIRST LIMIT 10"
)
SERIES_PERIOD_MEANS_SQL = (
    f"SELECT period, count(*) AS rows, avg(data_value) AS mean_value FROM ({SERIES_DETAIL_SQL}) "
    "GROUP BY period"
)
