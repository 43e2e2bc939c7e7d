"""Sales export jobs: type the landed export lines, summarise profit, load a capped slice.

The export arrives as CSV files that are landed into ``sales_records`` with two
landing columns (``source_file``, ``ingested_at``). Order dates are text,
month-first in most files and day-first in some; the first job reads them
month-first, the second day-first, and a validation report counts which files
use which layout.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import DAY_FIRST, MONTH_FIRST, is_valid_date, parse_date, strip_whitespace
from quarry.operators.summaries import (
    bar_series,
    count_by,
    describe_numeric,
    distinct_values,
    mean_by,
    mean_by_strict,
    profile_columns,
)
from quarry.operators.tables import cap_rows, drop_columns, drop_null_rows, preview
from quarry.session import read_table
from quarry.sinks import publish_version, sink_jdbc_create, sink_jdbc_overwrite, sink_warehouse
from quarry.sources.files import scan_csv
from quarry.plans.profile_sql import column_profile_sql, numeric_profile_sql

TABLE = "sales_records"

# Declared layout of the landed export, in file order.
SALES_SCHEMA = (
    "region STRING, country STRING, item_type STRING, sales_channel STRING, "
    "order_priority STRING, orderdate STRING, order_id BIGINT, ship_date STRING, "
    "units_sold INT, unit_price DOUBLE, unit_cost DOUBLE, total_revenue DOUBLE, "
    "total_cost DOUBLE, total_profit DOUBLE, source_file STRING, ingested_at TIMESTAMP_NTZ"
)
NUMERIC = ["order_id", "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"]
LOAD_CAP = 10000


# --- transforms -------------------------------------------------------------


def type_sales(raw: DataFrame) -> DataFrame:
    """Replace the text ``orderdate`` with ``order_date``, read month-first (MM-dd-yyyy).

    Any other text gives NULL; ``ship_date`` stays text. No row is dropped.
    """
    return drop_columns(
        raw.withColumn("order_date", parse_date("orderdate", MONTH_FIRST)), ["orderdate"]
    )


def region_profit(rows: DataFrame) -> DataFrame:
    """Mean ``total_profit`` per exact ``region`` text, NULL values skipped."""
    return mean_by(rows, "region", "total_profit", "mean_profit")


def loaded_rows(detail: DataFrame, cap: int = LOAD_CAP) -> DataFrame:
    """The first ``cap`` detail rows by ``order_id``, then every other column in order.

    Planned as a top-k: each task keeps ``cap`` rows and one task merges them.
    """
    order = ["order_id", *[c for c in detail.columns if c != "order_id"]]
    return cap_rows(detail, cap, order)


def loaded_profit(loaded: DataFrame) -> DataFrame:
    """Mean profit per region of the loaded slice; one missing profit voids its region."""
    return mean_by_strict(loaded, "region", "total_profit", "mean_profit")


def clean_sales(raw: DataFrame) -> DataFrame:
    """The second sales job: both dates day-first, then only complete rows.

    A date that does not parse is NULL and so removes its row, as does a NULL in
    any other column.
    """
    typed = raw.withColumns(
        {
            "ship_date_parsed": parse_date("ship_date", DAY_FIRST),
            "order_date": parse_date("orderdate", DAY_FIRST),
        }
    )
    typed = drop_columns(typed, ["orderdate", "ship_date"]).withColumnRenamed(
        "ship_date_parsed", "ship_date"
    )
    cols = [c for c in typed.columns if c not in ("ship_date", "order_date")]
    return drop_null_rows(typed.select(*cols, "ship_date", "order_date"))


def country_profit(raw: DataFrame) -> DataFrame:
    """Rows and mean profit per country; the hot country is pre-aggregated in each task."""
    return raw.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("total_profit").alias("mean_profit")
    )


def date_pattern_check(raw: DataFrame) -> DataFrame:
    """Per landing file: order dates that read month-first, day-first, or neither."""
    month = is_valid_date("orderdate", MONTH_FIRST)
    day = is_valid_date("orderdate", DAY_FIRST)

    def as_count(c):
        return F.sum(c.cast("bigint"))

    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        as_count(month).alias("month_first"),
        as_count(~month & day).alias("day_first"),
        as_count(~month & ~day).alias("unparsed"),
    )


LANDING_COLUMNS = ("source_file", "ingested_at")
LATE_AFTER_DAYS = 30
CLOSING_DELAY_DAYS = 7


def order_day(column: str = "orderdate") -> Column:
    """A date in whichever layout it is written: month-first with dashes or day-first with slashes."""
    return F.coalesce(parse_date(column, MONTH_FIRST), parse_date(column, DAY_FIRST))


def late_landings(raw: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing file: lines, lines with a readable order date, and lines that landed late.

    The order date is read in whichever layout it is written (month-first with
    dashes or day-first with slashes; the two cannot both match). A line is late
    when it landed ``days`` or more days after its order date.
    """
    order_date = order_day()
    delay = F.datediff(F.to_date("ingested_at"), order_date)
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(order_date).alias("dated"),
        F.count(F.when(delay >= days, 1)).alias("late"),
        F.max(delay).alias("max_delay_days"),
    )


def order_corrections(raw: DataFrame) -> DataFrame:
    """Order ids landed with more than one distinct line content, and their latest landing.

    ``lines`` counts every landed line of the id, ``versions`` its distinct
    contents (landing columns aside, so exact repeats are one version).
    ``latest_file`` and ``latest_ingested_at`` name the landing with the
    greatest (ingested_at, source_file). Lines are counted on ``order_id`` alone
    first, so contents are compared only for ids that have several lines.
    """
    keyed = raw.where(F.col("order_id").isNotNull())
    content = [c for c in raw.columns if c not in LANDING_COLUMNS]
    latest = F.max(F.struct("ingested_at", "source_file"))
    landings = keyed.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), latest.alias("latest"))
    landings = landings.where("lines > 1")
    compared = keyed.select(*content).join(landings.select("order_id"), "order_id", "left_semi")
    versions = compared.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    return (
        landings.join(versions.where("versions > 1"), "order_id")
        .select(
            "order_id",
            "lines",
            "versions",
            F.col("latest.source_file").alias("latest_file"),
            F.col("latest.ingested_at").alias("latest_ingested_at"),
        )
    )


def latest_landings(raw: DataFrame) -> DataFrame:
    """The lines of each order id's latest landing; lines without an id all stay.

    The latest landing has the greatest ``ingested_at``, NULL lowest; all lines that
    landed then stay, from whichever file. Only ids with several landings are joined
    back, and lines without an id never are, so neither gathers in one task.
    """
    landing = F.struct("ingested_at")
    keyed = raw.where(F.col("order_id").isNotNull())
    corrected = keyed.groupBy("order_id").agg(F.min(landing).alias("_first"), F.max(landing).alias("_latest"))
    corrected = corrected.where("_first <> _latest").drop("_first")
    current = keyed.join(corrected, "order_id", "left").where(F.col("_latest").isNull() | (F.col("_latest") == landing))
    return current.select(raw.columns).union(raw.where(F.col("order_id").isNull()))


def monthly_results(current: DataFrame) -> DataFrame:
    """Lines, units, revenue, cost and profit per order month and region.

    ``current`` holds the lines that no later landing replaced; exact repeats count once.
    Late lines count in the month of their order. An unreadable order date has the month
    NULL. Sums skip missing values and are NULL when nothing is left.
    """
    numbers = {"units": "units_sold", "revenue": "total_revenue", "cost": "total_cost", "profit": "total_profit"}

    def known(name: str) -> Column:
        kind = current.schema[name].dataType.simpleString()
        return F.nanvl(name, F.lit(None).cast(kind)) if kind == "double" else F.col(name)

    months = current.distinct().groupBy(F.trunc(order_day(), "month").alias("month"), "region")
    return months.agg(F.count(F.lit(1)).alias("lines"), *[F.sum(known(c)).alias(n) for n, c in numbers.items()])


def month_restatements(raw: DataFrame, delay: int = CLOSING_DELAY_DAYS) -> DataFrame:
    """Lines and profit per order month and region, as known at the month's closing and today.

    A month closes ``delay`` days after the first day of the next one, at midnight. The
    published side counts what had landed by then; a correction that came later is unknown
    to it, so the line that it replaces still counts there.

    Each line is given the day of the landing that replaced it, if any. Both sides then
    follow from one pass over the lines, whatever the number of months.
    """
    landings = raw.where("order_id IS NOT NULL").select("order_id", "ingested_at").distinct()
    following = F.lead("ingested_at").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    replaced = landings.select("order_id", "ingested_at", following.alias("_replaced_at")).where("_replaced_at IS NOT NULL")
    again = replaced.select(F.col("order_id").alias("_id"), F.col("ingested_at").alias("_landed"), "_replaced_at")
    same_landing = (F.col("order_id") == F.col("_id")) & F.col("ingested_at").eqNullSafe(F.col("_landed"))
    keyed = raw.where("order_id IS NOT NULL").join(again, same_landing, "left").drop("_id", "_landed")
    # Lines without an id are never replaced; kept out of the join, they don't gather in one task.
    kept = raw.where("order_id IS NULL").withColumn("_replaced_at", F.lit(None).cast(raw.schema["ingested_at"].dataType))
    lines = keyed.union(kept).distinct().withColumn("month", F.trunc(order_day(), "month")).where("month IS NOT NULL")
    closing = F.date_add(F.add_months("month", 1), delay)
    landed_before = F.coalesce(F.to_date("ingested_at") < closing, F.lit(False))
    replaced_before = F.coalesce(F.to_date("_replaced_at") < closing, F.lit(False))
    sides = lines.select(
        "month",
        "region",
        F.nanvl("total_profit", F.lit(None).cast("double")).alias("profit"),
        (landed_before & ~replaced_before).alias("published"),
        F.col("_replaced_at").isNull().alias("current"),
    )
    return sides.where("published OR current").groupBy("month", "region").agg(
        F.count_if("published").alias("lines_published"),
        F.sum(F.when(F.col("published"), F.col("profit"))).alias("profit_published"),
        F.count_if("current").alias("lines_current"),
        F.sum(F.when(F.col("current"), F.col("profit"))).alias("profit_current"),
    )


def _key(*texts: Column) -> Column:
    # A number that depends on the texts alone. NULL has a mark of its own, as hashing skips it.
    marked = [part for text in texts for part in (text.isNull(), F.coalesce(text, F.lit("")))]
    return F.xxhash64(*marked)


def warehouse_lines(raw: DataFrame) -> DataFrame:
    """The sales lines as the warehouse holds them, with the wording of place and item beside their ids.

    Replaced lines are left out and exact repeats count once; both dates are read in
    whichever layout they are written. ``place_id`` stands for region and country,
    ``item_id`` for the item type, each without white space at the ends and the item in
    any case. An id is computed from its wording, so it stays the same in every load.
    """
    region, country, item = (strip_whitespace(c) for c in ("region", "country", "item_type"))
    return latest_landings(raw).distinct().select(
        "order_id",
        _key(region, country).alias("place_id"),
        _key(F.lower(item)).alias("item_id"),
        "sales_channel",
        "order_priority",
        order_day("orderdate").alias("order_date"),
        order_day("ship_date").alias("ship_date"),
        *["units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"],
        *LANDING_COLUMNS,
        region.alias("region"),
        country.alias("country"),
        item.alias("item_type"),
    )


def _one_wording(rows: DataFrame, key: str, wording: list[str], same: Column) -> DataFrame:
    # One row per id. Two wordings under one id would merge two places, so that fails the load.
    found = rows.groupBy(key).agg(
        F.min(F.struct(*wording)).alias("_first"), F.min(same).alias("_low"), F.max(same).alias("_high")
    )
    clash = F.raise_error(F.concat(F.lit(f"two wordings share the {key} "), F.col(key).cast("string")))
    checked = F.when(F.col("_low") == F.col("_high"), F.col("_first")).otherwise(clash)
    return found.select(key, checked.alias("_first")).select(key, "_first.*")


def warehouse_star(lines: DataFrame) -> dict[str, DataFrame]:
    """The tables ``sales``, ``places`` and ``items`` of :func:`warehouse_lines`.

    Places and items have one row per id; an item keeps its first spelling by code point.
    """
    return {
        "places": _one_wording(lines, "place_id", ["region", "country"], F.struct("region", "country")),
        "items": _one_wording(lines, "item_id", ["item_type"], F.struct(F.lower("item_type"))),
        "sales": lines.drop("region", "country", "item_type"),
    }


# --- queries over the landed table ------------------------------------------


def sales_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail of the flagship job: every line, order date typed month-first."""
    return type_sales(read_table(spark, tables_dir, TABLE))


def sales_region_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship summary: mean total profit per region over all landed lines."""
    return region_profit(read_table(spark, tables_dir, TABLE))


def sales_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capped slice of the typed detail that the job loads into the warehouse."""
    return loaded_rows(sales_profit(spark, tables_dir))


def sales_loaded_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict mean profit per region over the loaded slice only."""
    return loaded_profit(sales_loaded_rows(spark, tables_dir))


def sales_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of the second sales job, both dates read day-first."""
    return clean_sales(read_table(spark, tables_dir, TABLE))


def sales_clean_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean profit per region over the complete day-first rows."""
    return mean_by_strict(sales_clean(spark, tables_dir), "region", "total_profit", "mean_profit")


def sales_country_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean profit per country, a grouping that meets the hot country."""
    return country_profit(read_table(spark, tables_dir, TABLE))


def sales_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per country."""
    return count_by(read_table(spark, tables_dir, TABLE), "country")


def sales_revenue_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar series of total revenue per item type, repeated labels summed."""
    return bar_series(read_table(spark, tables_dir, TABLE), "item_type", "total_revenue", "sum", "value")


def sales_date_pattern_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, how many order dates read month-first, day-first or neither."""
    return date_pattern_check(read_table(spark, tables_dir, TABLE))


def sales_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact description of every numeric column of the sales lines."""
    return describe_numeric(read_table(spark, tables_dir, TABLE), NUMERIC, exact=True)


def sales_numeric_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same description with approximate quartiles, for very large inputs."""
    return describe_numeric(read_table(spark, tables_dir, TABLE), NUMERIC, exact=False)


def sales_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column of the landed sales table with its type and non-NULL count."""
    return profile_columns(read_table(spark, tables_dir, TABLE))


def item_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item types, as offered in a selection list."""
    return distinct_values(read_table(spark, tables_dir, TABLE), "item_type")


def sales_late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each landing file arrived 30 or more days after their order date."""
    return late_landings(read_table(spark, tables_dir, TABLE))


def sales_order_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that were corrected after landing, with their latest landing."""
    return order_corrections(read_table(spark, tables_dir, TABLE))


def sales_corrected_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed detail with corrected orders as they landed last."""
    return type_sales(latest_landings(read_table(spark, tables_dir, TABLE)))


def sales_monthly_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly results per region with corrections applied and repeats counted once."""
    return monthly_results(latest_landings(read_table(spark, tables_dir, TABLE)))


def sales_month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far published monthly results have moved since their closing."""
    return month_restatements(read_table(spark, tables_dir, TABLE))


def sales_warehouse_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole sales history as loaded into the warehouse, with ids for place and item."""
    return warehouse_star(warehouse_lines(read_table(spark, tables_dir, TABLE)))["sales"]


def sales_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 landed lines by order id, then every other column."""
    raw = read_table(spark, tables_dir, TABLE)
    return preview(raw, 20, ["order_id", *[c for c in raw.columns if c != "order_id"]])


# --- whole jobs: sources and sinks bound --------------------------------------


def run_sales_profit_job(
    spark: SparkSession,
    export_uri: str,
    out_dir: str,
    warehouse: Mapping[str, str] | None = None,
    warehouse_schema: str = "public",
    warehouse_table: str = "sales_data",
    header: bool = True,
) -> dict[str, DataFrame]:
    """The flagship job from the CSV export to its published outputs.

    Reads the export with its declared types (a bad cell becomes NULL), writes
    the typed detail and the region summary as CSV, loads the capped slice into
    a warehouse table that must not exist yet, writes the same slice as CSV, and
    writes the summary of the slice. Each CSV output is a new version under
    ``out_dir/<name>`` (see :func:`quarry.sinks.read_latest`), so a rerun
    replaces what readers see without deleting anything.
    """
    raw = scan_csv(spark, export_uri, SALES_SCHEMA, header=header)
    # The export is parsed once; every output is computed from the staged detail.
    detail = spark.read.parquet(publish_version(type_sales(raw), f"{out_dir}/staged"))
    # So is the slice, which its CSV, its summary and the warehouse all read.
    loaded = spark.read.parquet(publish_version(loaded_rows(detail), f"{out_dir}/staged_loaded"))
    outputs = {"detail": detail, "summary": region_profit(detail), "loaded": loaded}
    outputs["loaded_summary"] = loaded_profit(outputs["loaded"])
    for name, df in outputs.items():
        publish_version(df, f"{out_dir}/{name}", "csv")
    if warehouse is not None:
        sink_warehouse(outputs["loaded"], warehouse, warehouse_schema, warehouse_table)
    return outputs


def run_sales_corrected_job(
    spark: SparkSession, export_uri: str, out_dir: str, header: bool = True
) -> dict[str, DataFrame]:
    """Publish the corrected detail and its monthly results as CSV, each as a new version.

    ``export_uri`` holds all landed export files, so a correction finds the line that it
    replaces. The export is parsed once; both outputs are computed from the staged lines.
    """
    raw = scan_csv(spark, export_uri, SALES_SCHEMA, header=header)
    current = spark.read.parquet(publish_version(latest_landings(raw), f"{out_dir}/staged"))
    outputs = {"detail": type_sales(current), "monthly": monthly_results(current)}
    for name, df in outputs.items():
        publish_version(df, f"{out_dir}/{name}", "csv")
    return outputs


def run_sales_warehouse_job(
    spark: SparkSession,
    export_uri: str,
    out_dir: str,
    warehouse: Mapping[str, str] | None = None,
    warehouse_schema: str = "public",
    header: bool = True,
) -> dict[str, DataFrame]:
    """Load the whole sales history into the warehouse tables ``places``, ``items`` and ``sales``.

    The export is parsed once into staged lines. Each table is a new Parquet version under
    ``out_dir/<name>`` and, with ``warehouse``, takes the place of the table of that name,
    so a rerun doubles no row. Sales come last: whoever reads them finds their ids.
    """
    raw = scan_csv(spark, export_uri, SALES_SCHEMA, header=header)
    lines = spark.read.parquet(publish_version(warehouse_lines(raw), f"{out_dir}/staged"))
    outputs = {}
    for name, rows in warehouse_star(lines).items():
        outputs[name] = spark.read.parquet(publish_version(rows, f"{out_dir}/{name}"))
        if warehouse is not None:
            sink_jdbc_overwrite(outputs[name], warehouse, f"{warehouse_schema}.{name}")
    return outputs


def run_sales_clean_job(
    spark: SparkSession,
    export_uri: str,
    out_dir: str,
    conn: Mapping[str, str] | None = None,
    table: str = "sales_clean",
    header: bool = True,
) -> dict[str, DataFrame]:
    """The second sales job: complete day-first rows into a new database table, plus the chart series."""
    raw = scan_csv(spark, export_uri, SALES_SCHEMA, header=header)
    detail = spark.read.parquet(publish_version(clean_sales(raw), f"{out_dir}/staged"))
    outputs = {"detail": detail, "summary": mean_by_strict(detail, "region", "total_profit", "mean_profit")}
    publish_version(outputs["summary"], f"{out_dir}/summary", "csv")
    if conn is not None:
        sink_jdbc_create(detail, conn, table)
    return outputs


# --- reference SQL (DuckDB) for the queries above ------------------------------

_DETAIL_COLS = (
    "region, country, item_type, sales_channel, order_priority, order_id, ship_date, units_sold, "
    "unit_price, unit_cost, total_revenue, total_cost, total_profit, source_file, ingested_at"
)
_MONTH_FIRST_SQL = (
    "CASE WHEN regexp_full_match(orderdate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "THEN CAST(try_strptime(orderdate, '%m-%d-%Y') AS DATE) END"
)


def _day_first_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


SALES_PROFIT_SQL = f"SELECT {_DETAIL_COLS}, {_MONTH_FIRST_SQL} AS order_date FROM sales_records"

SALES_REGION_PROFIT_SQL = (
    "SELECT region, avg(total_profit) AS mean_profit FROM sales_records GROUP BY region"
)

_LOADED_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["order_id"] + [c.strip() for c in _DETAIL_COLS.split(",") if c.strip() != "order_id"] + ["order_date"]
)
SALES_LOADED_ROWS_SQL = f"SELECT * FROM ({SALES_PROFIT_SQL}) ORDER BY {_LOADED_ORDER} LIMIT 10000"

SALES_LOADED_PROFIT_SQL = (
    "SELECT region, CASE WHEN count(total_profit) = count(*) THEN avg(total_profit) END AS mean_profit "
    f"FROM ({SALES_LOADED_ROWS_SQL}) GROUP BY region"
)

SALES_CLEAN_SQL = (
    "SELECT * FROM (SELECT region, country, item_type, sales_channel, order_priority, order_id, "
    "units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit, source_file, "
    f"ingested_at, {_day_first_sql('ship_date')} AS ship_date, {_day_first_sql('orderdate')} AS order_date "
    "FROM sales_records) t WHERE "
    + " AND ".join(
        f"{c} IS NOT NULL"
        for c in [
            "region", "country", "item_type", "sales_channel", "order_priority", "order_id",
            "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit",
            "source_file", "ingested_at", "ship_date", "order_date",
        ]
    )
)

SALES_CLEAN_PROFIT_SQL = (
    "SELECT region, CASE WHEN count(total_profit) = count(*) THEN avg(total_profit) END AS mean_profit "
    f"FROM ({SALES_CLEAN_SQL}) GROUP BY region"
)

SALES_COUNTRY_PROFIT_SQL = (
    "SELECT country, count(*) AS rows, avg(total_profit) AS mean_profit FROM sales_records GROUP BY country"
)

SALES_COUNTRY_COUNTS_SQL = "SELECT country, count(*) AS count FROM sales_records GROUP BY country"

SALES_REVENUE_BY_ITEM_TYPE_SQL = (
    "SELECT item_type, sum(total_revenue) AS value FROM sales_records GROUP BY item_type"
)

_MONTH_OK = f"({_MONTH_FIRST_SQL}) IS NOT NULL"
_DAY_OK = f"({_day_first_sql('orderdate')}) IS NOT NULL"
SALES_DATE_PATTERN_CHECK_SQL = (
    "SELECT source_file, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_MONTH_OK}) AS month_first, "
    f"count(*) FILTER (WHERE NOT {_MONTH_OK} AND {_DAY_OK}) AS day_first, "
    f"count(*) FILTER (WHERE NOT {_MONTH_OK} AND NOT {_DAY_OK}) AS unparsed "
    "FROM sales_records GROUP BY source_file"
)


SALES_NUMERIC_PROFILE_SQL = numeric_profile_sql("sales_records", NUMERIC)


SALES_COLUMN_PROFILE_SQL = column_profile_sql(
    "sales_records",
    [
        ("region", "string"), ("country", "string"), ("item_type", "string"),
        ("sales_channel", "string"), ("order_priority", "string"), ("orderdate", "string"),
        ("order_id", "bigint"), ("ship_date", "string"), ("units_sold", "int"),
        ("unit_price", "double"), ("unit_cost", "double"), ("total_revenue", "double"),
        ("total_cost", "double"), ("total_profit", "double"), ("source_file", "string"),
        ("ingested_at", "timestamp_ntz"),
    ],
)

ITEM_TYPE_VALUES_SQL = "SELECT DISTINCT item_type FROM sales_records"

SALES_PREVIEW_SQL = (
    "SELECT * FROM sales_records ORDER BY order_id ASC NULLS FIRST, "
    + ", ".join(
        f"{c} ASC NULLS FIRST"
        for c in [
            "region", "country", "item_type", "sales_channel", "order_priority", "orderdate",
            "ship_date", "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost",
            "total_profit", "source_file", "ingested_at",
        ]
    )
    + " LIMIT 20"
)

_CONTENT_COLS = (
    "region, country, item_type, sales_channel, order_priority, orderdate, order_id, ship_date, "
    "units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit"
)
SALES_ORDER_CORRECTIONS_SQL = (
    "WITH s AS (SELECT * FROM sales_records WHERE order_id IS NOT NULL), "
    f"v AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT {_CONTENT_COLS} FROM s) "
    "GROUP BY order_id HAVING count(*) > 1), "
    "l AS (SELECT order_id, count(*) AS lines, max(ingested_at) AS latest_ingested_at FROM s GROUP BY order_id), "
    "f AS (SELECT s.order_id, max(s.source_file) AS latest_file FROM s JOIN l "
    "ON s.order_id = l.order_id AND s.ingested_at = l.latest_ingested_at GROUP BY s.order_id) "
    "SELECT l.order_id, l.lines, v.versions, f.latest_file, l.latest_ingested_at "
    "FROM l JOIN v ON l.order_id = v.order_id JOIN f ON l.order_id = f.order_id"
)
SALES_CORRECTED_DETAIL_SQL = (
    f"SELECT {_DETAIL_COLS}, {_MONTH_FIRST_SQL} AS order_date FROM (SELECT *, rank() OVER (PARTITION BY order_id "
    "ORDER BY ingested_at DESC NULLS LAST) AS landing FROM sales_records) "
    "WHERE order_id IS NULL OR landing = 1"
)
_ORDER_MONTH = f"CAST(date_trunc('month', coalesce({_MONTH_FIRST_SQL}, {_day_first_sql('orderdate')})) AS DATE)"
SALES_MONTHLY_RESULTS_SQL = (
    "WITH c AS (SELECT DISTINCT * EXCLUDE (landing) FROM (SELECT *, rank() OVER (PARTITION BY order_id "
    "ORDER BY ingested_at DESC NULLS LAST) AS landing FROM sales_records) WHERE order_id IS NULL OR landing = 1) "
    f"SELECT {_ORDER_MONTH} AS month, region, count(*) AS lines, sum(units_sold)::BIGINT AS units, "
    "sum(total_revenue) FILTER (WHERE NOT isnan(total_revenue)) AS revenue, "
    "sum(total_cost) FILTER (WHERE NOT isnan(total_cost)) AS cost, "
    "sum(total_profit) FILTER (WHERE NOT isnan(total_profit)) AS profit FROM c GROUP BY ALL"
)
SALES_LATE_LANDINGS_SQL = (
    f"WITH s AS (SELECT source_file, CAST(ingested_at AS DATE) AS landed, "
    f"coalesce({_MONTH_FIRST_SQL}, {_day_first_sql('orderdate')}) AS od FROM sales_records) "
    "SELECT source_file, count(*) AS rows, count(od) AS dated, "
    "count(*) FILTER (WHERE date_diff('day', od, landed) >= 30) AS late, "
    "max(date_diff('day', od, landed)) AS max_delay_days FROM s GROUP BY source_file"
)
_WRITTEN_ORDER_DAY = f"coalesce({_MONTH_FIRST_SQL}, {_day_first_sql('orderdate')})"
SALES_MONTH_RESTATEMENTS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT *, CAST(date_trunc('month', {_WRITTEN_ORDER_DAY}) AS DATE) AS month FROM sales_records
), closed AS (SELECT *, month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS closing FROM lines WHERE month IS NOT NULL),
published AS (
    SELECT month, region, count(*) AS n, sum(total_profit) FILTER (WHERE NOT isnan(total_profit)) AS profit FROM closed a
    WHERE ingested_at < closing AND NOT EXISTS (SELECT 1 FROM lines b
        WHERE b.order_id = a.order_id AND b.ingested_at > a.ingested_at AND b.ingested_at < a.closing)
    GROUP BY ALL
), today AS (SELECT * FROM ({SALES_MONTHLY_RESULTS_SQL}) WHERE month IS NOT NULL)
SELECT coalesce(p.month, t.month) AS month, CASE WHEN p.month IS NULL THEN t.region ELSE p.region END AS region,
       coalesce(p.n, 0) AS lines_published, p.profit AS profit_published,
       coalesce(t.lines, 0) AS lines_current, t.profit AS profit_current
FROM published p FULL JOIN today t ON p.month = t.month AND p.region IS NOT DISTINCT FROM t.region
"""
