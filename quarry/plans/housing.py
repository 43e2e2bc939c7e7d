"""Housing price jobs: type exported documents and publish detail and regional means.

The documents come from a document store; the store's ``_id`` is dropped and
the day-first ``Date`` text is parsed strictly: one bad date fails the whole
job before anything is published, and a validation query lists the documents
that would cause that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import DAY_FIRST, is_valid_date, parse_date_strict, strip_whitespace
from quarry.functions._cols import as_col, quoted
from quarry.operators.summaries import approx_quartiles_by, describe_numeric, profile_columns
from quarry.operators.tables import drop_columns, replace_with_last, sql_over_tables
from quarry.session import read_table
from quarry.sinks import sink_catalog_table
from quarry.sources.files import scan_documents

TABLE = "housing_docs"
ESTIMATE_FOLDS = 5

# Declared fields of a housing document.
HOUSING_SCHEMA = (
    "_id STRING, Date STRING, region STRING, buyer_average DOUBLE, average_invoice DOUBLE, "
    "average_monthly DOUBLE, average_annual DOUBLE, occupier_average_price DOUBLE, "
    "occupier_average_index DOUBLE, occupier_average_monthly DOUBLE, occupier_average_annual DOUBLE"
)
NUMERIC = [
    "buyer_average", "average_invoice", "average_monthly", "average_annual",
    "occupier_average_price", "occupier_average_index", "occupier_average_monthly",
    "occupier_average_annual",
]

# The regional summary, written as SQL over the typed documents.
REGION_MEANS_QUERY = "SELECT region, AVG(buyer_average) AS average FROM {docs} GROUP BY region"


# --- transforms -------------------------------------------------------------


def type_housing(docs: DataFrame) -> DataFrame:
    """Drop ``_id``, replace ``Date`` with ``date`` parsed strictly day-first (d/M/yyyy).

    Any non-NULL date text that does not parse raises when the job runs.
    """
    typed = drop_columns(docs, ["_id"], missing="ignore")
    return replace_with_last(typed, "Date", "date", parse_date_strict("Date", DAY_FIRST))


def region_means(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Mean buyer price per exact region text."""
    return sql_over_tables(spark, REGION_MEANS_QUERY, docs=docs)


def date_rejects(docs: DataFrame) -> DataFrame:
    """Documents whose non-NULL date text is not a valid day-first date."""
    bad = F.col("Date").isNotNull() & ~is_valid_date("Date", DAY_FIRST)
    return docs.where(bad).select("_id", "Date")


# --- queries over the landed table ------------------------------------------


def housing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed housing detail; fails when any date text does not parse."""
    return type_housing(read_table(spark, tables_dir, TABLE))


def housing_region_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean buyer price per region over all documents."""
    return region_means(spark, read_table(spark, tables_dir, TABLE))


def housing_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that would make the strict job fail."""
    return date_rejects(read_table(spark, tables_dir, TABLE))


def housing_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact description of every numeric field."""
    return describe_numeric(read_table(spark, tables_dir, TABLE), NUMERIC)


def housing_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field with its type and non-NULL count."""
    return profile_columns(read_table(spark, tables_dir, TABLE))


def housing_buyer_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate buyer price quartiles per region, with bounded memory per group."""
    return approx_quartiles_by(read_table(spark, tables_dir, TABLE), "region", "buyer_average")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Documents equal in every field but ``_id``, with their number of copies (two or more)."""
    content = [c for c in docs.columns if c != "_id"]
    return docs.groupBy(*content).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def housing_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-inserted housing documents, which the regional means count once per copy."""
    return copy_groups(read_table(spark, tables_dir, TABLE))


def region_trend(typed: DataFrame) -> DataFrame:
    """Mean buyer price per region and month, beside the same month a year earlier.

    The year before is looked up by calendar, so a month missing then gives NULL and not
    a neighbouring month. A ratio needs both means and an earlier one other than 0.
    """
    price = F.nanvl("buyer_average", F.lit(None).cast("double"))
    months = typed.where("date IS NOT NULL").groupBy("region", F.trunc("date", "month").alias("month"))
    means = months.agg(F.count(F.lit(1)).alias("documents"), F.avg(price).alias("average"))
    number = F.year("month") * 12 + F.month("month")
    year_ago = Window.partitionBy("region").orderBy(number).rangeBetween(-12, -12)
    paired = means.withColumn("year_before", F.max("average").over(year_ago))
    ratio = F.when(F.col("year_before") != 0, F.col("average") / F.col("year_before"))
    return paired.withColumn("year_ratio", ratio)


def housing_region_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House prices over time: each region's monthly mean and how it compares with a year ago."""
    return region_trend(housing_prices(spark, tables_dir))


def _finite(number: str | Column) -> Column:
    # The number, or NULL for NaN and the infinities; NaN compares as the greatest.
    value = as_col(number)
    return F.when(F.abs(value) < float("inf"), value)


def price_estimates(docs: DataFrame, folds: int = ESTIMATE_FOLDS) -> DataFrame:
    """``_id, buyer_average, estimate, price``: each document's buyer price, estimated where it is missing.

    The estimate comes from a straight line over the occupier price. Without that it is the
    mean of the document's region, in any case of its name, and else the overall median.

    Documents are dealt into ``folds`` by their fields other than ``_id`` and the buyer
    price, and everything is learned from the other folds. So no estimate has seen its own
    document's price or that of a copy, and it is an honest guess also where the price is
    known. With too few known documents it is NULL.
    """
    dealt = [quoted(c) for c in docs.columns if c not in ("_id", "buyer_average")]
    rows = docs.select(
        "_id",
        "buyer_average",
        _finite("buyer_average").alias("known"),
        _finite("occupier_average_price").alias("occupier"),
        F.lower(strip_whitespace("region")).alias("area"),
        F.pmod(F.xxhash64(*dealt), F.lit(folds)).cast("int").alias("fold"),
    )
    learned = rows.where("known IS NOT NULL")

    def elsewhere(fold: int) -> Column:
        return F.when(F.col("fold") != fold, F.col("known"))

    overall = learned.agg(
        F.array(
            *[
                F.struct(
                    F.regr_slope(elsewhere(i), F.col("occupier")).alias("slope"),
                    F.regr_intercept(elsewhere(i), F.col("occupier")).alias("intercept"),
                    F.percentile_approx(elsewhere(i), 0.5).alias("median"),
                )
                for i in range(folds)
            ]
        )
    )
    areas = learned.where("area IS NOT NULL").groupBy("area")
    means = areas.agg(F.array(*[F.avg(elsewhere(i)) for i in range(folds)]).alias("means"))
    fitted = rows.join(means, "area", "left").withColumn("fit", F.get(overall.scalar(), F.col("fold")))
    line = F.col("fit.intercept") + F.col("fit.slope") * F.col("occupier")
    estimate = F.coalesce(_finite(line), _finite(F.get("means", F.col("fold"))), F.col("fit.median"))
    return fitted.select("_id", "buyer_average", estimate.alias("estimate"), F.coalesce("known", estimate).alias("price"))


def housing_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every housing document with a buyer price, estimated from its other fields where it has none."""
    return price_estimates(read_table(spark, tables_dir, TABLE))


# --- whole job: sources and sinks bound ---------------------------------------


def run_housing_job(
    spark: SparkSession,
    collection: str,
    out_dir: str,
    namespace: str = "housing",
    format: str = "json",
    **options: str,
) -> dict[str, DataFrame]:
    """Read every document, type it, and publish detail, summary and monthly trend as catalog tables.

    The detail is written first; a bad date fails that write, so nothing is
    published. Each output is a new version of its files, and its catalog table
    is pointed at that version (earlier files stay), creating the namespace
    when missing.
    """
    docs = scan_documents(spark, collection, HOUSING_SCHEMA, format=format, **options)
    path = sink_catalog_table(spark, type_housing(docs), namespace, "detail", f"{out_dir}/detail")
    # The summary reads the published detail, so the documents are read once.
    detail = spark.read.parquet(path)
    summary = region_means(spark, detail)
    sink_catalog_table(spark, summary, namespace, "summary", f"{out_dir}/summary")
    trend = region_trend(detail)
    sink_catalog_table(spark, trend, namespace, "trend", f"{out_dir}/trend")
    return {"detail": detail, "summary": summary, "trend": trend}


# --- reference SQL (DuckDB) for the queries above ------------------------------

_VALID_DAY_FIRST = (
    "(regexp_full_match(\"Date\", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "AND try_strptime(\"Date\", '%d/%m/%Y') IS NOT NULL)"
)
HOUSING_PRICES_SQL = (
    "SELECT region, buyer_average, average_invoice, average_monthly, average_annual, "
    "occupier_average_price, occupier_average_index, occupier_average_monthly, "
    "occupier_average_annual, CAST(strptime(\"Date\", '%d/%m/%Y') AS DATE) AS date FROM housing_docs"
)
HOUSING_REGION_MEANS_SQL = (
    "SELECT region, avg(buyer_average) AS average FROM housing_docs GROUP BY region"
)
HOUSING_COPY_GROUPS_SQL = (
    "SELECT \"Date\", region, buyer_average, average_invoice, average_monthly, average_annual, "
    "occupier_average_price, occupier_average_index, occupier_average_monthly, "
    "occupier_average_annual, count(*) AS copies FROM housing_docs GROUP BY ALL HAVING count(*) > 1"
)
HOUSING_REGION_TREND_SQL = (
    "WITH m AS (SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS documents, "
    "avg(CASE WHEN NOT isnan(buyer_average) THEN buyer_average END) AS average "
    f"FROM ({HOUSING_PRICES_SQL}) WHERE date IS NOT NULL GROUP BY ALL) "
    "SELECT m.region, m.month, m.documents, m.average, y.average AS year_before, "
    "m.average / nullif(y.average, 0) AS year_ratio FROM m LEFT JOIN m y "
    "ON m.region IS NOT DISTINCT FROM y.region AND m.month = y.month + INTERVAL 12 MONTH"
)
HOUSING_DATE_REJECTS_SQL = (
    f"SELECT _id, \"Date\" FROM housing_docs WHERE \"Date\" IS NOT NULL AND NOT {_VALID_DAY_FIRST}"
)


def _profiles() -> tuple[str, str]:
    from quarry.plans.profile_sql import column_profile_sql, numeric_profile_sql

    cols = [("_id", "string"), ("Date", "string"), ("region", "string")] + [(c, "double") for c in NUMERIC]
    return numeric_profile_sql("housing_docs", NUMERIC), column_profile_sql("housing_docs", cols)


HOUSING_NUMERIC_PROFILE_SQL, HOUSING_COLUMN_PROFILE_SQL = _profiles()
