"""Creature roster jobs: clean the merged export, profile it, recompute stat totals.

The roster is a merged CSV export with seven leftover index columns (named
``unnamed_…`` once landed, ``Unnamed: …`` in a raw header). Three jobs read it:
one publishes complete rows as files and documents with legendary counts, one
profiles the raw table and tidies names, and one recomputes each total and
recodes the type Bug as Stone before averaging HP per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import replace_text, row_sum
from quarry.operators.summaries import (
    count_by,
    describe_numeric,
    group_sizes,
    mean_by,
    numeric_columns,
    profile_columns,
)
from quarry.operators.tables import (
    drop_columns,
    drop_null_rows,
    preview,
    rename_columns,
)
from quarry.session import read_table
from quarry.sinks import publish_version, sink_documents
from quarry.sources.files import scan_csv, scan_csv_inferred

TABLE = "creature_stats"

# Names given to the roster's first thirteen columns when it is read by position.
ROSTER_NAMES = [
    "pokemon_id", "name", "type_1", "type_2", "total", "HP", "attack", "defense",
    "special_attack", "special_defense", "speed", "generation", "legendary",
]
ROSTER_SCHEMA = (
    "pokemon_id BIGINT, name STRING, type_1 STRING, type_2 STRING, total INT, HP INT, "
    "attack INT, defense INT, special_attack INT, special_defense INT, speed INT, "
    "generation INT, legendary BOOLEAN"
)
STATS = ["HP", "attack", "defense", "special_attack", "special_defense", "speed"]


def is_leftover_index(name: str) -> bool:
    """True for the leftover index columns of a merged export."""
    return name.lower().startswith("unnamed")


# --- transforms -------------------------------------------------------------


def creature_detail(raw: DataFrame) -> DataFrame:
    """Complete rows without the leftover index columns.

    Rows are filtered on all columns first, so a NULL in a column that is
    dropped afterwards still removes its row.
    """
    complete = drop_null_rows(raw)
    return drop_columns(complete, [c for c in raw.columns if is_leftover_index(c)])


def profile_detail(raw: DataFrame) -> DataFrame:
    """Complete rows without the roster number, special stats under their full names."""
    complete = drop_null_rows(raw)
    number = "creature_no" if "creature_no" in raw.columns else "#"
    renames = {k: v for k, v in {"sp_atk": "special_attack", "sp_def": "special_defense",
                                  "Sp. Atk": "special_attack", "Sp. Def": "special_defense"}.items()
               if k in raw.columns}
    return rename_columns(drop_columns(complete, [number]), renames)


def roster_totals(raw: DataFrame) -> DataFrame:
    """The first thirteen columns by position, total recomputed last, 'Bug' recoded as 'Stone'.

    The new total is the sum of the six stats, NULL when any is NULL. The
    recoding replaces the exact text 'Bug' wherever it occurs in ``type_1``.
    """
    roster = raw.select(*[raw[f"`{c}`"] for c in raw.columns[: len(ROSTER_NAMES)]]).toDF(*ROSTER_NAMES)
    roster = roster.withColumn("pokemon_id", roster["pokemon_id"].cast("bigint"))
    recoded = roster.withColumn("type_1", replace_text("type_1", "Bug", "Stone"))
    return drop_columns(recoded, ["total"]).withColumn("total", row_sum(*STATS))


def type_hp(totals: DataFrame) -> DataFrame:
    """Mean HP per recoded primary type."""
    return mean_by(totals, "type_1", "HP", "average_hp")


# --- queries over the landed table ------------------------------------------


def creature_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete creature rows without the seven leftover index columns."""
    return creature_detail(read_table(spark, tables_dir, TABLE))


def legendary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows per legendary flag."""
    return count_by(creature_documents(spark, tables_dir), "legendary")


def legendary_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts with the key left out."""
    return group_sizes(creature_documents(spark, tables_dir), "legendary")


def creature_numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description of every integer column of the raw roster."""
    raw = read_table(spark, tables_dir, TABLE)
    return describe_numeric(raw, numeric_columns(raw, integral_only=True))


def creature_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column of the raw roster with its type and non-NULL count."""
    return profile_columns(read_table(spark, tables_dir, TABLE))


def creature_profile_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows, roster number dropped, special stats renamed."""
    return profile_detail(read_table(spark, tables_dir, TABLE))


def creature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five raw rows by roster number, name, then every other column."""
    raw = read_table(spark, tables_dir, TABLE)
    rest = [c for c in raw.columns if c not in ("creature_no", "name")]
    return preview(raw, 5, ["creature_no", "name", *rest])


def creature_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster with recomputed totals and the Bug-to-Stone recoding."""
    return roster_totals(read_table(spark, tables_dir, TABLE))


def creature_type_hp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean HP per primary type after recoding."""
    return type_hp(creature_totals(spark, tables_dir))


def creature_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per primary type, before any recoding."""
    return count_by(read_table(spark, tables_dir, TABLE), "type_1")


def total_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose stored total is not the sum of the six stats (NULL-safe), with both values."""
    computed = row_sum("hp", "attack", "defense", "sp_atk", "sp_def", "speed")
    checked = raw.select("creature_no", "name", "total", computed.alias("computed_total"))
    return checked.where(~F.col("total").eqNullSafe(F.col("computed_total")))


def creature_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the stored totals that the recomputation replaces."""
    return total_mismatches(read_table(spark, tables_dir, TABLE))


# --- whole jobs: sources and sinks bound --------------------------------------


def run_creature_documents_job(
    spark: SparkSession, export_uri: str, out_dir: str, collection: str
) -> dict[str, DataFrame]:
    """Read the export by its header, publish complete rows as Parquet and as documents.

    The detail is published as a new Parquet version; documents are appended,
    so a rerun appends them again (the incremental job avoids that). The
    legendary counts are written as JSON records.
    """
    raw = scan_csv_inferred(spark, export_uri)
    # The export is parsed once; documents and counts come from the published detail.
    detail = spark.read.parquet(publish_version(creature_detail(raw), f"{out_dir}/detail"))
    summary = count_by(detail, "legendary" if "legendary" in detail.columns else "Legendary")
    sink_documents(detail, collection)
    publish_version(summary, f"{out_dir}/summary", "json-array")
    return {"detail": detail, "summary": summary}


def run_creature_profile_job(spark: SparkSession, export_uri: str, out_dir: str) -> dict[str, DataFrame]:
    """Profile the raw export and write the tidied complete rows as CSV."""
    raw = scan_csv_inferred(spark, export_uri)
    outputs = {
        "preview": preview(raw, 5),
        "stats": describe_numeric(raw),
        "types": profile_columns(raw),
        "detail": profile_detail(raw),
    }
    publish_version(outputs["detail"], f"{out_dir}/detail", "csv")
    return outputs


def run_creature_totals_job(
    spark: SparkSession, export_uri: str, out_dir: str, header: bool = True
) -> dict[str, DataFrame]:
    """Read the roster by position, recompute totals, write the detail as Parquet."""
    raw = scan_csv(spark, export_uri, ROSTER_SCHEMA, header=header)
    detail = roster_totals(raw)
    publish_version(detail, f"{out_dir}/detail")
    return {"detail": detail, "summary": type_hp(detail)}


# --- reference SQL (DuckDB) for the queries above ------------------------------

_ALL = [
    "creature_no", "name", "type_1", "type_2", "total", "hp", "attack", "defense", "sp_atk",
    "sp_def", "speed", "generation", "legendary", "unnamed_0_x", "unnamed_0_1_x", "unnamed_0_y",
    "unnamed_0_1_y", "unnamed_0_11", "unnamed_0_1_1_1", "unnamed_0_1_1_1_1",
]
_TYPES = [
    "bigint", "string", "string", "string", "int", "int", "int", "int", "int", "int", "int",
    "int", "boolean", "bigint", "bigint", "bigint", "bigint", "bigint", "bigint", "bigint",
]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _ALL)

CREATURE_DOCUMENTS_SQL = (
    "SELECT creature_no, name, type_1, type_2, total, hp, attack, defense, sp_atk, sp_def, "
    f"speed, generation, legendary FROM creature_stats WHERE {_COMPLETE}"
)
LEGENDARY_COUNTS_SQL = (
    f"SELECT legendary, count(*) AS count FROM ({CREATURE_DOCUMENTS_SQL}) GROUP BY legendary"
)
LEGENDARY_GROUP_SIZES_SQL = (
    f"SELECT count(*) AS count FROM ({CREATURE_DOCUMENTS_SQL}) GROUP BY legendary"
)
CREATURE_PROFILE_DETAIL_SQL = (
    "SELECT name, type_1, type_2, total, hp, attack, defense, sp_atk AS special_attack, "
    "sp_def AS special_defense, speed, generation, legendary, unnamed_0_x, unnamed_0_1_x, "
    "unnamed_0_y, unnamed_0_1_y, unnamed_0_11, unnamed_0_1_1_1, unnamed_0_1_1_1_1 "
    f"FROM creature_stats WHERE {_COMPLETE}"
)
CREATURE_PREVIEW_SQL = (
    "SELECT * FROM creature_stats ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL)
    + " LIMIT 5"
)
CREATURE_TOTALS_SQL = (
    "SELECT creature_no AS pokemon_id, name, replace(type_1, 'Bug', 'Stone') AS type_1, type_2, "
    "hp AS \"HP\", attack, defense, sp_atk AS special_attack, sp_def AS special_defense, speed, "
    "generation, legendary, CAST(hp + attack + defense + sp_atk + sp_def + speed AS INTEGER) AS total "
    "FROM creature_stats"
)
CREATURE_TYPE_HP_SQL = (
    f"SELECT type_1, avg(\"HP\") AS average_hp FROM ({CREATURE_TOTALS_SQL}) GROUP BY type_1"
)
CREATURE_TYPE_COUNTS_SQL = "SELECT type_1, count(*) AS count FROM creature_stats GROUP BY type_1"
CREATURE_TOTAL_MISMATCHES_SQL = (
    "SELECT creature_no, name, total, computed_total FROM (SELECT creature_no, name, total, "
    "CAST(hp + attack + defense + sp_atk + sp_def + speed AS INTEGER) AS computed_total "
    "FROM creature_stats) WHERE total IS DISTINCT FROM computed_total"
)


def _numeric_sql() -> str:
    from quarry.plans.profile_sql import numeric_profile_sql

    ints = [c for c, t in zip(_ALL, _TYPES) if t in ("int", "bigint")]
    return numeric_profile_sql("creature_stats", ints)


def _types_sql() -> str:
    from quarry.plans.profile_sql import column_profile_sql

    return column_profile_sql("creature_stats", list(zip(_ALL, _TYPES)))


CREATURE_NUMERIC_STATS_SQL = _numeric_sql()
CREATURE_COLUMN_TYPES_SQL = _types_sql()
