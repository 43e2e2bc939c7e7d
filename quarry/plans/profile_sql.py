"""DuckDB reference SQL shared by the profile queries of several jobs."""

from __future__ import annotations


def numeric_profile_sql(table: str, columns: list[str]) -> str:
    """DuckDB SQL describing numeric columns, one row per column."""
    parts = []
    for c in columns:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS median, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {table}"
        )
    return " UNION ALL ".join(parts)


def column_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB SQL listing columns with position, Spark type name and non-NULL count."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS \"column\", {i + 1} AS position, '{dtype}' AS type, "
        f'count("{name}") AS non_null FROM {table}'
        for i, (name, dtype) in enumerate(columns)
    )
