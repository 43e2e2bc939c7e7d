"""Run one query and publish its result: ``python -m quarry MODULE:FUNCTION TABLES OUT``.

MODULE is a module under ``quarry`` (for example ``plans.sales``) and FUNCTION a
query in it taking ``(spark, tables_dir)``. The result is written as a new
version under OUT (see :func:`quarry.sinks.publish_version`), so earlier
results stay readable until the new one is complete. Under ``spark-submit`` the
session takes the cluster's settings.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quarry.sinks import publish_version


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    parser.add_argument("query", help="MODULE:FUNCTION, e.g. plans.sales:sales_region_profit")
    parser.add_argument("tables", help="folder holding the landed <table>.parquet inputs")
    parser.add_argument("out", help="base path of the published versions")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    module_name, _, function_name = args.query.partition(":")
    query = getattr(importlib.import_module(f"quarry.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"quarry {args.query}").getOrCreate()
    path = publish_version(query(spark, args.tables), args.out, args.format)
    print(path)
    return path


if __name__ == "__main__":
    main()
