"""Sinks: files, object stores, databases, warehouses, document stores and catalogs."""

from quarry.sinks.files import (
    json_record,
    publish_version,
    read_latest,
    sink_csv,
    sink_json_array,
    sink_json_records,
    sink_object_store,
    sink_parquet,
    to_json_records,
)
from quarry.sinks.stores import (
    register_table,
    sink_catalog_table,
    sink_documents,
    sink_jdbc_create,
    sink_jdbc_overwrite,
    sink_warehouse,
)

__all__ = [
    "json_record",
    "publish_version",
    "read_latest",
    "register_table",
    "sink_catalog_table",
    "sink_csv",
    "sink_documents",
    "sink_jdbc_create",
    "sink_jdbc_overwrite",
    "sink_json_array",
    "sink_json_records",
    "sink_object_store",
    "sink_parquet",
    "sink_warehouse",
    "to_json_records",
]
