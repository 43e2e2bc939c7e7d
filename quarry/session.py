"""Session-level helpers: where tables live and where jobs keep their state."""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_FOLDER = "quarry_state"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A session on one machine may leave it unset and then uses a folder under its
    warehouse; on a cluster that is an error, as executors need to share the folder.
    The context's checkpoint folder is set when it is still missing, so
    ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """Write the rows under the checkpoint folder and read them back.

    Later steps don't repeat the work when an executor is lost, and Spark knows the
    table's size. Unlike ``checkpoint()``, nothing that the planner had derived about the
    rows is carried along, which in a loop would grow with every round. The files stay,
    like other checkpoints, until the folder is cleared.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def file_stamp(spark: SparkSession, path: str) -> list[str]:
    """Length and time of change of a single file; nothing for a folder or a pattern."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    if found is None or len(found) != 1 or found[0].isDirectory():
        return []
    return [f"{found[0].getLen()} bytes", f"changed {found[0].getModificationTime()}"]


def state_dir(spark: SparkSession, job: str, *sources: str) -> str:
    """A stable folder for one job over given sources: checkpoints and accumulated output.

    The same job over the same sources finds its earlier progress; another source
    gets its own folder.
    """
    digest = hashlib.sha1("\n".join(os.path.normpath(s) for s in sources).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{STATE_FOLDER}/{job}/{digest}"
