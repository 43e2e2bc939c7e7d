"""Incremental runs with Structured Streaming.

A scheduled job that reloads everything on every run is replaced by a stream
over the landing folder, run with ``trigger(availableNow=True)``: each run
processes the files that arrived since the last one, records its progress in a
checkpoint, and stops. A rerun with nothing new adds nothing, and a run that
stops half way resumes from the last committed batch without losing or
repeating rows.

Two output styles are used, and neither deletes anything:

* a file sink, whose commit log makes the output exactly-once. When one batch
  feeds several outputs (accepted rows and a quarantine), they share one sink
  partitioned by an ``outcome`` column, and readers select their outcome;
* a running aggregate whose state lives in the checkpoint. Each batch appends
  its complete result to its own ``epoch=`` folder, and readers take the newest
  epoch, one row per key, so a replayed batch that appends again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import file_stamp, state_dir
from quarry.sinks.files import newest_complete

OUTCOME = "outcome"
# Upper bound on landed files per micro-batch, so a large backlog is processed
# in batches of bounded size (each committed on its own) rather than in one.
FILES_PER_BATCH = 1000
# Spark skips files much older than the newest one it has seen, 7 days by default.
# Landing folders receive late files, so none may count as too old.
MAX_FILE_AGE = "36500d"


def stream_path(uri: str) -> str:
    """A path the file stream source accepts for a folder or for a single file.

    The source needs a folder or a glob; turning the last character into a
    one-character class keeps the exact name while making it a glob.
    """
    if any(ch in uri for ch in "*?[{"):
        return uri
    uri = uri.rstrip("/")
    return f"{uri[:-1]}[{uri[-1]}]"


def read_stream(
    spark: SparkSession,
    uri: str,
    schema: str | T.StructType,
    format: str = "parquet",
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """A stream over the files of a landing folder, with a declared schema.

    At most ``max_files_per_trigger`` files go into one micro-batch; a run with
    ``availableNow`` still processes everything available, batch after batch. A file
    is read however late it lands.
    """
    reader = spark.readStream.format(format).schema(schema).options(**{"maxFileAge": MAX_FILE_AGE, **options})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(uri))


def run_available(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Append what is available to a file sink, then stop."""
    writer = (
        stream.writeStream.format(format)
        .outputMode("append")
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(output).awaitTermination()


def refresh_incremental(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    schema: str | T.StructType,
    source_format: str = "parquet",
    target_format: str = "parquet",
    source_options: Mapping[str, str] | None = None,
) -> None:
    """Apply a row-wise transform to files not yet processed, append to ``target``, stop.

    ``source_options`` go to the reader, for example ``{"header": "true"}`` for
    landed CSV files. Summaries over ``target`` are computed in batch from its files.
    """
    stream = transform(read_stream(spark, source, schema, source_format, **dict(source_options or {})))
    run_available(stream, target, checkpoint, target_format)


def run_available_outcomes(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append rows carrying an ``outcome`` column to one sink partitioned by it, then stop."""
    run_available(stream, output, checkpoint, "parquet", partition_by=[OUTCOME])


def _as_struct(schema: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_output(
    spark: SparkSession, path: str, schema: str | T.StructType, format: str = "parquet"
) -> DataFrame:
    """Read accumulated output; before the first batch there is none, which reads as empty."""
    try:
        return spark.read.format(format).schema(schema).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_outcome(
    spark: SparkSession, path: str, schema: str | T.StructType, outcome: str
) -> DataFrame:
    """The rows of one outcome written by :func:`run_available_outcomes`."""
    full = _as_struct(schema)
    with_outcome = T.StructType([*full.fields, T.StructField(OUTCOME, T.StringType())])
    rows = read_output(spark, path, with_outcome)
    return rows.where(F.col(OUTCOME) == outcome).select(*[f"`{f.name}`" for f in full.fields])


def run_available_snapshots(
    aggregate: DataFrame, folder: str, checkpoint: str, format: str = "parquet"
) -> None:
    """Keep a running aggregate in the checkpoint and append its complete result per batch.

    The state holds one row per group, so its size follows the number of
    groups, not the number of rows. :func:`latest_snapshot` reads the result.
    """

    def write(result: DataFrame, batch_id: int) -> None:
        result.write.mode("append").format(format).save(f"{folder}/epoch={batch_id}")

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_snapshot(
    spark: SparkSession, path: str, schema: str | T.StructType, keys: Sequence[str]
) -> DataFrame:
    """The newest complete result written by :func:`run_available_snapshots`, one row per key.

    A batch replayed after a failure appends its result a second time; taking
    one row per key removes that copy.
    """
    full = _as_struct(schema)
    newest = newest_complete(spark, path, "epoch", int)
    if newest is None:
        return spark.createDataFrame([], full)
    latest = spark.read.schema(full).parquet(newest)
    values = [f.name for f in full.fields if f.name not in keys]
    picked = latest.groupBy(*keys).agg(F.max(F.struct(*values)).alias("v"))
    return picked.select(*keys, *[F.col("v").getField(v).alias(v) for v in values]).select(
        *[f.name for f in full.fields]
    )


def job_state(spark: SparkSession, job: str, source: str, state: str | None = None) -> str:
    """The folder holding one job's checkpoints and outputs.

    By default it is keyed by the job, its source and the package version, so a
    newer release with a changed transform starts fresh state instead of
    resuming a checkpoint written by different code. A source that is a single
    file also adds its length and time of change: a table rewritten in place is
    new input, not one already read.
    """
    from quarry import __version__

    if state:
        return state.rstrip("/")
    return state_dir(spark, job, source, f"version {__version__}", *file_stamp(spark, source))
