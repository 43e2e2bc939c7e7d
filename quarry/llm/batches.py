"""Run Python over the texts of a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


_kept: dict[object, object] = {}


def kept_in_worker(build: Callable) -> Callable:
    """Keep what ``build`` returns between batches, until another function marked so is called.

    Spark reuses a Python worker for later stages; a stage's word tables make room for the
    next one's.
    """

    @wraps(build)
    def found(*args):
        name = (build.__module__, build.__qualname__)
        if _kept.get("of") != name:
            _kept.clear()
            _kept["of"] = name
        if args not in _kept:
            _kept[args] = build(*args)
        return _kept[args]

    return found


def drop_kept() -> None:
    """Free what an earlier stage kept, for work that brings tables of its own."""
    _kept.clear()


def map_batches(rows: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for rows with long values, in batches of about 4 MB.

    Spark's own limit of 64 MB is held several times over, by the executor and by each of
    its Python workers. Spark reads the limit when the query runs, so it is set for the
    session, unless the session has one already. Results don't depend on it.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return rows.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds at most ``most`` bytes of text, or one longer text."""
    start, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    work: Callable[[list], dict[str, object]],
    schema: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``work(texts)`` on slices of the table; it returns the columns after the id.

    ``schema`` names the columns that ``work`` returns. A NULL text arrives as an empty
    one. Only the two named columns are read, so other columns can have any name. A text
    that is a field of the id, like ``doc.text`` of ``doc``, is sent once, within the id.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    outer, _, field = text_column.partition(".")
    within = bool(field) and outer == id_column
    text = [] if within else [F.coalesce(F.col(text_column), F.lit("")).alias("text")]
    rows = docs.select(F.col(id_column), *text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if within:
                texts = pc.fill_null(batch.column(0).field(field), "")
                batch = pa.RecordBatch.from_arrays([batch.column(0), texts], names=[id_column, "text"])
            for part in text_slices(batch, 1, slice_bytes):
                columns = {id_column: part.column(0), **work(part.column(1).to_pylist())}
                yield pa.RecordBatch.from_pydict(columns)
            # The next batch arrives while this one is held, so it is freed first.
            batch = texts = part = columns = None
            pa.default_memory_pool().release_unused()

    return map_batches(rows, run, f"`{id_column}` {id_type}, {schema}")
