"""Web sources: fetch URLs on the executors and turn JSON payloads into rows.

Fetching is the only network step. It runs as a ``mapInArrow`` over a table of
URLs, so concurrency is bounded by partitions times threads per task, and it
lands ``status, body, error`` per URL; parsing always starts from the landed
bodies, never from a second fetch.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions._cols import as_col

FETCH_SCHEMA = "url string, status int, body string, error string, fetched_at timestamp"

Transport = Callable[[str, Mapping[str, str], float], tuple[int, bytes]]


def http_transport(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, bytes]:
    """GET one URL with the standard library; returns (status, body bytes)."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers=dict(headers))
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read() or b""


def _fetch_once(transport: Transport, url: str, headers: dict, timeout: float):
    """One request's ``status, body, error, fetched_at``, and whether another try may end better."""
    import datetime

    when = datetime.datetime.now(datetime.timezone.utc)
    try:
        code, data = transport(url, headers, timeout)
        return (code, data.decode("utf-8", errors="replace"), None, when), code == 429 or 500 <= code < 600
    except Exception as exc:  # the failure is the landed result for this URL
        return (None, None, f"{type(exc).__name__}: {exc}", when), True


def _recorded(answer: str | None) -> Transport:
    def transport(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, bytes]:
        if answer is None:
            raise LookupError(f"no recorded answer for {url}")
        return 200, answer.encode()

    return transport


def _fetch_batches(url_col, headers, timeout, transport, threads, retries, backoff, answer_col):
    def run(batches: Iterator) -> Iterator:
        import time
        from concurrent.futures import ThreadPoolExecutor

        import pyarrow as pa

        def one(url, client):
            return _fetch_once(client, url, headers, timeout)

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                urls = batch.column(batch.schema.get_field_index(url_col)).to_pylist()
                clients = [transport] * len(urls)
                if answer_col is not None:
                    answers = batch.column(batch.schema.get_field_index(answer_col)).to_pylist()
                    clients = [_recorded(answer) for answer in answers]
                results, waiting = [None] * len(urls), range(len(urls))
                for attempt in range(retries + 1):
                    if attempt and waiting:
                        # One wait for all failed requests, so its length doesn't grow with their number.
                        time.sleep(backoff * 2 ** (attempt - 1))
                    answers = pool.map(one, [urls[i] for i in waiting], [clients[i] for i in waiting])
                    again = []
                    for i, (result, transient) in zip(waiting, answers, strict=True):
                        results[i] = result
                        if transient:
                            again.append(i)
                    waiting = again
                status, body, error, when = (list(col) for col in zip(*results)) if results else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(urls, pa.string()),
                        pa.array(status, pa.int32()),
                        pa.array(body, pa.string()),
                        pa.array(error, pa.string()),
                        pa.array(when, pa.timestamp("us", tz="UTC")),
                    ],
                    names=["url", "status", "body", "error", "fetched_at"],
                )

    return run


def fetch_urls(
    df: DataFrame,
    url_col: str = "url",
    headers: Mapping[str, str] | None = None,
    partitions: int | None = None,
    threads_per_task: int = 8,
    timeout: float = 20.0,
    transport: Transport | None = None,
    retries: int = 2,
    backoff: float = 0.5,
    answer_col: str | None = None,
) -> DataFrame:
    """GET every URL of a table and return ``url, status, body, error, fetched_at``.

    URLs are spread over ``partitions`` tasks (the cluster's default parallelism
    unless given), and each task keeps ``threads_per_task`` requests in flight,
    since fetching waits on the network rather than the CPU. At most
    ``partitions * threads_per_task`` requests run at once. A request that fails
    to connect or answers 429 or 5xx is tried again up to ``retries`` times, together
    with the others of its batch that failed, after ``backoff`` seconds, doubling each
    time; the row holds the last outcome, and a failure gives ``error`` instead of
    failing the job. Spark may
    rerun a task and so repeat its requests: land the result (for example with
    :func:`quarry.sinks.publish_version`) before parsing it. ``transport``
    replaces the HTTP client, e.g. to read from files. ``answer_col`` names a column of
    the table that holds each URL's recorded answer: requests are then answered from
    there, and a URL without one fails.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    fn = _fetch_batches(
        url_col, dict(headers or {}), timeout, transport or http_transport, threads_per_task, retries, backoff,
        answer_col,
    )
    columns = [url_col] if answer_col is None else [url_col, answer_col]
    return df.select(*columns).repartition(n).mapInArrow(fn, FETCH_SCHEMA)


def _strict(text: Column, schema: str | T.DataType) -> Column:
    # The JSON readers stop after the first value. Wrapped into an array, anything that
    # follows it shows as a second element or breaks the array.
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(whole, F.from_json(text, schema, {"allowSingleQuotes": "false"}))


def json_arrays(text: str | Column, *names: str) -> Column:
    """The named arrays of a JSON object, each as the texts of its elements, in one struct.

    The struct is NULL unless the whole text is one valid JSON value. A field that is
    missing or no array is NULL.
    """
    arrays = [T.StructField(name, T.ArrayType(T.StringType())) for name in names]
    return _strict(as_col(text), T.StructType(arrays))


def json_elements(text: str | Column, root: str | None = None) -> Column:
    """The text of each element of an array, the whole body or under ``root``; else NULL.

    Elements that are texts come without their quotes.
    """
    if root is None:
        return _strict(as_col(text), "array<string>")
    return json_arrays(text, root).getField(root)


def json_array_rows(
    df: DataFrame,
    body: str | Column,
    element_schema: str | T.StructType,
    keep: Sequence[str] = (),
    root: str | None = None,
    pos: str = "pos",
) -> DataFrame:
    """One row per element of a JSON array held in a text column, fields matched by name.

    With ``root=None`` the body itself must be an array; otherwise the array sits
    under key ``root`` of a top-level object. Invalid JSON, a body of the wrong
    shape and empty arrays give no rows. ``pos`` numbers the elements from 0.
    A field of the wrong JSON type is NULL, the rest of the element is kept; an
    element that is no object gives a row of NULLs, unless it is a text that holds one.
    """
    if isinstance(element_schema, str):
        element_schema = T.StructType.fromDDL(element_schema)
    elements = json_elements(as_col(body), root)
    exploded = df.select(*keep, F.posexplode(elements).alias(pos, "_text"))
    exploded = exploded.withColumn("_element", F.from_json("_text", element_schema))
    fields = [F.col("_element").getField(f.name).alias(f.name) for f in element_schema.fields]
    return exploded.select(*keep, F.col(pos).cast("int").alias(pos), *fields)


def json_payload_rows(
    df: DataFrame,
    body_col: str,
    schema: str | T.StructType,
    root: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per element of each payload's array, at the top level or under ``root``."""
    return json_array_rows(df, body_col, schema, keep=keep, root=root)
