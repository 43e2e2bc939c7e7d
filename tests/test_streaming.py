"""Incremental jobs: reruns add nothing, new files are processed once, failed batches add nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from quarry.plans import books, catalog, conflicts, creatures, exchanges, housing, sales, series
from quarry.streaming import jobs
from tests.oracle import normalized


def _land(spark, df, folder, name, part):
    """Add landing file number ``part`` to the table folder ``<folder>/<name>.parquet/``."""
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _split(df, key, parts=2):
    from pyspark.sql import functions as F

    return [df.where(F.abs(F.hash(key)) % parts == i) for i in range(parts)]


def test_refresh_processes_each_landed_file_once(spark, sf_small):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    raw = spark.read.parquet(f"{sf_small}/sales_records.parquet")
    first, second = _split(raw, "source_file")
    _land(spark, first, landing, "sales_records", 1)
    out1 = normalized(jobs.sales_refresh_incremental(spark, landing, state=state).collect())
    assert out1 == normalized(sales.type_sales(first).collect())
    rerun = normalized(jobs.sales_refresh_incremental(spark, landing, state=state).collect())
    assert rerun == out1
    _land(spark, second, landing, "sales_records", 2)
    out2 = normalized(jobs.sales_refresh_incremental(spark, landing, state=state).collect())
    assert out2 == normalized(sales.type_sales(raw).collect())


def test_running_counts_follow_new_files(spark, sf_small):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    raw = spark.read.parquet(f"{sf_small}/conflict_reports.parquet")
    first, second = _split(raw, "event_id")
    _land(spark, first, landing, "conflict_reports", 1)
    got = normalized(jobs.actor_counts_stream(spark, landing, state=state).collect())
    assert got == normalized(conflicts.count_by(first, "Actors").collect())
    _land(spark, second, landing, "conflict_reports", 2)
    jobs.actor_counts_stream(spark, landing, state=state)
    got = normalized(jobs.actor_counts_stream(spark, landing, state=state).collect())
    assert got == normalized(conflicts.count_by(raw, "Actors").collect())


def test_running_mean_survives_restart(spark, sf_small):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    raw = spark.read.parquet(f"{sf_small}/sales_records.parquet")
    parts = _split(raw, "order_id", 3)
    for i, part in enumerate(parts):
        _land(spark, part, landing, "sales_records", i)
        jobs.sales_region_profit_stream(spark, landing, state=state)
    got = {r.region: r.mean_profit for r in jobs.sales_region_profit_stream(spark, landing, state=state).collect()}
    want = {r.region: r.mean_profit for r in sales.region_profit(raw).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_refresh_from_landed_csv_files(spark, sf_small):
    from quarry.sinks import sink_csv
    from quarry.streaming.incremental import read_output, refresh_incremental

    landing = tempfile.mkdtemp(prefix="landing-") + "/series"
    state = tempfile.mkdtemp(prefix="state-")
    raw = spark.read.parquet(f"{sf_small}/energy_series.parquet")
    first, second = _split(raw, "reference")
    sink_csv(first.coalesce(1), landing, mode="append")

    def run():
        refresh_incremental(
            spark, landing, series.series_trim, f"{state}/out", f"{state}/ck", series.SERIES_SCHEMA,
            source_format="csv", source_options={"header": "true", "escape": '"'},
        )
        schema = series.series_trim(spark.createDataFrame([], series.SERIES_SCHEMA)).schema
        return normalized(read_output(spark, f"{state}/out", schema).collect())

    assert run() == normalized(series.series_trim(first).collect())
    sink_csv(second.coalesce(1), landing, mode="append")
    assert run() == normalized(series.series_trim(raw).collect())
    assert run() == normalized(series.series_trim(raw).collect())


def test_one_run_over_many_batches(spark, sf_small):
    from quarry.streaming.incremental import latest_snapshot, read_stream, run_available_snapshots

    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    raw = spark.read.parquet(f"{sf_small}/conflict_reports.parquet")
    for i, part in enumerate(_split(raw, "event_id", 3)):
        _land(spark, part, landing, "conflict_reports", i)
    stream = read_stream(spark, f"{landing}/conflict_reports.parquet", jobs.CONFLICT_SCHEMA, max_files_per_trigger=1)
    run_available_snapshots(stream.groupBy("Actors").count(), f"{state}/snapshots", f"{state}/ck")
    epochs = [d for d in os.listdir(f"{state}/snapshots") if d.startswith("epoch=")]
    assert len(epochs) >= 3
    got = latest_snapshot(spark, f"{state}/snapshots", "Actors STRING, count BIGINT", ["Actors"])
    assert normalized(got.collect()) == normalized(conflicts.count_by(raw, "Actors").collect())


def test_failed_batch_adds_nothing_and_earlier_batches_stay(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    cols = (
        "_id string, Date string, region string, buyer_average double, average_invoice double, "
        "average_monthly double, average_annual double, occupier_average_price double, "
        "occupier_average_index double, occupier_average_monthly double, occupier_average_annual double"
    )
    good = spark.createDataFrame([("a", "3/7/2025", "North", 1.0) + (None,) * 7], cols)
    # A document with an impossible date, made up for the test.
    bad = spark.createDataFrame([("b", "31/2/2025", "North", 2.0) + (None,) * 7], cols)
    _land(spark, good, landing, "housing_docs", 1)
    assert jobs.housing_refresh_incremental(spark, landing, state=state).count() == 1
    _land(spark, bad, landing, "housing_docs", 2)
    with pytest.raises(PySparkException):
        jobs.housing_refresh_incremental(spark, landing, state=state)
    from quarry.streaming.incremental import read_output

    kept = read_output(spark, f"{state}/output", "region string, date date").collect()
    assert len(kept) == 1


BATCH_FORMS = {
    "sales_refresh_incremental": lambda s, d: sales.sales_profit(s, d),
    "sales_region_profit_stream": lambda s, d: sales.sales_region_profit(s, d),
    "housing_refresh_incremental": lambda s, d: housing.housing_prices(s, d),
    "series_refresh_incremental": lambda s, d: series.series_detail(s, d),
    "creature_refresh_incremental": lambda s, d: creatures.creature_documents(s, d),
    "exchange_listing_stream": lambda s, d: exchanges.exchange_listing(s, d),
    "actor_counts_stream": lambda s, d: conflicts.actor_counts(s, d),
    "book_prices_stream": lambda s, d: books.book_prices(s, d),
    "catalog_post_intake_stream": lambda s, d: catalog.accepted_posts(s.read.parquet(f"{d}/catalog_posts.parquet")),
}


@pytest.mark.parametrize("name", sorted(BATCH_FORMS))
def test_incremental_equals_batch_on_odd_tables(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    state = tempfile.mkdtemp(prefix="state-")
    got = normalized(getattr(jobs, name)(spark, folder, state=state).collect())
    again = normalized(getattr(jobs, name)(spark, folder, state=state).collect())
    want = normalized(BATCH_FORMS[name](spark, folder).collect())
    assert got == want and again == want


def test_intake_quarantines_refused_posts(spark, sf_small):
    state = tempfile.mkdtemp(prefix="state-")
    accepted = jobs.catalog_post_intake_stream(spark, sf_small, state=state)
    rejected = jobs.catalog_quarantine(spark, state)
    posts = spark.read.parquet(f"{sf_small}/catalog_posts.parquet").count()
    assert accepted.count() + rejected.count() == posts
    assert rejected.where("error IS NULL").count() == 0
    jobs.exchange_listing_stream(spark, sf_small, state=state + "/x")
    quarantine = jobs.exchange_quarantine(spark, state + "/x")
    assert quarantine.columns == ["payload_id", "fetched_at", "source"]
