"""Stored stream tables: compaction, versions that readers see, and files that time filters leave out."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_table
from cardwatch.streaming import dedup, ingest, stored


def _rows(spark, lake):
    return sorted(map(tuple, ingest.read_stream_table(spark, lake).collect()), key=repr)


@pytest.fixture
def lake(spark, data_dir):
    """A lake with three micro-batches, of which the last is kept back as a function."""
    path = tempfile.mkdtemp(prefix="cardwatch-lake-")
    ingest.create_tables(spark, path)
    bus = read_table(spark, os.path.join(data_dir, "sf0.001"), "bus_messages").orderBy("delivered_at").limit(90).cache()
    cuts = [x.delivered_at for x in bus.orderBy("delivered_at").collect()][::30][1:]
    write = ingest.batch_writer(path)
    write(bus.where(F.col("delivered_at") < cuts[0]), 0)
    write(bus.where(F.col("delivered_at").between(cuts[0], cuts[1] - dt.timedelta(microseconds=1))), 1)
    return path, lambda: write(bus.where(F.col("delivered_at") >= cuts[1]), 2)


def test_compaction_changes_no_row_and_settles(spark, lake):
    lake, more = lake
    before = _rows(spark, lake)
    report = stored.compact_stream(spark, lake).collect()
    assert _rows(spark, lake) == before and sum(x.rows for x in report) == len(before)
    assert all(x.files_before >= 1 and x.files_after == 1 for x in report) and any(x.files_before > 1 for x in report)
    files = ingest.read_stream_table(spark, lake).inputFiles()
    assert all(x.files_before == x.files_after for x in stored.compact_stream(spark, lake).collect())
    assert ingest.read_stream_table(spark, lake).inputFiles() == files

    more()
    grown = _rows(spark, lake)
    assert len(grown) > len(before)
    untouched = {str(x.event_date) for x in report} - {str(x[2].date()) for x in set(grown) - set(before)}
    kept = {x for x in files if any(f"event_date={day}/" in x for day in untouched)}
    assert {x.files_after for x in stored.compact_stream(spark, lake, target_bytes=1 << 30).collect()} == {1}
    assert _rows(spark, lake) == grown and kept <= set(ingest.read_stream_table(spark, lake).inputFiles())
    for day, part in ingest.read_stream_table(spark, lake).withColumn("file", F.input_file_name()).toPandas().groupby("file"):
        assert part.category.is_monotonic_increasing


def test_a_compaction_that_stops_half_way_is_not_seen(spark, lake, monkeypatch):
    lake, more = lake
    before = _rows(spark, lake)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(stored, "publish", stop)
        with pytest.raises(RuntimeError):
            stored.compact_stream(spark, lake)
    assert _rows(spark, lake) == before
    more()
    grown = _rows(spark, lake)
    stored.compact_stream(spark, lake)
    assert _rows(spark, lake) == grown


def test_large_days_become_several_files(spark, lake):
    lake, _ = lake
    before = _rows(spark, lake)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert max(x.files_after for x in stored.compact_stream(spark, lake, target_bytes=500).collect()) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _rows(spark, lake) == before


def _pruned(df, column):
    """Partitions are chosen by ``column`` before any file is opened."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(f"{column}#" in line.split("PartitionFilters: [")[1].split("]")[0] for line in plan.splitlines() if "PartitionFilters: [" in line)


def test_time_filters_leave_out_files(spark, lake):
    lake, more = lake
    more()
    everything = ingest.read_stream_table(spark, lake)
    last = everything.agg(F.max("processed_at")).first()[0]
    since = F.lit(last - dt.timedelta(minutes=5))
    recent = ingest.read_stream_table(spark, lake, arrived_since=since)
    wanted = everything.where(F.col("processed_at") >= since)
    assert _pruned(recent, "batch_id") and wanted.count() == recent.where(F.col("processed_at") >= since).count() > 0
    assert recent.count() < everything.count()
    assert ingest.read_stream_table(spark, lake, arrived_since=F.lit(last + dt.timedelta(1))).count() == 0
    assert spark.range(1).select(stored.last_arrival(spark, lake)).first()[0] == last

    days = sorted({x[0].date() for x in everything.select("transaction_ts").collect()})
    some = ingest.read_stream_table(spark, lake, first_day=days[1], last_day=days[2])
    assert _pruned(some, "event_date") and {x[0].date() for x in some.select("transaction_ts").collect()} == set(days[1:3])
    assert _pruned(ingest.read_dead_letters(spark, lake, last.date()), "processed_date")
    stored.compact_stream(spark, lake)
    assert wanted.count() == ingest.read_stream_table(spark, lake, arrived_since=since).where(F.col("processed_at") >= since).count()


def test_kept_deliveries_of_a_day_go_to_one_file(spark):
    path = tempfile.mkdtemp(prefix="cardwatch-kept-")
    day = F.timestamp_seconds(F.col("id") % 3 * 86400)
    kept = spark.range(600).repartition(20).select(F.col("id").cast("string").alias("dedup_key"), day.alias("delivered_at"))
    dedup.store_kept(kept, 0, path)
    stored_rows = spark.read.schema(dedup.KEPT_STORED).parquet(path)
    assert len(stored_rows.inputFiles()) == 3
    assert sorted(map(tuple, stored_rows.select(*kept.columns).collect())) == sorted(map(tuple, kept.collect()))
