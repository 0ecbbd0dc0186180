"""Writes, reruns, restarts and retries of the batch and streaming jobs.

Small inputs are made up here; larger ones come from the test tables.
"""

import csv
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import layers
from cardwatch.plans import jobs
from cardwatch.plans.history import bronze_of
from cardwatch.sources.csv import read_raw_csv
from cardwatch.sources.tables import read_layer, read_table, write_layer
from cardwatch.streaming import ingest
from cardwatch.streaming.dedup import read_kept, start_dedup
from cardwatch.sources.bus import read_messages


def _scratch():
    return tempfile.mkdtemp(prefix="cardwatch-case-")


def test_csv_by_position_with_quotes_and_newlines(spark):
    folder = _scratch()
    # An invented history file with a comma, quote and newline in one field and empty fields.
    row = ["7", "2024-01-01 07:03:30", "4000", "fraud_M", "home", "10.00", "A", "B", "F",
           'line one, "quoted"\nline two', "City", "NY", "10001", "40.0", "-70.0", "", "Job", "1980-01-01",
           "t7", "1483254210", "40.1", "-70.1", "0"]
    with open(os.path.join(folder, "batch-1.csv"), "w", newline="") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow([""] + ["header_text_is_ignored"] * 22)
        w.writerow(row)
        w.writerow(row)
    got = read_raw_csv(spark, folder).collect()
    assert len(got) == 2
    r = got[0]
    assert r["street"] == 'line one, "quoted"\nline two'
    assert r["city_pop"] is None and r["trans_num"] == "t7" and r["file_name"] == "batch-1.csv"


def test_layer_overwrite_and_partition_pruning(spark):
    path = os.path.join(_scratch(), "layer")
    rows = [("a", dt.datetime(2024, 1, 1, 5), "home"), ("b", dt.datetime(2024, 1, 2, 5), "travel")]
    df = spark.createDataFrame(rows, "transaction_id string, transaction_ts timestamp, category string")
    write_layer(df, path)
    write_layer(df.where("transaction_id = 'b'"), path)
    back = read_layer(spark, path)
    assert [r["transaction_id"] for r in back.collect()] == ["b"]
    assert sorted(d for d in os.listdir(path) if d.startswith("event_date=")) == ["event_date=2024-01-02"]
    plan = back.where(F.col("event_date") == dt.date(2024, 1, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_silver_job_gate_and_rerun(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    path = os.path.join(_scratch(), "silver")
    bronze = bronze_of(spark, folder)
    first = jobs.build_silver(spark, bronze, path)
    again = jobs.build_silver(spark, bronze, path)
    assert first.rows == again.rows == layers.silver(bronze).count()
    assert first.notes["dropped_rows"] == bronze.count() - first.rows
    failed = {r["rule"] for r in first.checks.where("not passed").collect()}
    assert not first.ok and failed <= {"unique_ids", "no_prefix"}


def _capture(spark, rows, folder):
    df = spark.createDataFrame(rows, schemas.BUS_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def _delivery(i, minutes, key="k1", payload=b"{}"):
    at = dt.datetime(2026, 10, 1, 0, 0) + dt.timedelta(minutes=minutes)
    return (f"m{i}", at, at, [("transaction_id", key)], bytearray(payload))


def _kept(spark, source):
    out = _scratch()
    start_dedup(read_messages(spark, source), os.path.join(out, "data"), os.path.join(out, "ck")).awaitTermination()
    return sorted(r["message_id"] for r in read_kept(spark, os.path.join(out, "data")).collect())


def test_redelivery_rule_counts_from_the_kept_delivery(spark):
    source = os.path.join(_scratch(), "capture")
    # One key delivered at 0, 9, 12 and 130 minutes; another key once.
    _capture(spark, [_delivery(1, 0), _delivery(2, 9), _delivery(3, 12), _delivery(4, 130),
                     _delivery(5, 5, key="k2")], source)
    assert _kept(spark, source) == ["m1", "m3", "m4", "m5"]


def test_a_late_file_loses_nothing(spark):
    source, out = os.path.join(_scratch(), "capture"), _scratch()
    files = [[_delivery(1, 100, key="k1")], [_delivery(2, 101, key="k2")],
             [_delivery(3, 50, key="k3"), _delivery(4, 102, key="k4"), _delivery(5, 95, key="k1"), _delivery(6, 90, key="k1")]]
    for rows in files:
        _capture(spark, rows, source)
        start_dedup(read_messages(spark, source), os.path.join(out, "data"), os.path.join(out, "ck")).awaitTermination()
    kept = sorted(r["message_id"] for r in read_kept(spark, os.path.join(out, "data")).collect())
    assert kept == ["m1", "m2", "m3", "m4", "m6"]


def test_dedup_state_survives_a_restart(spark):
    source = os.path.join(_scratch(), "capture")
    out = _scratch()

    def run():
        start_dedup(read_messages(spark, source), os.path.join(out, "data"), os.path.join(out, "ck")).awaitTermination()

    _capture(spark, [_delivery(1, 0), _delivery(2, 30, key="k2")], source)
    run()
    _capture(spark, [_delivery(3, 35), _delivery(4, 36, key="k2"), _delivery(5, 31, key="k3")], source)
    run()
    kept = sorted(r["message_id"] for r in read_kept(spark, os.path.join(out, "data")).collect())
    assert kept == ["m1", "m2", "m3", "m5"]


def test_ingest_restart_equals_one_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    bus = read_table(spark, folder, "bus_messages")
    cut = bus.agg(F.percentile_approx("delivered_at", 0.5)).first()[0]
    one, two = _scratch(), _scratch()
    for lake in (one, two):
        ingest.create_tables(spark, lake)
    whole = os.path.join(one, "capture")
    bus.coalesce(1).write.parquet(whole)
    ingest.run_ingest(spark, whole, one, os.path.join(one, "ck"))
    halves = os.path.join(two, "capture")
    bus.where(F.col("delivered_at") < cut).coalesce(1).write.mode("append").parquet(halves)
    ingest.run_ingest(spark, halves, two, os.path.join(two, "ck"))
    bus.where(F.col("delivered_at") >= cut).coalesce(1).write.mode("append").parquet(halves)
    ingest.run_ingest(spark, halves, two, os.path.join(two, "ck"))
    ingest.run_ingest(spark, halves, two, os.path.join(two, "ck"))
    for read in (ingest.read_stream_table, ingest.read_dead_letters):
        a, b = read(spark, one), read(spark, two)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = ingest.read_counters(spark, one).first()
    assert kept["valid"] + kept["invalid"] == (ingest.read_stream_table(spark, one).count()
                                               + ingest.read_dead_letters(spark, one).count())


def test_retried_batch_adds_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lake = _scratch()
    ingest.create_tables(spark, lake)
    batch = read_table(spark, folder, "bus_messages")
    write = ingest.batch_writer(lake)
    write(batch, 0)
    first = ingest.read_stream_table(spark, lake).count()
    write(batch, 0)
    assert ingest.read_stream_table(spark, lake).count() == first > 0


def test_expiry_removes_old_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lake = _scratch()
    ingest.create_tables(spark, lake)
    ingest.batch_writer(lake)(read_table(spark, folder, "bus_messages"), 0)
    now = read_table(spark, folder, "bus_messages").agg(F.max("delivered_at")).first()[0]
    kept = ingest.expire_dead_letters(spark, lake, now, 30)
    cutoff = (now - dt.timedelta(days=30)).date()
    assert kept.where(F.to_date("processed_at") < F.lit(cutoff)).count() == 0
    dirs = [d for d in os.listdir(os.path.join(lake, ingest.DEAD_LETTER_TABLE)) if d.startswith("processed_date=")]
    assert dirs and all(dt.date.fromisoformat(d.split("=")[1]) >= cutoff for d in dirs)
