"""Redelivery dedup over many batches, replay checks, file order and the report job.

All rows are made up for the tests, but for the report job's history.
"""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.operators.monitoring import replay_reconciliation
from cardwatch.operators.quality import order_audit
from cardwatch.operators.sampling import attach_labels, validation_window
from cardwatch.plans import history
from cardwatch.streaming import dedup
from cardwatch.streaming.dedup import create_kept_table, new_deliveries, store_kept

START = dt.datetime(2026, 10, 1, 23, 0)


def _kept_by_hand(batches, minutes):
    kept = set()
    for batch in batches:
        for key, at in sorted(batch, key=lambda x: x[1]):
            if all(k != key or abs(t - at) >= minutes for k, t in kept):
                kept.add((key, at))
    return kept


def test_dedup_over_batches_equals_a_plain_loop(spark):
    chance = random.Random(5)
    batches = [[(chance.choice("abc"), 40 * n + chance.randint(-60, 60)) for _ in range(40)] for n in range(3)]
    path = os.path.join(tempfile.mkdtemp(prefix="cardwatch-case-"), "kept")
    create_kept_table(spark, path)
    for number, batch in enumerate(batches):
        rows = [(f"m{i}", START, START + dt.timedelta(minutes=at), [("transaction_id", key)], bytearray(b"{}"))
                for i, (key, at) in enumerate(batch)]
        deliveries = spark.createDataFrame(rows, schemas.BUS_SCHEMA)
        for _ in range(2 if number == 1 else 1):  # the second batch is tried twice
            store_kept(new_deliveries(deliveries, number, path).select("dedup_key", "delivered_at"), number, path)
    stored = spark.read.parquet(path).select("dedup_key", "delivered_at").collect()
    found = [(x.dedup_key, int((x.delivered_at - START).total_seconds() // 60)) for x in stored]
    assert len(found) == len(set(found)) and set(found) == _kept_by_hand(batches, 10)


@pytest.mark.parametrize("few", [1_000_000, 20])
def test_files_taken_together_keep_what_they_keep_one_by_one(spark, monkeypatch, few):
    monkeypatch.setattr(dedup, "FEW", few)
    chance = random.Random(9)
    files = [[(chance.choice("abbbbcdefgh"), 90 * n + chance.randint(-200, 60)) for _ in range(60)] for n in range(6)]
    path = os.path.join(tempfile.mkdtemp(prefix="cardwatch-case-"), "kept")
    create_kept_table(spark, path)
    for number, together in enumerate((files[:4], files[4:])):
        rows = [(f"m{i}", START, START + dt.timedelta(minutes=at), [("transaction_id", key)], bytearray(b"{}"), n)
                for n, file in enumerate(together) for i, (key, at) in enumerate(file)]
        deliveries = spark.createDataFrame(rows, T.StructType(schemas.BUS_SCHEMA.fields + [T.StructField("file", T.LongType())]))
        store_kept(new_deliveries(deliveries, number, path, file_order="file").select("dedup_key", "delivered_at"), number, path)
    stored = spark.read.parquet(path).select("dedup_key", "delivered_at").collect()
    found = [(x.dedup_key, int((x.delivered_at - START).total_seconds() // 60)) for x in stored]
    assert len(found) == len(set(found)) and set(found) == _kept_by_hand(files, 10)
    assert set(found) != _kept_by_hand([sum(files, [])], 10)


def test_deliveries_without_key_or_time_do_not_fail(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cardwatch-case-"), "kept")
    create_kept_table(spark, path)
    rows = [(None, None, None, None, None), ("m", None, START, [], None), ("m", None, None, None, None)]
    assert new_deliveries(spark.createDataFrame(rows, schemas.BUS_SCHEMA), 0, path).count() == 3
    assert new_deliveries(spark.createDataFrame([], schemas.BUS_SCHEMA), 0, path).count() == 0


def test_order_audit_with_an_outlying_id(spark):
    rows = [(str(i), f"2025-01-01 00:{i % 50:02d}:00") for i in range(200)] + [("900000000000000000", "2025-01-01 00:00:30")]
    found = order_audit(spark.createDataFrame(rows, "row_id string, trans_date_trans_time string")).first()
    assert tuple(found) == (201, 4, "2025-01-01 00:00:00", "2025-01-01 00:00:30")


def test_replayed_lines_are_stored_refused_or_missing(spark):
    lines = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "A"), ("4", ""), ("5", None), ("6", "a")], "row_id string, trans_num string")
    stream = spark.createDataFrame([("a", START), ("a", START - dt.timedelta(1)), ("x", START)], "transaction_id string, processed_at timestamp")
    refused = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "transaction_id string")
    found = {x.row_id: (x.stored, x.refused, x.status) for x in replay_reconciliation(lines, stream, refused).collect()}
    lost = (0, 0, "missing")
    assert found == {"1": (2, 1, "stored"), "2": (0, 1, "refused"), "3": lost, "4": lost, "5": lost, "6": (2, 1, "stored")}


def test_reports_sum_to_silver(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    totals = history.silver_of(spark, folder).agg(F.count("*"), F.count_if(F.col("is_fraud") == 1)).first()
    table = history.reports_job(spark, folder)
    sums = table.groupBy("report").agg(F.sum("transactions"), F.sum("frauds")).collect()
    assert len(sums) == 5 and all(tuple(x)[1:] == tuple(totals) for x in sums)
    assert table.select("report", "item").distinct().count() == table.count()


def test_validation_window_and_late_labels(spark):
    rows = spark.createDataFrame([(str(i), START + dt.timedelta(hours=i)) for i in range(10)], "transaction_id string, transaction_ts timestamp")
    window = validation_window(rows, 0.8)
    assert sorted(x.transaction_id for x in window.collect()) == ["7", "8", "9"]
    labels = spark.createDataFrame([("8", 1), ("other", 0)], "transaction_id string, is_fraud int")
    assert [(x.transaction_id, x.is_fraud) for x in attach_labels(window, labels).collect()] == [("8", 1)]
