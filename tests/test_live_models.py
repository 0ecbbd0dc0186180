"""Scores stored with streamed events, and metrics from labels that arrive late."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.models.scoring import predict, score_events
from cardwatch.operators import evaluation
from cardwatch.plans.live import capture_path
from cardwatch.plans.modeling import trained_model
from cardwatch.sources.tables import read_table
from cardwatch.streaming import ingest


def test_scores_are_stored_with_events_also_after_a_restart(spark, data_dir):
    folder, lake = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="cardwatch-scored-")
    model, version, _ = trained_model(spark, folder)
    ingest.create_tables(spark, lake)
    bus = read_table(spark, folder, "bus_messages")
    source, cut = os.path.join(lake, "capture"), bus.agg(F.percentile_approx("delivered_at", 0.5)).first()[0]
    for part in (bus.where(F.col("delivered_at") < cut), bus.where(F.col("delivered_at") >= cut)):
        part.coalesce(1).write.mode("append").parquet(source)
        ingest.run_ingest(spark, source, lake, os.path.join(lake, "_checkpoint"), enrich=lambda rows: score_events(model, rows, version))
    found = ingest.read_stream_table(spark, lake, scores=True).cache()
    plain = tempfile.mkdtemp(prefix="cardwatch-plain-")
    ingest.create_tables(spark, plain)
    ingest.run_ingest(spark, capture_path(folder), plain, os.path.join(plain, "_checkpoint"))
    a, b = found.select(*schemas.STREAM_COLUMNS), ingest.read_stream_table(spark, plain)
    assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
    refused = ~F.coalesce(F.col("category").isin(*schemas.CATEGORIES) & (F.col("city_pop") > 0), F.lit(False))
    assert found.where(refused != F.col("fraud_score").isNull()).count() == 0
    assert {x[0] for x in found.select("model_version").distinct().collect()} <= {version, None}
    again = predict(model, found.withColumnRenamed("fraud_score", "stored"))
    assert again.where("stored IS NOT NULL AND round(fraud_score, 6) <> stored").count() == 0


def test_late_labels_count_from_their_arrival(spark):
    at = lambda day, month=1: dt.datetime(2026, month, day, 12)
    scored = spark.createDataFrame([("a", at(1), 0.9), ("b", at(2), 0.2), ("c", at(3), 0.6), ("d", at(4), 0.6), ("e", at(5, 2), 0.1), ("f", at(6), 0.95)],
                                   "transaction_id string, processed_at timestamp, fraud_score double")
    now = at(3, 2)
    labels = spark.createDataFrame([("a", 1, at(1)), ("b", 0, at(1)), ("c", 0, at(1)), ("c", 1, now), ("d", 0, now), ("e", 1, now + dt.timedelta(seconds=1)), ("f", 7, at(1)), ("x", 1, at(1))],
                                   "transaction_id string, is_fraud int, arrived_at timestamp")
    found = [tuple(x) for x in evaluation.live_report(scored, labels, F.lit(now)).collect()]
    assert found == [(dt.date(2026, 1, 1), 5, 4, 2, 1.0, 0.6667, 0.8, 0.875, 0.75), (dt.date(2026, 2, 1), 1, 0, 0, None, None, None, None, None)]


def test_metrics_by_group_equal_those_of_each_group(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("part"), (F.xxhash64("id") % 50 / 50.0 + 0.5).alias("fraud_score"),
                                    F.when(F.xxhash64("id") % 7 < 4, (F.xxhash64("id") % 5 == F.col("id") % 2).cast("int")).alias("is_fraud")).cache()
    found = {x.part: x for x in evaluation.evaluate_by(rows, "part").collect()}
    for part in range(3):
        expected = evaluation.evaluate(rows.where(F.col("part") == part)).first().asDict()
        assert {k: found[part][k] for k in expected} == pytest.approx(expected)


def test_top_risks(spark):
    rows = [(f"t{i}", dt.datetime(2026, 1, 1, i), "home", 10.005 * i, [0.5, 0.29999, 0.3, 0.5][i % 4], i % 2) for i in range(8)]
    table = spark.createDataFrame(rows, "transaction_id string, transaction_ts timestamp, category string, amount double, fraud_score double, is_fraud int")
    found = evaluation.top_risk(table, k=5).collect()
    assert [x.transaction_id for x in found] == ["t0", "t3", "t4", "t7", "t2"]
    assert [(x.decision, x.result) for x in found[:2]] == [("FRAUD", "ERRO"), ("FRAUD", "ok")] and found[0].shown_at == "01/01 00:00"
