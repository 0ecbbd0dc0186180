"""Records shaped like those of Spark's Kafka source, as deliveries of the bus. All records are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.sources.bus import deliveries_from_kafka
from cardwatch.streaming.dedup import dedup_key, dedup_redeliveries

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
          "headers array<struct<key: string, value: binary>>")
T = datetime(2026, 1, 2, 3, 4, 5)
RECORDS = [(b"t1", b"{}", "events", 0, 7, T, 0, [("transaction_id", b"t9"), ("origin", b"replay")]),
           (b"t1", b"{}", "events", 0, 8, T, 0, None),
           (None, None, "events", 1, 7, None, 0, []),
           (b"t1", b"{}", "events", 2, 9, T, 0, None)]


def test_records_become_deliveries(spark):
    found = deliveries_from_kafka(spark.createDataFrame(RECORDS, SCHEMA), F.lit(T))
    assert [(x.name, x.dataType) for x in found.schema] == [(x.name, x.dataType) for x in schemas.BUS_SCHEMA]
    keyed = {x.message_id: x for x in found.withColumn("dedup_key", dedup_key()).collect()}
    assert {k: x.dedup_key for k, x in keyed.items()} == {"events-0-7": "t9", "events-0-8": "t1", "events-1-7": "events-1-7", "events-2-9": "t1"}
    assert [tuple(x) for x in keyed["events-0-7"].attributes] == [("transaction_id", "t9"), ("origin", "replay"), ("transaction_id", "t1")]
    assert keyed["events-1-7"].attributes == [] and keyed["events-1-7"].payload is None and keyed["events-0-8"].publish_time == T
    kept = dedup_redeliveries(found, spark.createDataFrame([], "dedup_key string, delivered_at timestamp"))
    assert sorted(x.message_id for x in kept.collect()) == ["events-0-7", "events-0-8", "events-1-7"]


def test_records_without_headers(spark):
    found = deliveries_from_kafka(spark.createDataFrame(RECORDS, SCHEMA).drop("headers"))
    assert found.where("delivered_at IS NOT NULL").count() == 4
    assert found.where("size(attributes) = 1 AND attributes[0].value = 't1'").count() == 3
