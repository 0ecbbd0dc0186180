"""Named queries over the bus capture: cleaning, ingest and monitoring.

The capture table ``bus_messages`` is read as a stream; the ingest job
writes the stream and dead-letter tables into a fresh folder under the
session's shared folder, and the monitoring queries read them back with
``now`` = the latest delivery in the capture.
"""

import os
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import events, monitoring
from cardwatch.plans.history import silver_of
from cardwatch.session import configure, run_dir
from cardwatch.sources.bus import read_capture, read_messages
from cardwatch.sources.tables import read_table
from cardwatch.streaming import ingest
from cardwatch.streaming.dedup import read_kept, start_dedup
from cardwatch.streaming.stored import last_arrival

SEAM_START = datetime(2025, 3, 31, 23, 0, 0, tzinfo=timezone.utc)
SEAM_END = datetime(2025, 4, 1, 1, 0, 0, tzinfo=timezone.utc)


def capture_path(folder: str, name: str = "bus_messages") -> str:
    """Stream source path of a capture stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def latest_delivery(spark: SparkSession, folder: str):
    """``now`` for look-back reports: the latest delivery time, as a scalar subquery."""
    return read_capture(spark, capture_path(folder)).agg(F.max("delivered_at")).scalar()


def kept_deliveries(spark: SparkSession, folder: str, capture: str = "bus_messages") -> DataFrame:
    """Run the dedup as a stream over a capture; returns the kept deliveries with their dedup_key."""
    configure(spark)
    out = run_dir(spark, "kept_deliveries")
    data = os.path.join(out, "data")
    start_dedup(read_messages(spark, capture_path(folder, capture)), data, os.path.join(out, "_checkpoint")).awaitTermination()
    return read_kept(spark, data)


def ingested_lake(spark: SparkSession, folder: str) -> str:
    """Run the ingest job over the whole capture into a new lake folder."""
    configure(spark)
    lake = run_dir(spark, "ingest")
    ingest.create_tables(spark, lake)
    ingest.run_ingest(spark, capture_path(folder), lake, os.path.join(lake, "_checkpoint"))
    return lake


def messages(spark, folder):
    """Deliveries read as a stream, drained into a table and read back."""
    configure(spark)
    out = run_dir(spark, "messages")
    stream = events.read_envelope(read_messages(spark, capture_path(folder)))
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(out, "_checkpoint"))
             .trigger(availableNow=True).start(os.path.join(out, "data")))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "data")).select(
        "message_id", "publish_time", "delivered_at", "payload", "attr_transaction_id", "attr_source")


def holdout_as_messages(spark, folder):
    configure(spark)
    return events.encode_events(read_table(spark, folder, "holdout_raw"))


def kept(spark, folder):
    return kept_deliveries(spark, folder).select(*schemas.BUS_SCHEMA.fieldNames())


def kept_of_retries(spark, folder):
    """Keys and times of the deliveries kept from a capture of heavy redelivery."""
    return kept_deliveries(spark, folder, "bus_retries").select("dedup_key", "delivered_at")


def parsed(spark, folder):
    return events.parse_events(kept_deliveries(spark, folder))


def reasons(spark, folder):
    return events.classify_events(kept_deliveries(spark, folder))


def refused(spark, folder):
    return events.dead_letters(events.classify(kept_deliveries(spark, folder)))


def routed(spark, folder):
    return events.route_events(events.classify(kept_deliveries(spark, folder)))


def refused_by_sink(spark, folder):
    return events.sink_rejects(events.classify(kept_deliveries(spark, folder)))


def all_errors(spark, folder):
    classified = events.classify(kept_deliveries(spark, folder))
    return events.merge_errors(events.dead_letters(classified), events.sink_rejects(classified))


def counters(spark, folder):
    return ingest.read_counters(spark, ingested_lake(spark, folder))


def stream_table(spark, folder):
    return ingest.read_stream_table(spark, ingested_lake(spark, folder))


def dead_letter_table(spark, folder):
    return ingest.read_dead_letters(spark, ingested_lake(spark, folder))


def expired(spark, folder):
    lake = ingested_lake(spark, folder)
    return ingest.expire_dead_letters(spark, lake, latest_delivery(spark, folder), 30)


def first_arrivals(spark, folder):
    return monitoring.dedup_first_arrival(stream_table(spark, folder))


def _view(spark, folder, lake=None):
    lake = lake or ingested_lake(spark, folder)
    stream = ingest.read_stream_table(spark, lake)
    return monitoring.unified_view(silver_of(spark, folder), monitoring.dedup_first_arrival(stream)), stream


def view(spark, folder):
    return _view(spark, folder)[0]


def seam(spark, folder):
    return monitoring.time_slice(view(spark, folder), SEAM_START, SEAM_END)


def origins(spark, folder):
    return monitoring.origin_summary(view(spark, folder))


def duplicates(spark, folder):
    v, stream = _view(spark, folder)
    return monitoring.duplicate_audit(stream, v)


def _back(spark, folder, minutes: int):
    """(now, the time ``minutes`` before it) for look-back reports."""
    now = latest_delivery(spark, folder)
    return now, now - F.make_dt_interval(mins=F.lit(minutes))


def latency(spark, folder):
    now, since = _back(spark, folder, 10)
    return monitoring.ingest_latency(ingest.read_stream_table(spark, ingested_lake(spark, folder), since), now, 10)


def reasons_since_yesterday(spark, folder):
    now = latest_delivery(spark, folder)
    errors = ingest.read_dead_letters(spark, ingested_lake(spark, folder), F.date_sub(F.to_date(now), 1))
    return monitoring.errors_by_reason(errors, now, 1)


def per_minute(spark, folder):
    now, since = _back(spark, folder, 30)
    return monitoring.throughput_per_minute(ingest.read_stream_table(spark, ingested_lake(spark, folder), since), now, 30)


def health(spark, folder):
    """Reads the newest batches only: those of the last minutes and the one with the last arrival."""
    lake = ingested_lake(spark, folder)
    now, since = _back(spark, folder, 5)
    stream = ingest.read_stream_table(spark, lake, F.least(since, last_arrival(spark, lake)))
    return monitoring.stream_health(stream, ingest.read_dead_letters(spark, lake, F.to_date(since)), now, 5)


def newest(spark, folder):
    now, since = _back(spark, folder, 5)
    return monitoring.latest_arrivals(ingest.read_stream_table(spark, ingested_lake(spark, folder), since), now)


def reconciled(spark, folder):
    """Each line of the replayed file with what became of it in the ingest."""
    lake = ingested_lake(spark, folder)
    return monitoring.replay_reconciliation(read_table(spark, folder, "holdout_raw"), ingest.read_stream_table(spark, lake),
                                            ingest.read_dead_letters(spark, lake))


def speed(spark, folder):
    """Events per second of one ingest of the whole capture into empty tables."""
    begin = time.monotonic()
    lake = ingested_lake(spark, folder)
    seconds = time.monotonic() - begin
    rows = F.count(F.lit(1))
    events_read = read_capture(spark, capture_path(folder)).agg(rows).scalar()
    stored, refusals = (x.agg(rows).scalar() for x in (ingest.read_stream_table(spark, lake), ingest.read_dead_letters(spark, lake)))
    return (spark.range(1).select(events_read.alias("events"), stored.alias("stored"), refusals.alias("dead_letters"))
            .select("*", (F.col("events") - F.col("stored") - F.col("dead_letters")).alias("dropped"),
                    F.lit(seconds).alias("seconds"), (F.col("events") / F.lit(seconds)).alias("events_per_second")))
