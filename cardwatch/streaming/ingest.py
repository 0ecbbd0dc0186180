"""The streaming ingest job: bus deliveries to the stream and dead-letter tables.

read_messages -> foreachBatch: drop redeliveries, classify once, route valid
rows and refusals, check the sink's NOT NULL rules, write both tables, the
running counters and what the next batches must know of kept deliveries.

Each micro-batch writes into partitions tagged with its batch id and
replaces exactly those partitions (dynamic overwrite), so a retried batch
rewrites its own files instead of adding rows twice. Progress lives in the
checkpoint, so a restart resumes where it stopped and ``availableNow`` drains
what is there and ends.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.operators import events
from cardwatch.session import configure
from cardwatch.sources.bus import read_messages
from cardwatch.streaming.dedup import DEFAULT_HORIZON, create_kept_table, new_deliveries, store_kept
from cardwatch.streaming.stored import COUNTER_STORED, COUNTER_TABLE, STREAM_STORED, STREAM_TABLE, read_batches, read_stream_table

__all__ = ["create_tables", "expire_dead_letters", "read_counters", "read_dead_letters", "read_stream_table", "run_ingest", "start_ingest"]

DEAD_LETTER_TABLE = "dead_letters"
KEPT_TABLE = "kept_deliveries"


def table_paths(lake: str) -> dict:
    return {name: os.path.join(lake, name) for name in (STREAM_TABLE, DEAD_LETTER_TABLE, COUNTER_TABLE, KEPT_TABLE)}


DEAD_LETTER_STORED = T.StructType(schemas.DEAD_LETTER_SCHEMA.fields + [
    T.StructField("processed_date", T.DateType()), T.StructField("batch_id", T.LongType())])


def _replace_batch(df: DataFrame, path: str, day: str = None, sort_by: str = None) -> None:
    """Write the partitions of a micro-batch in place of what a failed attempt left; a day's rows go to one file, or to more if it is large."""
    laid_out = df.hint("rebalance", day).sortWithinPartitions(day, sort_by) if day else df
    (laid_out.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*([day] if day else []), "batch_id")
       .parquet(path))


def batch_writer(lake: str, horizon=DEFAULT_HORIZON, enrich=None, file_order: str = None):
    """The foreachBatch function that dedups and writes one micro-batch of deliveries.

    ``enrich`` may add columns to the valid rows before they are stored. The
    counts follow the rows: a batch that has them has all its rows.
    """
    paths = table_paths(lake)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = events.classify(new_deliveries(batch, batch_id, paths[KEPT_TABLE], horizon, file_order)).persist()
        try:
            tag = F.lit(batch_id).cast("bigint")
            valid = events.accepted_rows(classified)
            valid = (enrich(valid) if enrich else valid).withColumn("event_date", F.to_date("transaction_ts")).withColumn("batch_id", tag)
            errors = (events.merge_errors(events.dead_letters(classified), events.sink_rejects(classified))
                      .withColumn("processed_date", F.to_date("processed_at")).withColumn("batch_id", tag))
            good = F.col("reason").isNull()
            arrival = F.when(good & events.sink_refusal().isNull(), F.col("processed_at"))
            counts = classified.agg(F.count_if(good).alias("valid"), F.count_if(~good).alias("invalid"),
                                    F.min(arrival).alias("first_arrival"), F.max(arrival).alias("last_arrival")).withColumn("batch_id", tag)
            _replace_batch(valid, paths[STREAM_TABLE], "event_date", "category")
            _replace_batch(errors, paths[DEAD_LETTER_TABLE], "processed_date", "error_reason")
            _replace_batch(counts, paths[COUNTER_TABLE])
            # Last of all: Spark drops what it persisted once a table changes that it was read from.
            store_kept(classified.select("dedup_key", "delivered_at"), batch_id, paths[KEPT_TABLE])
        finally:
            classified.unpersist()

    return write


def start_ingest(spark: SparkSession, source: str, lake: str, checkpoint: str,
                 horizon=DEFAULT_HORIZON, max_files_per_trigger: int = None,
                 available_now: bool = True, processing_time: str = None, enrich=None, file_order: str = None):
    """Start the ingest query; returns the running StreamingQuery.

    ``enrich`` (DataFrame -> DataFrame) may add the score columns to valid rows before they are stored.
    ``file_order`` names a column that numbers the files of the source in the order in which they were
    closed: a micro-batch of many files then keeps the deliveries that one batch per file would keep.
    """
    configure(spark)
    create_kept_table(spark, table_paths(lake)[KEPT_TABLE])
    deliveries = read_messages(spark, source, max_files_per_trigger, file_order)
    writer = deliveries.writeStream.foreachBatch(batch_writer(lake, horizon, enrich, file_order)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(spark: SparkSession, source: str, lake: str, checkpoint: str, **options) -> None:
    """Drain everything available from ``source`` into the lake and stop."""
    query = start_ingest(spark, source, lake, checkpoint, available_now=True, **options)
    query.awaitTermination()


def read_dead_letters(spark: SparkSession, lake: str, since=None) -> DataFrame:
    """The dead-letter table; with ``since`` (a value or Column), only partitions of that UTC processing date and later."""
    rows = spark.read.schema(DEAD_LETTER_STORED).parquet(table_paths(lake)[DEAD_LETTER_TABLE])
    if since is not None:
        rows = rows.where(F.col("processed_date") >= (since if isinstance(since, F.Column) else F.lit(since).cast("date")))
    return rows.select(*schemas.DEAD_LETTER_COLUMNS)


def read_counters(spark: SparkSession, lake: str) -> DataFrame:
    """Running totals of valid and invalid deliveries over all batches."""
    return read_batches(spark, lake).agg(F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("valid"),
                         F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("invalid"))


def create_tables(spark: SparkSession, lake: str) -> None:
    """Create the tables empty, with their fixed schemas, if absent."""
    paths = table_paths(lake)
    for name, schema, parts in [
        (STREAM_TABLE, STREAM_STORED, ["event_date", "batch_id"]),
        (DEAD_LETTER_TABLE, DEAD_LETTER_STORED, ["processed_date", "batch_id"]),
        (COUNTER_TABLE, COUNTER_STORED, ["batch_id"]),
    ]:
        empty = spark.createDataFrame([], schema)
        empty.write.mode("append").partitionBy(*parts).parquet(paths[name])
    create_kept_table(spark, paths[KEPT_TABLE])


def expire_dead_letters(spark: SparkSession, lake: str, now, days: int = 30) -> DataFrame:
    """Keep dead letters whose UTC processing date is on or after
    date(now) - days; older partitions are removed from storage.

    The retained partitions are read (older ones pruned), checkpointed to
    the shared folder, and written back with a static overwrite, which
    removes every expired partition. Run it between ingest triggers.
    """
    path = table_paths(lake)[DEAD_LETTER_TABLE]
    cutoff = F.date_sub(F.to_date(now if isinstance(now, F.Column) else F.lit(now)), days)
    stored = spark.read.schema(DEAD_LETTER_STORED).parquet(path)
    retained = stored.where(F.col("processed_date") >= cutoff).checkpoint(eager=True)
    (retained.write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("processed_date", "batch_id").parquet(path))
    return read_dead_letters(spark, lake)
