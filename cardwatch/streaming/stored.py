"""The stream table as stored: small files from the ingest, few sorted ones after compaction.

The ingest writes each micro-batch into folders of its own. Compaction writes
all rows of an event day again, into a new folder, and then adds a line to the
table of versions: from then on readers take that day from the new folder and
skip all batches up to that version. They see either the old files or the new
ones, wherever a run stops, and the ingest never waits. Files that nobody reads
any more stay where they are; a retention rule of the storage can clear them.
"""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas

STREAM_TABLE = "stream_transactions"
COMPACTED_TABLE = "stream_compacted"
VERSION_TABLE = "stream_versions"
COUNTER_TABLE = "event_counters"
TARGET_BYTES = 128 << 20

#: Filled by an ingest that scores events, else NULL.
SCORE_FIELDS = [T.StructField("fraud_score", T.DoubleType()), T.StructField("model_version", T.StringType())]
STORED_COLUMNS = [*schemas.STREAM_COLUMNS, *(x.name for x in SCORE_FIELDS)]
STREAM_STORED = T.StructType(schemas.STREAM_SCHEMA.fields + SCORE_FIELDS + [
    T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())])
#: Per micro-batch: events by outcome, and when the rows of the stream table arrived.
COUNTER_STORED = "valid bigint, invalid bigint, first_arrival timestamp, last_arrival timestamp, batch_id bigint"


def read_batches(spark: SparkSession, lake: str) -> DataFrame:
    """One row per micro-batch that was written whole."""
    return spark.read.schema(COUNTER_STORED).parquet(os.path.join(lake, COUNTER_TABLE))


def last_arrival(spark: SparkSession, lake: str) -> Column:
    """When the newest row of the stream table arrived, as a scalar subquery over the batches."""
    return read_batches(spark, lake).agg(F.max("last_arrival")).scalar()


def _versions(spark: SparkSession, lake: str) -> dict:
    """The current version of each compacted event day: a line per day, however many rows there are."""
    try:
        lines = spark.read.schema("event_date date, version bigint").parquet(os.path.join(lake, VERSION_TABLE))
    except AnalysisException:  # never compacted
        return {}
    return {x.event_date: x.version for x in lines.groupBy("event_date").agg(F.max("version").alias("version")).collect()}


def _parts(spark: SparkSession, lake: str, versions: dict, *columns) -> list:
    """(rows, partition column that tells the last batch in them) of the compacted days and of the batches since."""
    merged = max(versions.values(), default=-1)
    live = spark.read.schema(STREAM_STORED).parquet(os.path.join(lake, STREAM_TABLE))
    parts = [live.where(F.col("batch_id") > merged) if versions else live]
    if versions:
        current = F.concat_ws(" ", "event_date", "batch_id").isin([f"{day} {version}" for day, version in versions.items()])
        parts.append(spark.read.schema(STREAM_STORED).parquet(os.path.join(lake, COMPACTED_TABLE)).where(current))
    return [x.select(*STORED_COLUMNS, "event_date", "batch_id", *columns) for x in parts]


def _union(parts: list) -> DataFrame:
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def read_stream_table(spark: SparkSession, lake: str, arrived_since: Column = None, first_day=None, last_day=None, scores: bool = False) -> DataFrame:
    """The stream table: one row per kept valid delivery, 16 fixed columns, and with ``scores`` also fraud_score and model_version.

    ``arrived_since`` leaves out files in which every row arrived earlier, and
    ``first_day`` and ``last_day`` all event days outside; only the latter also hold for
    each row. They may be values or Columns such as scalar subqueries.
    """
    rows = _union(_parts(spark, lake, _versions(spark, lake)))
    if arrived_since is not None:
        recent = read_batches(spark, lake).where(F.col("last_arrival") >= arrived_since).agg(F.min("batch_id")).scalar()
        rows = rows.where(F.col("batch_id") >= recent)
    for day, kept in ((first_day, F.col("event_date").__ge__), (last_day, F.col("event_date").__le__)):
        if day is not None:
            rows = rows.where(kept(day if isinstance(day, Column) else F.lit(day).cast("date")))
    return rows.select(*(STORED_COLUMNS if scores else schemas.STREAM_COLUMNS))


def _files(spark: SparkSession, lake: str, versions: dict) -> dict:
    """Per event day: rows, files and bytes as stored, and the newest batch or version."""
    rows = _union(_parts(spark, lake, versions, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")))
    per_file = rows.groupBy("event_date", "file", "bytes").agg(F.count("*").alias("rows"), F.max("batch_id").alias("batch_id"))
    return {x.event_date: x for x in per_file.groupBy("event_date").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.max("batch_id").alias("batch_id")).collect()}


def write_compacted(spark: SparkSession, lake: str, days: dict, versions: dict, version: int, target_bytes: int = TARGET_BYTES) -> None:
    """Write all rows of ``days`` (a number of bytes each) up to batch ``version`` as sorted files of about ``target_bytes``.

    Readers don't see them before ``publish``.
    """
    pieces = F.broadcast(spark.createDataFrame([(day, -(-size // target_bytes)) for day, size in days.items()], "event_date date, pieces bigint"))
    rows = _union(_parts(spark, lake, versions)).where(F.col("event_date").isin(list(days)) & (F.col("batch_id") <= version))
    (rows.join(pieces, "event_date").withColumn("piece", F.pmod(F.xxhash64("category", "transaction_id"), "pieces"))
         .repartition("event_date", "piece").sortWithinPartitions("event_date", "piece", "category")
         .select(*STORED_COLUMNS, "event_date", F.lit(version).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id")
         .parquet(os.path.join(lake, COMPACTED_TABLE)))


def publish(spark: SparkSession, lake: str, days: list, version: int) -> None:
    """Make ``version`` the current one of ``days``: one small file, so all days change at once."""
    lines = spark.createDataFrame([(day, version) for day in days], "event_date date, version bigint")
    lines.coalesce(1).write.mode("append").parquet(os.path.join(lake, VERSION_TABLE))


def compact_stream(spark: SparkSession, lake: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the event days that got new batches, each as one file or as files of about ``target_bytes``, sorted by category.

    Returns one row per event day: event_date, rows, and files_before and
    files_after, the files that readers open. No row changes. Days without new
    batches keep their files. It may run beside the ingest: only batches that
    are complete are taken.
    """
    versions = _versions(spark, lake)
    complete = read_batches(spark, lake).agg(F.max("batch_id")).first()[0]
    before = _files(spark, lake, versions)
    merged = max(versions.values(), default=-1)
    stale = {day: x.bytes for day, x in before.items() if complete is not None and x.batch_id > merged}
    after = before
    if stale and complete > merged:
        write_compacted(spark, lake, stale, versions, complete, target_bytes)
        publish(spark, lake, list(stale), complete)
        after = _files(spark, lake, _versions(spark, lake))
    return spark.createDataFrame([(day, x.rows, x.files, after[day].files) for day, x in sorted(before.items())],
                                 "event_date date, rows bigint, files_before bigint, files_after bigint")
