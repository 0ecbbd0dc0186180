"""The bus capture: one row per delivery of a message to the consumer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas


def read_messages(spark: SparkSession, path: str, max_files_per_trigger: int = None, file_order: str = None) -> DataFrame:
    """Unbounded read of deliveries (payload, attributes, message id, clocks).

    ``path`` is a folder (or glob) of Parquet files that the capture keeps
    appending to; each new file is picked up once. The schema is fixed.
    ``file_order`` names one more column, such as a partition of the folder,
    whose numbers tell in which order the files were closed.
    """
    numbered = [T.StructField(file_order, T.LongType())] if file_order else []
    reader = spark.readStream.schema(T.StructType(schemas.BUS_SCHEMA.fields + numbered))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """The same deliveries as a batch DataFrame."""
    return spark.read.schema(schemas.BUS_SCHEMA).parquet(path)


def deliveries_from_kafka(records: DataFrame, delivered_at: Column = None) -> DataFrame:
    """Deliveries from records as Spark's Kafka source returns them, batch or streaming.

    Topic, partition and offset make the message id, headers (with
    ``includeHeaders``) the attributes, and the record's timestamp the publish
    time. A key that is not NULL is the transaction id unless a header names one.
    ``delivered_at`` is the time of the batch unless given; a retried micro-batch
    keeps it, so it is deduplicated as before.
    """
    headers = (F.transform("headers", lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")))
               if "headers" in records.columns else F.lit(None))
    none = F.array().cast(schemas.BUS_SCHEMA["attributes"].dataType)
    key = F.when(F.col("key").isNotNull(), F.array(F.struct(F.lit("transaction_id").alias("key"), F.col("key").cast("string").alias("value"))))
    columns = {
        "message_id": F.concat_ws("-", "topic", "partition", "offset"),
        "publish_time": F.col("timestamp"),
        "delivered_at": F.current_timestamp() if delivered_at is None else delivered_at,
        "attributes": F.concat(F.coalesce(headers, none), F.coalesce(key, none)),
        "payload": F.col("value"),
    }
    return records.select(*[columns[x.name].cast(x.dataType).alias(x.name) for x in schemas.BUS_SCHEMA])
