"""Parquet tables: one named table per folder entry, and layer writes."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.layers import event_date


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_layer(df: DataFrame, path: str, day_from: str = "transaction_ts",
                cluster_by: str = "category", partition_column: str = "event_date") -> None:
    """Replace the table at ``path``, partitioned by UTC day, sorted by
    ``cluster_by`` within a day.

    The rebalance hint lets adaptive execution split a very large day and
    merge small ones, so files come out near the advisory size whatever
    the skew between days; a static overwrite removes every partition of
    an earlier write.
    """
    out = df if partition_column in df.columns else df.withColumn(partition_column, event_date(day_from))
    sort_cols = [partition_column] + ([cluster_by] if cluster_by else [])
    (out.hint("rebalance", partition_column)
        .sortWithinPartitions(*sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_column)
        .parquet(path))


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned layer back, partition column included."""
    return spark.read.parquet(path)
