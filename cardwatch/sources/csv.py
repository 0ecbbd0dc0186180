"""History CSV files, read by position into 23 text columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with the fixed 23-column text schema.

    Columns are taken by position (the header is skipped, never matched by
    name); doubled quotes escape a quote; quoted fields may hold commas and
    newlines when ``multiline`` is on, which makes each file a single task,
    so large loads should stage many files. An empty field reads as NULL.
    ``file_name`` is the name of the file each line came from.
    """
    df = (spark.read.schema(schemas.RAW_SCHEMA)
          .option("header", True)
          .option("enforceSchema", True)
          .option("multiLine", multiline)
          .option("quote", '"')
          .option("escape", '"')
          .option("mode", "PERMISSIVE")
          .csv(path))
    encoded = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select(*schemas.RAW_COLUMNS,
                     F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("file_name"))
