"""Whole batch jobs: load, silver, gold, and the refresh that chains them.

Each job writes its table with a full replace, so rerunning it with the
same input gives the same table, and returns what it wrote together with
its checks. Paths and the load time are arguments.
"""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import layers, quality, reports
from cardwatch.sources.csv import read_raw_csv
from cardwatch.sources.tables import write_layer


@dataclass
class JobResult:
    """What a job wrote and how its checks went."""
    table: DataFrame
    ok: bool
    rows: int = None
    checks: DataFrame = None
    notes: dict = field(default_factory=dict)


def _basename(c):
    return F.element_at(F.split(c, "/"), -1)


def load_bronze(spark: SparkSession, csv_path: str, manifest: DataFrame, now: datetime,
                bronze_path: str, multiline: bool = True) -> JobResult:
    """History CSV files -> bronze table, stamped with ``now`` and the
    manifest path of each file; then the per-file count check.

    The file-to-manifest lookup is a join on the file name; the manifest
    lists files, not rows, and adaptive execution broadcasts it when small.
    """
    raw = read_raw_csv(spark, csv_path, multiline=multiline)
    listed = manifest.select(_basename(F.col("source_file")).alias("file_name"),
                             F.col("source_file").alias("_listed"))
    named = raw.join(listed, "file_name", "left")
    bronze = layers.bronze_rows(named, ingestion_timestamp=now,
                                source_file=F.coalesce(F.col("_listed"), F.col("file_name")))
    bronze.write.mode("overwrite").parquet(bronze_path)
    written = spark.read.parquet(bronze_path)
    lineage = quality.lineage_summary(written, manifest.where(F.col("role") == "history"))
    failed = lineage.where(~F.col("matches")).count()
    return JobResult(written, ok=failed == 0, rows=written.count(), checks=lineage,
                     notes={"files_not_matching": failed})


def build_silver(spark: SparkSession, bronze: DataFrame, silver_path: str,
                 min_rows: int = 1, holdout_start=quality.DEFAULT_HOLDOUT_START) -> JobResult:
    """bronze -> silver, written partitioned by UTC day and sorted by
    category; the quality gate then runs on the written table. A failed
    rule fails the job but leaves the table written."""
    write_layer(layers.silver(bronze), silver_path)
    written = spark.read.parquet(silver_path).select(*schemas.SILVER_COLUMNS)
    gate = quality.quality_gate(written, min_rows, holdout_start).cache()
    failed = gate.where(~F.col("passed")).count()
    rows = written.count()
    return JobResult(written, ok=failed == 0, rows=rows, checks=gate,
                     notes={"dropped_rows": bronze.count() - rows, "failed_rules": failed})


def write_ml_input(spark: SparkSession, silver_df: DataFrame, path: str) -> DataFrame:
    """Model input written partitioned by UTC day, read back."""
    write_layer(layers.ml_input(silver_df), path, cluster_by="category")
    return spark.read.parquet(path).select(*schemas.ML_INPUT_COLUMNS)


def write_cube(spark: SparkSession, silver_df: DataFrame, path: str) -> DataFrame:
    """Fraud cube written as the gold table (a small aggregate: one file)."""
    reports.fraud_cube(silver_df).repartition(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def history_reports(spark: SparkSession, bronze: DataFrame, lake: str) -> DataFrame:
    """Store silver and the cube once, then write all fraud reports from the stored tables."""
    silver = build_silver(spark, bronze, f"{lake}/silver").table
    cube = write_cube(spark, silver, f"{lake}/fraud_cube")
    reports.all_reports(silver, cube).repartition(1).write.mode("overwrite").parquet(f"{lake}/reports")
    return spark.read.parquet(f"{lake}/reports")


def batch_refresh(spark: SparkSession, csv_path: str, manifest: DataFrame, now: datetime,
                  lake: str, multiline: bool = True) -> DataFrame:
    """Raw files -> bronze -> silver -> model input and cube.

    Bronze fails when a file count differs from the manifest, and later
    stages still run; silver fails when a gate rule fails, and the gold
    stages are then skipped, leaving earlier gold tables as they were.
    Returns one row per stage: rows written and status.
    """
    bronze = load_bronze(spark, csv_path, manifest, now, f"{lake}/bronze", multiline)
    silver = build_silver(spark, bronze.table, f"{lake}/silver")
    stages = [("bronze", bronze.rows, "ok" if bronze.ok else "failed"),
              ("silver", silver.rows, "ok" if silver.ok else "failed")]
    if silver.ok:
        ml = write_ml_input(spark, silver.table, f"{lake}/ml_input")
        cube = write_cube(spark, silver.table, f"{lake}/fraud_cube")
        stages += [("ml_input", ml.count(), "ok"), ("fraud_cube", cube.count(), "ok")]
    else:
        stages += [("ml_input", None, "skipped"), ("fraud_cube", None, "skipped")]
    return spark.createDataFrame(stages, "stage string, rows bigint, status string")
