"""Fold newly loaded files into stored silver and cube, without rebuilding them from all raw lines.

Each run is a fold. It cleans the loads that no earlier fold has taken, keeps
transactions that silver does not hold yet, and adds them to the days that they
belong to; files of other days stay as they are. The cube is stored as sums for
each fold, so a fold adds its own. The list of folded loads is written last: what
a run left half-way is not read, and the next run replaces it.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import layers, reports
from cardwatch.plans.history import bronze_of
from cardwatch.session import run_dir

LOAD = ["ingestion_timestamp", "source_file"]
#: Runs that share a backlog of load times.
RUNS = 8
LOADS = "ingestion_timestamp timestamp, source_file string, lines bigint, valid_lines bigint, added bigint, fold bigint"


def read_loads(spark: SparkSession, lake: str) -> DataFrame:
    """The loads folded so far, with what each brought."""
    try:
        return spark.read.schema(LOADS).parquet(f"{lake}/loads")
    except AnalysisException:  # nothing folded yet
        return spark.createDataFrame([], LOADS)


def _folded(spark: SparkSession, lake: str, table: str, folds: int) -> DataFrame:
    """A table as whole folds left it."""
    return spark.read.parquet(f"{lake}/{table}").where(F.col("fold") < folds)


def _next_fold(loads: DataFrame) -> int:
    return loads.agg(F.coalesce(F.max("fold") + 1, F.lit(0))).first()[0]


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    """Stored silver with its partition column ``event_date``."""
    return _folded(spark, lake, "silver", _next_fold(read_loads(spark, lake))).select(*schemas.SILVER_COLUMNS, "event_date")


def read_cube(spark: SparkSession, lake: str) -> DataFrame:
    """The fraud cube of stored silver."""
    return reports.cube_from_sums(_folded(spark, lake, "cube_sums", _next_fold(read_loads(spark, lake))).drop("fold"))


def _unknown(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose transaction is not stored yet.

    Stored ids are first reduced to those that the new rows have, so that a
    small load is sent to the stored table, and not the table to the load.
    """
    new, old = rows.select("transaction_id").alias("new"), stored.select("transaction_id").alias("old")
    met = old.join(new, F.expr("old.transaction_id <=> new.transaction_id"), "left_semi").distinct().alias("met")
    return rows.alias("rows").join(met, F.expr("rows.transaction_id <=> met.transaction_id"), "left_anti")


def fold_loads(spark: SparkSession, bronze: DataFrame, lake: str) -> DataFrame:
    """Add the loads of ``bronze`` that ``lake`` does not have yet; returns all loads folded so far.

    A load is the rows with one ingestion_timestamp and source_file. Of the
    valid copies of a transaction in several new loads the first counts; stored
    rows are never replaced. All NULL ids together are one transaction.
    """
    done = read_loads(spark, lake)
    fold = _next_fold(done)
    names = done.select(*LOAD).alias("done")
    same = F.expr(" AND ".join(f"new.{c} <=> done.{c}" for c in LOAD))
    valid = layers.valid_history_row()
    typed = layers.canonicalize(bronze).alias("new").join(F.broadcast(names), same, "left_anti").withColumn("valid", valid).persist()
    pending = typed.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_lines"))
    try:
        if pending.isEmpty():
            return done
        rows = layers.dedup_first_ingested(typed.where("valid").drop("valid"))
        if fold:
            rows = _unknown(rows, _folded(spark, lake, "silver", fold))
        (rows.select(*schemas.SILVER_COLUMNS, layers.event_date().alias("event_date"), F.lit(fold).cast("bigint").alias("fold"))
             .hint("rebalance", "event_date").sortWithinPartitions("event_date", "category")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "fold").parquet(f"{lake}/silver"))
        added = spark.read.parquet(f"{lake}/silver").where(F.col("fold") == fold)
        (reports.cube_sums(added).withColumn("fold", F.lit(fold).cast("bigint")).coalesce(1)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fold").parquet(f"{lake}/cube_sums"))
        counts = added.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("added")).alias("done")
        (pending.alias("new").join(counts, same, "left")
                .select(*[f"new.{c}" for c in LOAD], "lines", "valid_lines", F.coalesce("added", F.lit(0)).cast("bigint").alias("added"), F.lit(fold).cast("bigint").alias("fold"))
                .coalesce(1).write.mode("append").parquet(f"{lake}/loads"))
    finally:
        typed.unpersist()
    return read_loads(spark, lake)


def shared_out(times: list, runs: int = RUNS) -> list:
    """Ascending load times as (first, last) of each run: one time a run while they are few, else about equally many."""
    runs = min(runs, len(times))
    cuts = [len(times) * i // runs for i in range(runs + 1)] if runs else [0]
    return [(times[a], times[b - 1]) for a, b in zip(cuts, cuts[1:])]


def fold_history(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """Fold the history into ``lake`` in the order in which it was loaded.

    Each run writes to nearly every event day, whatever it brings, so a backlog
    of many load times is shared out over a few runs. Every load still gets its
    own line, with the same counts.
    """
    bronze = bronze_of(spark, folder)
    times = [x[0] for x in bronze.select("ingestion_timestamp").distinct().orderBy("ingestion_timestamp").collect()]
    loads = read_loads(spark, lake)
    for first, last in shared_out(times):
        loads = fold_loads(spark, bronze.where(F.col("ingestion_timestamp").between(F.lit(first), F.lit(last))), lake)
    return loads


def loads_folded(spark, folder):
    """What each load of the history added to silver, folded in one after another."""
    return fold_history(spark, folder, run_dir(spark, "increments")).select(
        F.col("ingestion_timestamp").alias("ingested_at"), "source_file", "lines", "valid_lines", "added")
