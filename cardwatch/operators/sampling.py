"""Splits, windows and samples of the model input.

The exact time split needs each row's position in a global order. It is
computed without a single-partition window: rows are range-partitioned
on the order, each range is numbered by a window inside it, and range
offsets come from a table with one row per range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import shared_dir

SPLIT_TRAIN = "train"
SPLIT_EVAL = "eval"


def preceding_total(df: DataFrame, order: list, value: Column = None, out: str = "preceding") -> DataFrame:
    """Adds ``out`` = sum of ``value`` (default 1) over rows strictly before
    each row in the global ``order`` (ties broken arbitrarily).

    Range partitioning keeps each range's size near the average, the
    per-range totals are a table of at most ``spark.sql.shuffle.partitions``
    rows, and the ranged data is checkpointed to the shared folder so the
    range each row landed in is fixed for both passes.
    """
    spark = df.sparkSession
    shared_dir(spark)
    value = F.lit(1) if value is None else value
    ranged = (df.withColumn("_value", value.cast("decimal(38,0)"))
              .repartitionByRange(*order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_range").agg(F.sum("_value").alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_total").over(before),
                                                 F.lit(0).cast("decimal(38,0)")).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("_within", F.coalesce(F.sum("_value").over(inside),
                                                       F.lit(0).cast("decimal(38,0)")))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(out, (F.col("_offset") + F.col("_within")).cast("decimal(38,0)"))
            .drop("_range", "_value", "_offset", "_within"))


def sequential_split(ml: DataFrame, eval_fraction: float = 0.2) -> DataFrame:
    """Adds ``split``: the last floor(eval_fraction * rows) rows (at least
    one) by transaction_ts then transaction_id are 'eval', the rest 'train'.

    The two ordering columns are saved once. They are counted by day to find the
    day of the first held-out row, and only that day's are ranked. Every row is
    then split by comparing its (time, id) with that one row. NULLs come first in
    both columns; rows equal to the first held-out one in both are all held out.
    No rows give no rows.
    """
    shared_dir(ml.sparkSession)
    keys = ml.select("transaction_ts", "transaction_id").checkpoint()
    day = F.expr("unix_seconds(transaction_ts) div 86400")
    days = keys.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    running = days.select("day", F.sum("rows").over(Window.orderBy("day")).alias("upto"), "rows",
                          F.sum("rows").over(Window.partitionBy()).alias("total"))
    held = F.greatest(F.floor(F.col("total") * F.lit(str(eval_fraction)).cast("decimal(10,6)")), F.lit(1))
    found = (running.withColumn("skip", F.col("total") - held - F.col("upto") + F.col("rows"))
             .where((F.col("skip") >= 0) & (F.col("skip") < F.col("rows"))).first())
    if found is None:
        return ml.withColumn("split", F.lit(SPLIT_TRAIN))
    order = [F.col("transaction_ts").asc(), F.col("transaction_id").asc()]
    cut_ts, cut_id = (preceding_total(keys.where(day.eqNullSafe(F.lit(found["day"]))), order, out="_pos")
                      .where(F.col("_pos") == int(found["skip"])).select(F.unix_micros("transaction_ts"), "transaction_id").first())
    ts, ident = F.timestamp_micros(F.lit(cut_ts).cast("bigint")), F.lit(cut_id).cast("string")
    later = F.col("transaction_ts").isNotNull() if cut_ts is None else F.col("transaction_ts") > ts
    same = F.col("transaction_ts").eqNullSafe(ts) & (F.lit(cut_id is None) | (F.col("transaction_id") >= ident))
    return ml.withColumn("split", F.when(later | same, SPLIT_EVAL).otherwise(SPLIT_TRAIN))


def validation_window(ml: DataFrame, q: float = 0.8, accuracy: int = 10000) -> DataFrame:
    """Rows at or after an approximate q-quantile of event time, plus the cutoff.

    The cutoff is a scalar subquery: computed once, then a plain filter.
    """
    cut = ml.agg(F.percentile_approx("transaction_ts", q, accuracy)).scalar()
    return ml.where(F.col("transaction_ts") >= cut).withColumn("cutoff", cut)


def balanced_sample(df: DataFrame, n: int = 25, label: str = "is_fraud") -> DataFrame:
    """Per class, the ``n`` rows with the smallest md5 hex of the id.

    A ``row_number() <= n`` filter: Spark keeps at most ``n`` rows per class
    in each map task before the shuffle.
    """
    w = Window.partitionBy(label).orderBy(F.md5("transaction_id").asc_nulls_last(),
                                          F.col("transaction_id").asc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def select_by_ids(df: DataFrame, ids: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows whose id is in ``ids`` (exact text); a repeated id adds nothing.

    A left semi join: adaptive execution broadcasts the id list when it is
    small and shuffles both sides when it is not.
    """
    return df.join(ids.select(key).distinct(), key, "left_semi")


def attach_labels(scored: DataFrame, labels: DataFrame, key: str = "transaction_id",
                  label: str = "is_fraud") -> DataFrame:
    """Inner join of labels onto already scored rows."""
    return scored.join(labels.select(key, label), key, "inner")


def class_weights(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per class: rows and weight = train rows / (2 * class rows)."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return (per_class.select(label, "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight"))
            .orderBy(label))
