"""Data-quality checks and lineage: what each load and layer kept or lost."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import age_years, parse_event_time, parse_integer, round_half_up
from cardwatch.operators.reports import rate_pct
from cardwatch.session import shared_dir

# History ends where the holdout begins; a silver row at or after it is a leak.
DEFAULT_HOLDOUT_START = datetime(2025, 4, 1, tzinfo=timezone.utc)


def lineage_summary(bronze: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows and first load time per source file against the manifest.

    One row per file found in either side; ``matches`` is false for a
    truncated file, a file never loaded, or a file the manifest lacks.
    """
    loaded = (bronze.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("loaded_rows"),
                   F.min("ingestion_timestamp").alias("first_loaded_at")))
    listed = manifest.select("source_file", "role", "expected_rows")
    joined = listed.join(loaded, "source_file", "full_outer")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_file", "role", F.col("expected_rows").cast("bigint").alias("expected_rows"),
        loaded_rows.alias("loaded_rows"), "first_loaded_at",
        F.coalesce(loaded_rows == F.col("expected_rows"), F.lit(False)).alias("matches"))


def clock_skew(bronze: DataFrame) -> DataFrame:
    """Gap in days between the event time and the stale epoch column.

    Lines whose event time or epoch text does not parse are ignored.
    """
    ts = parse_event_time(F.col("trans_date_trans_time"))
    epoch = parse_integer(F.col("unix_time"))
    gap = ((F.unix_micros(ts) / F.lit(1e6) - epoch.cast("double")) / F.lit(86_400.0)).alias("gap_days")
    gaps = bronze.select(gap).where(F.col("gap_days").isNotNull())
    return gaps.agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_up(F.min("gap_days"), 6).alias("min_gap_days"),
        round_half_up(F.max("gap_days"), 6).alias("max_gap_days"),
        F.count_distinct(round_half_up(F.col("gap_days"), 6)).alias("distinct_gaps"),
        round_half_up(F.avg("gap_days") / F.lit(365.25), 6).alias("mean_gap_years"))


def silver_profile(silver_df: DataFrame) -> DataFrame:
    """Rows, frauds, fraud share, duplicate ids, leftover prefixes, time range."""
    rows = F.count(F.lit(1))
    frauds = F.count_if(F.col("is_fraud") == 1)
    return silver_df.agg(
        rows.alias("rows"), frauds.alias("frauds"),
        rate_pct(frauds, rows, 3).alias("fraud_pct"),
        (rows - F.count_distinct("transaction_id")).alias("duplicate_ids"),
        F.count_if(F.startswith(F.col("merchant_name"), F.lit("fraud_"))).alias("leftover_prefixes"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"))


def quality_gate(layer: DataFrame, min_rows: int = 1,
                 holdout_start: datetime = DEFAULT_HOLDOUT_START) -> DataFrame:
    """Pass or fail per rule: one aggregate over the layer, then unpivot.

    Column rules come from the schema, so they cost no scan.
    """
    cols = set(layer.columns)
    missing = sum(1 for c in schemas.CONTRACT_COLUMNS if c not in cols)
    unix = sum(1 for c in layer.columns if "unix" in c.lower())
    rows = F.count(F.lit(1))
    null_long = F.lit(None).cast("bigint")
    measured = layer.agg(
        rows.alias("enough_rows"),
        ((rows - F.count_distinct("transaction_id")) if "transaction_id" in cols else null_long).alias("unique_ids"),
        (F.count_if(F.startswith(F.col("merchant_name"), F.lit("fraud_")))
         if "merchant_name" in cols else null_long).alias("no_prefix"),
        (F.count_if(F.col("transaction_ts") >= F.lit(holdout_start).cast("timestamp"))
         if "transaction_ts" in cols else null_long).alias("no_holdout_leak"),
        F.lit(missing).cast("bigint").alias("contract_columns"),
        F.lit(unix).cast("bigint").alias("no_unix_columns"))
    order = ["enough_rows", "unique_ids", "no_prefix", "no_holdout_leak", "contract_columns", "no_unix_columns"]
    long = measured.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("measured"), F.lit(i).alias("_pos"))
        for i, r in enumerate(order)])))
    passed = F.when(F.col("rule") == "enough_rows", F.col("measured") >= min_rows).otherwise(F.col("measured") == 0)
    return long.select("rule", "measured", F.coalesce(passed, F.lit(False)).alias("passed"), "_pos") \
        .orderBy("_pos").drop("_pos")


def ml_input_profile(ml: DataFrame) -> DataFrame:
    """Rows, frauds, fraud share, time range, non-positive amounts."""
    rows = F.count(F.lit(1))
    frauds = F.count_if(F.col("is_fraud") == 1)
    return ml.agg(rows.alias("rows"), frauds.alias("frauds"),
                  rate_pct(frauds, rows, 3).alias("fraud_pct"),
                  F.min("transaction_ts").alias("first_ts"),
                  F.max("transaction_ts").alias("last_ts"),
                  F.count_if(F.col("amount") <= 0).alias("non_positive_amounts"))


def expression_diff(df: DataFrame, a, b) -> DataFrame:
    """Rows, and rows on which two formulas differ (NULL-safe: NULL on one
    side only differs, NULL on both agrees)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(~a.eqNullSafe(b)).alias("differing"))


def age_from_text(ts="transaction_ts", dob="customer_dob"):
    """Age from the yyyy-MM-dd texts of both dates: the rewrite under test."""
    t = F.date_format(F.col(ts), "yyyy-MM-dd")
    d = F.date_format(F.col(dob), "yyyy-MM-dd")

    def part(s, start, length):
        return F.substring(s, start, length).cast("int")
    before = (part(t, 6, 2) * 100 + part(t, 9, 2)) < (part(d, 6, 2) * 100 + part(d, 9, 2))
    return (part(t, 1, 4) - part(d, 1, 4) - F.when(before, 1).otherwise(0)).cast("bigint")


def age_formula_check(silver_df: DataFrame) -> DataFrame:
    """Prove the text-based age equal to the date-based one on every row."""
    return expression_diff(silver_df, age_years("transaction_ts", "customer_dob"), age_from_text())


def order_audit(raw: DataFrame) -> DataFrame:
    """Lines whose time text sorts before the previous line's, by numeric row id.

    The previous line is found without a global window: lines are cut into
    ranges of about equal row counts, whatever gaps the ids have; a window
    inside each range finds in-range predecessors, and a small window over
    per-range last lines links each range to the one before. The ranged lines
    are checkpointed, so that a lost task cannot cut the ranges anew.
    """
    shared_dir(raw.sparkSession)
    lines = (raw.select(F.col("row_id").try_cast("decimal(38,0)").alias("rid"), F.col("trans_date_trans_time").alias("t"))
             .repartitionByRange("rid").withColumn("range", F.spark_partition_id()).checkpoint(eager=True))
    in_range = Window.partitionBy("range").orderBy("rid")
    with_prev = lines.withColumn("prev_t", F.lag("t").over(in_range)) \
                     .withColumn("is_first", F.row_number().over(in_range) == 1)
    carried = (lines.groupBy("range").agg(F.max_by("t", "rid").alias("last_t"))
               .select("range", F.lag("last_t").over(Window.orderBy("range")).alias("carry_t")))
    linked = with_prev.join(carried, "range", "left") \
        .withColumn("prev_t", F.when(F.col("is_first"), F.col("carry_t")).otherwise(F.col("prev_t")))
    return linked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("t") < F.col("prev_t")).alias("out_of_order"),
        F.min_by("t", "rid").alias("first_time"),
        F.max_by("t", "rid").alias("last_time"))


def layer_counts(layers: dict) -> DataFrame:
    """One labelled row count per layer, in the order given."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows", F.lit(i).alias("_pos"))
             for i, (name, df) in enumerate(layers.items())]
    return reduce(DataFrame.unionByName, parts).orderBy("_pos").drop("_pos")
