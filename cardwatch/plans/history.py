"""Named queries over the batch history: layers, reports and quality.

All of them start from the ``txn_raw`` table (the history lines as
loaded, with their load time and file) and derive bronze and silver with
the same operators the load jobs use.
"""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions import age_years, day_of_week, haversine_km, hour_of, is_night
from cardwatch.operators import layers, quality, reports
from cardwatch.plans import jobs
from cardwatch.session import configure, run_dir
from cardwatch.sources.tables import read_table


def bronze_of(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the loaded history."""
    configure(spark)
    return layers.bronze_rows(read_table(spark, folder, "txn_raw"))


def silver_of(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver(bronze_of(spark, folder))


def ml_input_of(spark: SparkSession, folder: str) -> DataFrame:
    return layers.ml_input(silver_of(spark, folder))


def bronze_table(spark, folder):
    """The bronze shape of every loaded line."""
    return bronze_of(spark, folder)


def canonical_rows(spark, folder):
    """Typed canonical rows, one per bronze line."""
    return layers.canonicalize(bronze_of(spark, folder))


def valid_rows(spark, folder):
    """Typed rows passing silver's validity rule."""
    return layers.filter_valid(layers.canonicalize(bronze_of(spark, folder)))


def first_ingested(spark, folder):
    """Valid rows deduplicated to the first loaded copy per id."""
    return silver_of(spark, folder)


def model_input(spark, folder):
    """The model input table, written partitioned by day and read back."""
    return jobs.write_ml_input(spark, silver_of(spark, folder), run_dir(spark, "ml_input"))


def cube(spark, folder):
    """Fraud cube of the history, written as the gold table and read back."""
    return jobs.write_cube(spark, silver_of(spark, folder), run_dir(spark, "fraud_cube"))


def silver_job(spark, folder):
    """The silver job over the loaded history: written table, gate checked."""
    result = jobs.build_silver(spark, bronze_of(spark, folder), run_dir(spark, "silver"))
    return result.table


def reports_job(spark, folder):
    """All fraud reports, made from silver and the cube as stored."""
    return jobs.history_reports(spark, bronze_of(spark, folder), run_dir(spark, "reports"))


def night_and_day(spark, folder):
    return reports.night_vs_day(reports.fraud_cube(silver_of(spark, folder)))


def bands(spark, folder):
    return reports.amount_bands(silver_of(spark, folder))


def profile_by_class(spark, folder):
    return reports.class_profile(silver_of(spark, folder))


def lineage(spark, folder):
    return quality.lineage_summary(bronze_of(spark, folder), read_table(spark, folder, "load_manifest"))


def skew_of_clocks(spark, folder):
    return quality.clock_skew(bronze_of(spark, folder))


def profile_of_silver(spark, folder):
    return quality.silver_profile(silver_of(spark, folder))


def gate_of_silver(spark, folder):
    return quality.quality_gate(silver_of(spark, folder))


def profile_of_ml_input(spark, folder):
    return quality.ml_input_profile(ml_input_of(spark, folder))


def age_check(spark, folder):
    return quality.age_formula_check(silver_of(spark, folder))


def holdout_order(spark, folder):
    configure(spark)
    return quality.order_audit(read_table(spark, folder, "holdout_raw"))


def counts_per_layer(spark, folder):
    bronze = bronze_of(spark, folder)
    silver = layers.silver(bronze)
    return quality.layer_counts({
        "bronze": bronze,
        "silver": silver,
        "ml_input": layers.ml_input(silver),
        "fraud_cube": reports.fraud_cube(silver),
    })


def time_feature_rows(spark, folder):
    s = silver_of(spark, folder)
    return s.select("transaction_id", hour_of("transaction_ts").alias("hour"),
                    day_of_week("transaction_ts").alias("day_of_week"),
                    is_night("transaction_ts").alias("is_night"))


def age_rows(spark, folder):
    s = silver_of(spark, folder)
    return s.select("transaction_id", age_years("transaction_ts", "customer_dob").alias("age"))


def distance_rows(spark, folder):
    s = silver_of(spark, folder)
    return s.select("transaction_id", haversine_km("customer_lat", "customer_long",
                                                   "merchant_lat", "merchant_long").alias("distance_km"))
