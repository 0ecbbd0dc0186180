"""Business reports over silver: where and when fraud concentrates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import hour_of
from cardwatch.functions.arith import MONEY, mean_half_up, money_avg, money_sum, percent

NIGHT_LABEL = "night (22h-3h)"
DAY_LABEL = "rest of day"

# Amount bands: (label, exclusive upper bound); a boundary value goes up.
AMOUNT_BANDS = [
    ("a. up to 50", 50.0),
    ("b. 50 to 200", 200.0),
    ("c. 200 to 500", 500.0),
    ("d. 500 to 1000", 1000.0),
    ("e. over 1000", None),
]


def _is_fraud():
    return F.col("is_fraud") == 1


def rate_pct(part, whole, places: int = 4):
    """100 * part / whole rounded half away from zero; NULL when whole is 0."""
    return percent(part, whole, places)


def fraud_cube(silver_df: DataFrame) -> DataFrame:
    """Per category, UTC hour and state: counts, fraud rate and ticket sizes.

    A plain GROUP BY with map-side partial aggregation: the output is at
    most categories x 24 x states rows whatever the input size.
    """
    fraud_amount = F.when(_is_fraud(), F.col("amount"))
    return (silver_df
            .groupBy("category", hour_of("transaction_ts").alias("hour"), "customer_state")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(_is_fraud()).alias("frauds"),
                 money_sum("amount").alias("total_amount"),
                 money_sum(F.coalesce(fraud_amount, F.lit(0.0))).alias("fraud_amount"),
                 money_avg("amount").alias("avg_ticket"),
                 money_avg(fraud_amount).alias("avg_ticket_fraud"))
            .select("category", "hour", "customer_state", "transactions", "frauds",
                    rate_pct(F.col("frauds"), F.col("transactions")).alias("fraud_rate_pct"),
                    "total_amount", "fraud_amount", "avg_ticket", "avg_ticket_fraud"))


def cube_sums(silver_df: DataFrame) -> DataFrame:
    """The cube's groups with counts and sums that can be added up: those of two parts of silver make those of both.

    Money is summed as decimals, with the number of amounts that a decimal
    holds, and as doubles for groups in which one does not fit.
    """
    sums = [F.count(F.lit(1)).alias("transactions"), F.count_if(_is_fraud()).alias("frauds")]
    for name, amount in (("all", F.col("amount")), ("fraud", F.when(_is_fraud(), F.col("amount")))):
        exact = amount.try_cast(MONEY)
        sums += [F.count(exact).alias(f"{name}_exact"), F.try_sum(exact).cast(MONEY).alias(f"{name}_money"), F.sum(amount).alias(f"{name}_double")]
    return silver_df.groupBy("category", hour_of("transaction_ts").alias("hour"), "customer_state").agg(*sums)


def cube_from_sums(parts: DataFrame) -> DataFrame:
    """The fraud cube from the sums of any number of parts, equal to ``fraud_cube`` over all their rows."""
    keys = ["category", "hour", "customer_state"]
    total = parts.groupBy(*keys).agg(*[F.try_sum(c).alias(c) if c.endswith("_money") else F.sum(c).alias(c) for c in parts.columns if c not in keys])

    def money(name: str, rows: str, mean: bool):
        exact, double = F.col(f"{name}_money"), F.col(f"{name}_double")
        if mean:
            exact, double = exact / F.col(rows), double / F.col(rows)
        fits = F.col(f"{name}_exact") == F.col(rows)
        return F.when(F.col(rows) > 0, F.coalesce(F.when(fits, F.round(exact, 2).cast("double")), F.round(double, 2)))

    return total.select(
        *keys, "transactions", "frauds", rate_pct(F.col("frauds"), F.col("transactions")).alias("fraud_rate_pct"),
        money("all", "transactions", False).alias("total_amount"), F.coalesce(money("fraud", "frauds", False), F.lit(0.0)).alias("fraud_amount"),
        money("all", "transactions", True).alias("avg_ticket"), money("fraud", "frauds", True).alias("avg_ticket_fraud"))


def night_vs_day(cube: DataFrame) -> DataFrame:
    """Re-aggregate the cube into night (22h-3h) and the rest: a ratio of
    sums, never a mean of rates. Ordered by rate descending."""
    night = (F.col("hour") >= 22) | (F.col("hour") <= 3)
    return (cube
            .groupBy(F.when(night, NIGHT_LABEL).otherwise(DAY_LABEL).alias("period"))
            .agg(F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"))
            .select("period", "transactions", "frauds",
                    rate_pct(F.col("frauds"), F.col("transactions")).alias("fraud_rate_pct"))
            .orderBy(F.col("fraud_rate_pct").desc_nulls_last(), "period"))


def amount_band(amount="amount"):
    """Band label of an amount; NaN and infinity land in the top band."""
    a = F.col(amount) if isinstance(amount, str) else amount
    expr = None
    for label, upper in AMOUNT_BANDS:
        if upper is None:
            expr = expr.otherwise(label)
        elif expr is None:
            expr = F.when(a < upper, label)
        else:
            expr = expr.when(a < upper, label)
    return expr


def amount_bands(silver_df: DataFrame) -> DataFrame:
    """Count, frauds and fraud rate in five amount bands, ordered by band."""
    return (silver_df
            .groupBy(amount_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(_is_fraud()).alias("frauds"))
            .select("band", "transactions", "frauds",
                    rate_pct(F.col("frauds"), F.col("transactions")).alias("fraud_rate_pct"))
            .orderBy("band"))


def class_profile(silver_df: DataFrame) -> DataFrame:
    """Per label: count, mean amount, mean city population, mean UTC hour."""
    return (silver_df
            .groupBy("is_fraud")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 money_avg("amount").alias("avg_amount"),
                 mean_half_up("city_pop", 0).alias("avg_city_pop"),
                 mean_half_up(F.hour("transaction_ts"), 2).alias("avg_hour"))
            .orderBy("is_fraud"))


def all_reports(silver_df: DataFrame, cube: DataFrame) -> DataFrame:
    """Every fraud report in one table: report, item, transactions, frauds and fraud rate.

    Rates are ratios of sums. A NULL category or state is an item of its own.
    """
    def per(name: str, column: str) -> DataFrame:
        return (cube.groupBy(F.col(column).cast("string").alias("item"))
                .agg(F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"))
                .select(F.lit(name).alias("report"), "item", "transactions", "frauds"))

    def listed(name: str, report: DataFrame, item: str) -> DataFrame:
        return report.select(F.lit(name).alias("report"), F.col(item).alias("item"), "transactions", "frauds")

    rows = (listed("night_vs_day", night_vs_day(cube), "period")
            .unionByName(listed("amount_bands", amount_bands(silver_df), "band"))
            .unionByName(per("category", "category")).unionByName(per("hour", "hour")).unionByName(per("state", "customer_state")))
    return rows.withColumn("fraud_rate_pct", rate_pct(F.col("frauds"), F.col("transactions"), 4))
