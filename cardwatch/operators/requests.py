"""The scoring contract: which score requests are well formed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import parse_date, parse_iso_instant

REQUEST_FIELDS = [
    "transaction_ts", "customer_dob", "customer_lat", "customer_long",
    "merchant_lat", "merchant_long", "amount", "category", "city_pop",
]


def _within(c: Column, bound: float) -> Column:
    return c.isNotNull() & ~F.isnan(c) & c.between(-bound, bound)


def field_errors() -> Column:
    """Names of every bad field, in contract order; the birth-date rule
    runs only when all fields pass."""
    ts = parse_iso_instant(F.col("transaction_ts"))
    dob = parse_date(F.col("customer_dob"))
    amount = F.col("amount")
    bad = {
        "transaction_ts": ts.isNull(),
        "customer_dob": dob.isNull(),
        "customer_lat": ~_within(F.col("customer_lat"), 90.0),
        "customer_long": ~_within(F.col("customer_long"), 180.0),
        "merchant_lat": ~_within(F.col("merchant_lat"), 90.0),
        "merchant_long": ~_within(F.col("merchant_long"), 180.0),
        "amount": ~F.coalesce((amount > 0) & ~F.isnan(amount), F.lit(False)),
        "category": ~F.coalesce(F.col("category").isin(*schemas.CATEGORIES), F.lit(False)),
        "city_pop": ~F.coalesce(F.col("city_pop") > 0, F.lit(False)),
    }
    errors = F.array_compact(F.array(*[F.when(bad[f], F.lit(f)) for f in REQUEST_FIELDS]))
    born_late = F.coalesce(dob >= F.to_date(ts), F.lit(False))
    return F.when((F.size(errors) == 0) & born_late, F.array(F.lit("customer_dob"))).otherwise(errors)


def validate_requests(requests: DataFrame, keep_inputs: bool = False) -> DataFrame:
    """request_id, errors (array of bad field names) and valid, one row per
    request row (repeats kept)."""
    out = requests.withColumn("errors", field_errors()).withColumn("valid", F.size("errors") == 0)
    return out if keep_inputs else out.select("request_id", "errors", "valid")
