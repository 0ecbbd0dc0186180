"""The nine model features, as one SQL statement.

The statement is the first stage of every model, so training, batch
scoring and stream scoring apply the same transform; ``features`` runs it
alone. Hour, weekday and night come from the UTC event time; age is whole
calendar years; distance is the haversine with its inner term clamped.
"""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from cardwatch import schemas

_DAY = "to_date(transaction_ts)"
_A = """least(greatest(
      pow(sin((radians(merchant_lat) - radians(customer_lat)) / 2), 2)
      + cos(radians(customer_lat)) * cos(radians(merchant_lat))
        * pow(sin((radians(merchant_long) - radians(customer_long)) / 2), 2), 0.0D), 1.0D)"""

FEATURE_STATEMENT = f"""
SELECT *,
  CASE WHEN amount > 0 THEN ln(amount) END AS log_amount,
  CAST(hour(transaction_ts) AS BIGINT) AS hour,
  CAST(dayofweek(transaction_ts) AS BIGINT) AS day_of_week,
  (hour(transaction_ts) >= 22 OR hour(transaction_ts) <= 3) AS is_night,
  CAST(year({_DAY}) - year(customer_dob)
       - CASE WHEN month({_DAY}) * 100 + day({_DAY}) < month(customer_dob) * 100 + day(customer_dob)
              THEN 1 ELSE 0 END AS BIGINT) AS age,
  2 * 6371.0D * atan2(sqrt({_A}), sqrt(1 - {_A})) AS distance_km
FROM __THIS__
"""


def feature_transform() -> SQLTransformer:
    return SQLTransformer(statement=FEATURE_STATEMENT)


def with_features(df: DataFrame) -> DataFrame:
    """Input rows plus the computed features (inputs are kept)."""
    return feature_transform().transform(df)


def features(df: DataFrame) -> DataFrame:
    """transaction_id and the nine features of rows holding the nine inputs."""
    return with_features(df).select("transaction_id", *schemas.FEATURE_COLUMNS)
