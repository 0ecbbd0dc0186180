"""Scoring with a fitted model: batch rows, requests, and request streams."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import parse_date, parse_iso_instant
from cardwatch.operators.requests import validate_requests


def fraud_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``fraud_score``, the class-1 probability. Works on batch
    and streaming DataFrames alike."""
    cols = df.columns
    scored = model.transform(df)
    return scored.select(*cols, vector_to_array("probability").getItem(1).alias("fraud_score"))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Input columns unchanged plus ``fraud_score``; the label is never read."""
    return fraud_score(model, rows.drop("is_fraud"))


def request_inputs(requests: DataFrame) -> DataFrame:
    """Typed model inputs of score requests (times as UTC instants)."""
    return requests.withColumn("transaction_ts", parse_iso_instant(F.col("transaction_ts"))) \
                   .withColumn("customer_dob", parse_date(F.col("customer_dob")))


def score_requests(model: PipelineModel, requests: DataFrame, version: str) -> DataFrame:
    """Validate, then score: id, errors, and for valid requests the score
    (6 places) and the model version; NULL for invalid ones.

    Every request goes through the model in one pass (missing inputs are
    imputed inside it) and invalid ones are blanked afterwards, so no
    union or join is needed.
    """
    checked = validate_requests(requests, keep_inputs=True)
    scored = fraud_score(model, request_inputs(checked))
    ok = F.col("valid")
    return scored.select(
        "request_id", "transaction_id", "errors",
        F.when(ok, F.round("fraud_score", 6)).alias("fraud_score"),
        F.when(ok, F.lit(version)).alias("model_version"))


def score_events(model: PipelineModel, events: DataFrame, version: str) -> DataFrame:
    """Valid stream rows plus fraud_score (6 places) and model_version.

    Both are NULL for events that the scoring contract refuses although the
    stream takes them: those with an unknown category or no city population.
    """
    scorable = F.coalesce(F.col("category").isin(*schemas.CATEGORIES) & (F.col("city_pop") > 0), F.lit(False))
    return fraud_score(model, events).withColumns({
        "fraud_score": F.when(scorable, F.round("fraud_score", 6)), "model_version": F.when(scorable, F.lit(version))})
