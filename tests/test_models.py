"""Training, saving, loading and scoring models on the sf0.1 tables."""

import os
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.models import registry
from cardwatch.models.inspection import feature_importance, model_weights
from cardwatch.models.scoring import fraud_score, score_requests
from cardwatch.models.training import fit_boosted, fit_logistic
from cardwatch.operators import evaluation, sampling
from cardwatch.plans.history import ml_input_of
from cardwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, data_dir):
    return sampling.sequential_split(ml_input_of(spark, os.path.join(data_dir, "sf0.1"))).cache()


@pytest.fixture(scope="module")
def models(spark, split):
    return {"logistic": fit_logistic(split), "boosted": fit_boosted(split)}


def _held(split):
    return split.where(F.col("split") == sampling.SPLIT_EVAL)


def test_train_rows_precede_eval_rows(split):
    bounds = split.groupBy("split").agg(F.min("transaction_ts").alias("lo"), F.max("transaction_ts").alias("hi"))
    b = {r["split"]: r for r in bounds.collect()}
    assert b["train"]["hi"] <= b["eval"]["lo"]
    n = split.count()
    assert split.where("split = 'eval'").count() == max(1, int(n * 0.2))


@pytest.mark.parametrize("name,floor", [("logistic", 0.70), ("boosted", 0.75)])
def test_auc_floor_and_evaluator_agreement(spark, split, models, name, floor):
    scored = fraud_score(models[name], _held(split)).cache()
    ours = evaluation.evaluate(scored).first()
    assert ours["roc_auc"] >= floor
    mllib = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="y", numBins=0).evaluate(
        scored.withColumn("y", F.col("is_fraud").cast("double")))
    assert abs(ours["roc_auc"] - mllib) < 5e-5
    assert scored.where(F.isnan("fraud_score") | (F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def test_saved_model_scores_equal_and_default_is_newest(spark, split, models):
    root = tempfile.mkdtemp(prefix="cardwatch-models-")
    registry.save_model(spark, models["logistic"], root, "fraud", "v1")
    registry.save_model(spark, models["boosted"], root, "fraud", "v2")
    newest, version = registry.load_model(spark, root, "fraud")
    assert version == "v2"
    held = _held(split)
    before = fraud_score(models["boosted"], held).select("transaction_id", F.col("fraud_score").alias("a"))
    after = fraud_score(newest, held).select("transaction_id", F.col("fraud_score").alias("b"))
    joined = before.join(after, "transaction_id")
    assert joined.count() == held.where(F.col("transaction_id").isNotNull()).count()
    assert joined.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    meta = registry.model_versions(spark, root, "fraud").first()
    assert meta["features"] == schemas.FEATURE_COLUMNS and meta["trained_at"] is not None


def test_stream_and_batch_scores_agree(spark, data_dir, models):
    folder = os.path.join(data_dir, "sf0.1")
    requests = read_table(spark, folder, "scoring_requests")
    batch = score_requests(models["boosted"], requests, "v1")
    out = tempfile.mkdtemp(prefix="cardwatch-stream-")
    stream = spark.readStream.schema(schemas.REQUEST_SCHEMA).parquet(f"{folder}/scoring_requests[.]parquet")
    q = (score_requests(models["boosted"], stream, "v1").writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(out, "ck")).trigger(availableNow=True)
         .start(os.path.join(out, "data")))
    q.awaitTermination()
    streamed = spark.read.parquet(os.path.join(out, "data"))
    assert streamed.count() == batch.count() == requests.count()
    assert streamed.exceptAll(batch).count() == 0
    invalid = batch.where(F.size("errors") > 0)
    assert invalid.where(F.col("fraud_score").isNotNull() | F.col("model_version").isNotNull()).count() == 0


def test_unseen_category_is_not_an_error(spark, split, models):
    row = _held(split).limit(1).withColumn("category", F.lit("never_seen")).withColumn("city_pop", F.lit(None).cast("bigint"))
    for model in models.values():
        assert fraud_score(model, row).first()["fraud_score"] is not None


def test_importance_and_weights(spark, split, models):
    root = tempfile.mkdtemp(prefix="cardwatch-models-")
    path = registry.save_model(spark, models["boosted"], root, "fraud_boosted", "v1")
    imp = feature_importance(spark, path).collect()
    assert 1 <= len(imp) <= 9 and all(r["weight"] >= 1 for r in imp)
    assert {"amount", "log_amount"} & {r["feature"] for r in imp[:3]}
    w = model_weights(spark, models["logistic"], split, 20).collect()
    assert len(w) <= 20 and all(r["weight"] is not None for r in w)
