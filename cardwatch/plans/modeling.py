"""Named queries for features, splits, training, scoring and evaluation.

Models are trained on the model input derived from ``txn_raw``: the last
20% by time is held out. Queries that only use a model load it from a
registry in the shared folder, training it once for the same history rows.
"""

import hashlib
import os
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.models import registry
from cardwatch.models.features import features, with_features
from cardwatch.models.inspection import feature_importance, model_weights
from cardwatch.models.scoring import fraud_score, predict, score_events, score_requests
from cardwatch.models.training import fit_boosted, fit_logistic
from cardwatch.operators import evaluation, sampling
from cardwatch.operators.requests import validate_requests
from cardwatch.plans.history import ml_input_of
from cardwatch.plans.live import capture_path
from cardwatch.session import configure, run_dir, shared_dir
from cardwatch.sources.tables import read_table
from cardwatch.streaming import ingest

BOOSTED = "fraud_boosted"
LOGISTIC = "fraud_logistic"
SAMPLE_COLUMNS = ["transaction_id", "transaction_ts", "amount", "category", "is_fraud"]


def stored_ml_input(spark: SparkSession, folder: str) -> DataFrame:
    """The model input written once and read back: the raw history is cleaned once, however often the rows are passed over."""
    path = run_dir(spark, "model_input")
    ml_input_of(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def split_of(spark: SparkSession, folder: str) -> DataFrame:
    """Model input with its train/eval split."""
    return sampling.sequential_split(stored_ml_input(spark, folder))


def _eval_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == sampling.SPLIT_EVAL)


def _train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == sampling.SPLIT_TRAIN)


def model_root(spark: SparkSession, folder: str) -> str:
    """Registry folder for models trained on the history rows now in ``folder``; other rows, another folder."""
    raw = read_table(spark, folder, "txn_raw")
    rows, content = raw.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
    return os.path.join(shared_dir(spark), "cardwatch", "models", hashlib.sha1(f"{rows} {content}".encode()).hexdigest()[:16])


def train(spark: SparkSession, root: str, split: DataFrame, name: str, version: str = "v1"):
    """Fit ``name`` on the training rows and save it; returns (model, version, path)."""
    started = datetime.now(timezone.utc)
    model = fit_boosted(split) if name == BOOSTED else fit_logistic(split)
    return model, version, registry.save_model(spark, model, root, name, version, trained_at=started)


def trained_model(spark: SparkSession, folder: str, name: str = BOOSTED, version: str = "v1"):
    """(model, version, path) of ``name`` for these history rows, trained on first use."""
    root = model_root(spark, folder)
    try:
        found, path = registry.resolve(spark, root, name, version)
    except (LookupError, AnalysisException):  # not registered, or no registry yet
        return train(spark, root, split_of(spark, folder), name, version)
    return PipelineModel.load(path), found, path


def requests_checked(spark, folder):
    """Every score request with its list of bad fields."""
    configure(spark)
    return validate_requests(read_table(spark, folder, "scoring_requests"))


def feature_rows(spark, folder):
    """The nine features of every model-input row."""
    return features(ml_input_of(spark, folder))


def split_rows(spark, folder):
    return split_of(spark, folder).select("transaction_id", "transaction_ts", "split")


def weights(spark, folder):
    return sampling.class_weights(_train_rows(split_of(spark, folder)))


def vocabularies(spark, folder):
    """Vocabularies of category and the night flag fitted on training rows:
    index = position in ascending order of distinct non-NULL values."""
    train = with_features(_train_rows(split_of(spark, folder))) \
        .withColumn("is_night_text", F.col("is_night").cast("string"))
    fitted = StringIndexer(inputCols=["category", "is_night_text"], outputCols=["c_i", "n_i"],
                           handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
    rows = [(feature, value, idx) for feature, labels in zip(["category", "is_night"], fitted.labelsArray)
            for idx, value in enumerate(labels)]
    return spark.createDataFrame(rows, "feature string, value string, index bigint")


def window_rows(spark, folder):
    return sampling.validation_window(ml_input_of(spark, folder)) \
        .select(*SAMPLE_COLUMNS, "cutoff")


def sample_rows(spark, folder):
    return sampling.balanced_sample(_eval_rows(split_of(spark, folder))).select(*SAMPLE_COLUMNS)


def ids_selected(spark, folder):
    ml = ml_input_of(spark, folder)
    ids = sampling.balanced_sample(_eval_rows(split_of(spark, folder))).select("transaction_id")
    return sampling.select_by_ids(ml, ids).select(*SAMPLE_COLUMNS)


def _eval_scores(spark, folder, name):
    split = split_of(spark, folder)
    model, _, _ = train(spark, model_root(spark, folder), split, name)
    return fraud_score(model, _eval_rows(split)).select("transaction_id", "is_fraud", "fraud_score")


def logistic_scores(spark, folder):
    """Train the weighted logistic baseline (saved, versioned); scores of the eval rows."""
    return _eval_scores(spark, folder, LOGISTIC)


def boosted_scores(spark, folder):
    """Train the boosted trees (saved, versioned); scores of the eval rows."""
    return _eval_scores(spark, folder, BOOSTED)


def predictions(spark, folder):
    model, _, _ = trained_model(spark, folder, BOOSTED)
    rows = sampling.validation_window(stored_ml_input(spark, folder)).drop("cutoff", "split_key")
    scored = predict(model, rows)
    return scored.select("transaction_id", "transaction_ts", "amount", "category", "fraud_score")


def request_scores(spark, folder):
    configure(spark)
    model, version, _ = trained_model(spark, folder, BOOSTED)
    return score_requests(model, read_table(spark, folder, "scoring_requests"), version)


def request_stream_scores(spark, folder):
    """Score requests read as a stream; drained, written and read back."""
    configure(spark)
    model, version, _ = trained_model(spark, folder, BOOSTED)
    out = run_dir(spark, "request_scores")
    stream = spark.readStream.schema(schemas.REQUEST_SCHEMA).parquet(f"{folder.rstrip('/')}/scoring_requests[.]parquet")
    query = (score_requests(model, stream, version).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(out, "_checkpoint"))
             .trigger(availableNow=True).start(os.path.join(out, "data")))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "data")).select(
        "request_id", "transaction_id", "errors", "fraud_score", "model_version")


def scored_stream(spark, folder):
    """Ingest the bus capture and score each valid event with the saved boosted model before it is stored."""
    configure(spark)
    model, version, _ = trained_model(spark, folder, BOOSTED)
    lake = run_dir(spark, "scored_ingest")
    ingest.create_tables(spark, lake)
    ingest.run_ingest(spark, capture_path(folder), lake, os.path.join(lake, "_checkpoint"), enrich=lambda rows: score_events(model, rows, version))
    return ingest.read_stream_table(spark, lake, scores=True)


def roundtrip(spark, folder):
    """Save as fraud_boosted/v1, load by name and version and by name alone,
    and score the eval rows with each."""
    model, _, _ = trained_model(spark, folder, BOOSTED)
    root = run_dir(spark, "registry")
    registry.save_model(spark, model, root, BOOSTED, "v1")
    by_version, _ = registry.load_model(spark, root, BOOSTED, "v1")
    newest, _ = registry.load_model(spark, root, BOOSTED)
    rows = _eval_rows(split_of(spark, folder))
    return compare_scores(rows, model, by_version, newest)


def compare_scores(rows: DataFrame, model, by_version, newest) -> DataFrame:
    """Scores of each row by the model in memory and as loaded; NULL where the two loaded ones differ."""
    for name, scorer in [("score_before", model), ("_version", by_version), ("_newest", newest)]:
        rows = fraud_score(scorer, rows).withColumnRenamed("fraud_score", name)
    same = F.col("_version").eqNullSafe(F.col("_newest"))
    return rows.select("transaction_id", "score_before", F.when(same, F.col("_version")).alias("score_after"))


def importance(spark, folder):
    _, _, path = trained_model(spark, folder, BOOSTED)
    return feature_importance(spark, path)


def logistic_weights(spark, folder):
    model, _, _ = trained_model(spark, folder, LOGISTIC)
    return model_weights(spark, model, ml_input_of(spark, folder))


def predict_report(spark, folder, k: int = 20, threshold: float = 0.30):
    """Score the validation window with the saved boosted model, attach the
    labels afterwards, and list the top risks."""
    model, _, _ = trained_model(spark, folder, BOOSTED)
    ml = stored_ml_input(spark, folder)
    window = sampling.validation_window(ml).drop("cutoff")
    scored = predict(model, window)
    labelled = sampling.attach_labels(scored, ml)
    return evaluation.top_risk(labelled, "fraud_score", "is_fraud", k, threshold)


def train_and_compare(spark, folder):
    """Split by time, fit both models, save them versioned, evaluate each on
    the eval rows at 0.5, and compare; the boosted confusion matrix is
    written beside the models."""
    configure(spark)
    split = split_of(spark, folder)
    root = run_dir(spark, "training")
    started = datetime.now(timezone.utc)
    logistic = fit_logistic(split)
    registry.save_model(spark, logistic, root, "v1 logistic".replace(" ", "_"), "v1", trained_at=started)
    boosted = fit_boosted(split)
    registry.save_model(spark, boosted, root, "v2 boosted tree".replace(" ", "_"), "v2", trained_at=started)
    held = _eval_rows(split)
    scored_b = fraud_score(boosted, held)
    evaluation.confusion_matrix(scored_b).write.mode("overwrite").parquet(os.path.join(root, "confusion_matrix"))
    return evaluation.compare_models({
        "v1 logistic": fraud_score(logistic, held),
        "v2 boosted tree": scored_b,
    })
