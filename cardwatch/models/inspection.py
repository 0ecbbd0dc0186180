"""What a fitted model learned: tree split statistics and logistic weights."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas


def _stage(model: PipelineModel, kind):
    for i, s in enumerate(model.stages):
        if isinstance(s, kind):
            return i, s
    raise ValueError(f"model has no {kind.__name__} stage")


def feature_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Per feature used in a split of the saved boosted model: total gain
    (impurity decrease times the weighted instances split), number of splits
    and rows passing through them (5 places), by gain.

    Reads the saved tree nodes as a table, so it is an ordinary grouped
    aggregate over however many trees and nodes the model has.
    """
    model = PipelineModel.load(model_path)
    i, gbt = _stage(model, GBTClassificationModel)
    stage_dir = f"{model_path.rstrip('/')}/stages/{i}_{gbt.uid}/data"
    nodes = spark.read.parquet(stage_dir).select("treeID", "nodeData.*")
    splits = nodes.where(F.col("leftChild") >= 0)
    names = F.element_at(F.array(*[F.lit(f) for f in schemas.FEATURE_COLUMNS]),
                         (F.col("split.featureIndex") + 1).cast("int"))
    # A node's gain is its impurity decrease per instance; weighted by the
    # instances it splits it becomes the loss reduction the split brought,
    # as Spark's own importances count it.
    weighted_gain = F.col("gain") * F.col("impurityStats")[0]
    return (splits.groupBy(names.alias("feature"))
            .agg(F.round(F.sum(weighted_gain), 5).alias("gain"),
                 F.round(F.count(F.lit(1)).cast("double"), 5).alias("weight"),
                 F.round(F.sum("rawCount").cast("double"), 5).alias("cover"))
            .orderBy(F.col("gain").desc(), "feature"))


def _attribute_name(raw: str) -> str:
    for base in ("category", "is_night"):
        prefix = f"{base}_vec_"
        if raw.startswith(prefix):
            return f"{base}:{raw[len(prefix):]}"
    return raw[:-4] if raw.endswith("_imp") else raw


def model_weights(spark: SparkSession, model: PipelineModel, sample: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest logistic coefficients by magnitude, on the original
    feature scale, named ``feature`` or ``feature:value``.

    Names come from the assembled vector's attributes (read from the schema
    of ``sample`` transformed, which runs no job); the missing-value slot of
    a vocabulary carries no level and is left out.
    """
    _, lr = _stage(model, LogisticRegressionModel)
    schema = model.transform(sample.limit(0)).schema
    attrs = schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a.get("name", str(a["idx"]))
    coef = lr.coefficients.toArray().tolist()
    rows = [(_attribute_name(names.get(j, str(j))), float(w)) for j, w in enumerate(coef)
            if not names.get(j, "").endswith("__unknown")]
    df = spark.createDataFrame(rows, "feature string, weight double")
    return (df.where(F.col("weight").isNotNull() & ~F.isnan("weight"))
            .orderBy(F.abs("weight").desc(), "feature").limit(k)
            .select("feature", F.round("weight", 5).alias("weight")))
