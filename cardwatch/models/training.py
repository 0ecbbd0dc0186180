"""Train the weighted logistic baseline and the boosted-tree classifier.

Preparation (feature transform, imputation, vocabularies) is fitted on the
training rows only; unseen category or flag values fall into a missing
slot instead of failing; numeric inputs that are missing or non-finite are
imputed inside the model, never dropped. Class weights balance the rare
fraud class. The fitted preparation and the classifier are returned as one
``PipelineModel``.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.models.features import feature_transform
from cardwatch.operators.sampling import SPLIT_EVAL, SPLIT_TRAIN, class_weights

NUMERIC = ["amount", "log_amount", "hour", "day_of_week", "age", "distance_km", "city_pop"]
CATEGORICAL = ["category", "is_night"]

_CLEAN = "SELECT *, " + ", ".join(
    f"CASE WHEN isnan(CAST({c} AS DOUBLE)) OR abs(CAST({c} AS DOUBLE)) = double('inf') "
    f"THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}_num" for c in NUMERIC
) + ", CAST(is_night AS STRING) AS is_night_text FROM __THIS__"


def preparation_stages(one_hot: bool) -> list:
    """Feature transform, cleaning, imputation and category indexing."""
    stages = [
        feature_transform(),
        SQLTransformer(statement=_CLEAN),
        Imputer(inputCols=[f"{c}_num" for c in NUMERIC], outputCols=[f"{c}_imp" for c in NUMERIC],
                strategy="median"),
        StringIndexer(inputCols=["category", "is_night_text"], outputCols=["category_idx", "is_night_idx"],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
    ]
    if one_hot:
        stages.append(OneHotEncoder(inputCols=["category_idx", "is_night_idx"],
                                    outputCols=["category_vec", "is_night_vec"],
                                    dropLast=False, handleInvalid="keep"))
    cat_cols = ["category_vec", "is_night_vec"] if one_hot else ["category_idx", "is_night_idx"]
    inputs = ["amount_imp", "log_amount_imp", cat_cols[0], "hour_imp", "day_of_week_imp",
              cat_cols[1], "age_imp", "distance_km_imp", "city_pop_imp"]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def weighted(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Rows with ``label`` and ``weight`` from the training class weights.

    The weights table has one row per class, so broadcasting it is safe.
    """
    weights = class_weights(train).select("is_fraud", "weight")
    return (rows.join(F.broadcast(weights), "is_fraud", "left")
            .withColumn("weight", F.coalesce("weight", F.lit(1.0)))
            .withColumn("label", F.col("is_fraud").cast("double")))


def fit_logistic(split_rows: DataFrame, max_iter: int = 100, reg_param: float = 0.03,
                 elastic_net: float = 1.0) -> PipelineModel:
    """Weighted logistic regression on the 'train' rows of a split.

    A lasso penalty keeps rare category levels, which a handful of training
    rows can separate perfectly, from taking huge weights.
    """
    train = split_rows.where(F.col("split") == SPLIT_TRAIN)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                            standardization=True)
    return Pipeline(stages=preparation_stages(one_hot=True) + [lr]).fit(weighted(train, train))


def fit_boosted(split_rows: DataFrame, max_rounds: int = 50, max_depth: int = 8,
                subsample: float = 0.85, step_size: float = 0.1, max_bins: int = 64,
                min_instances: int = 100, min_weight_fraction: float = 0.01,
                validation_tol: float = 0.001, seed: int = 7) -> PipelineModel:
    """Boosted trees on the 'train' rows, stopping early when the error on
    the 'eval' rows stops improving.

    Preparation is fitted on training rows only; the boosting sees the
    eval rows only through its validation indicator. Each tree node must
    hold 100 rows and 1% of the total weight, so with a heavily weighted
    rare class a split cannot isolate a single fraud.
    """
    train = split_rows.where(F.col("split") == SPLIT_TRAIN)
    prep = Pipeline(stages=preparation_stages(one_hot=False)).fit(train)
    # Class weights shape the fit; the held-out rows judge it unweighted,
    # so a handful of heavily weighted frauds cannot end boosting early.
    rows = (weighted(split_rows, train)
            .withColumn("is_eval", F.col("split") == SPLIT_EVAL)
            .withColumn("weight", F.when(F.col("is_eval"), F.lit(1.0)).otherwise(F.col("weight"))))
    prepared = prep.transform(rows)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                        validationIndicatorCol="is_eval", maxIter=max_rounds, maxDepth=max_depth,
                        subsamplingRate=subsample, stepSize=step_size, maxBins=max_bins,
                        minInstancesPerNode=min_instances, minWeightFractionPerNode=min_weight_fraction,
                        validationTol=validation_tol, seed=seed)
    return PipelineModel(stages=prep.stages + [gbt.fit(prepared)])
