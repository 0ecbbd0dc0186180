"""A versioned model store on shared storage.

Each save writes the whole ``PipelineModel`` (feature transform and
classifier together) under ``<root>/<name>/<version>`` and appends one row
of metadata to the ``<root>/_registry`` table. Loading by name alone picks
the newest version.
"""

import os
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas

REGISTRY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("algorithm", T.StringType()),
])


def _registry(root: str) -> str:
    return os.path.join(root, "_registry")


def save_model(spark: SparkSession, model: PipelineModel, root: str, name: str, version: str,
               trained_at: datetime = None) -> str:
    """Store ``model`` as ``name``/``version`` with its metadata; returns the path."""
    path = os.path.join(root, name, version)
    model.write().overwrite().save(path)
    now = datetime.now(timezone.utc)
    algorithm = type(model.stages[-1]).__name__
    meta = spark.createDataFrame(
        [(name, version, path, now, trained_at or now, list(schemas.FEATURE_COLUMNS), algorithm)],
        REGISTRY_SCHEMA)
    meta.coalesce(1).write.mode("append").parquet(_registry(root))
    return path


def model_versions(spark: SparkSession, root: str, name: str = None):
    """The registry rows, newest first."""
    reg = spark.read.schema(REGISTRY_SCHEMA).parquet(_registry(root))
    if name is not None:
        reg = reg.where(F.col("name") == name)
    return reg.orderBy(F.col("saved_at").desc(), F.col("version").desc())


def resolve(spark: SparkSession, root: str, name: str, version: str = None):
    """(version, path) of ``name``, the newest when ``version`` is None."""
    reg = model_versions(spark, root, name)
    if version is not None:
        reg = reg.where(F.col("version") == version)
    row = reg.select("version", "path").first()
    if row is None:
        raise LookupError(f"no model {name!r} version {version!r} under {root}")
    return row["version"], row["path"]


def load_model(spark: SparkSession, root: str, name: str, version: str = None):
    """(model, version) of ``name``; the newest version by default."""
    v, path = resolve(spark, root, name, version)
    return PipelineModel.load(path), v
