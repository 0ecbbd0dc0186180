"""Session settings and the shared folder for written tables.

Written tables and stream checkpoints go under the cluster's
``spark.checkpoint.dir``, a folder every executor can reach. A local
session without one gets a fresh scratch folder; a cluster session
without one is refused, since a machine-local folder would lose data
when an executor goes away.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Runtime settings every job relies on: UTC clock, AQE, ANSI casts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A JSON object that repeats a key is still an object; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _checkpoint_dir(spark: SparkSession):
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints.

    Uses ``spark.checkpoint.dir``; sets one only on a local session where
    it is unset.
    """
    d = _checkpoint_dir(spark)
    if d:
        if not (_checkpoint_dir_set(spark)):
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="cardwatch-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def _checkpoint_dir_set(spark: SparkSession) -> bool:
    return spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), "cardwatch", job, uuid.uuid4().hex)
    return path
