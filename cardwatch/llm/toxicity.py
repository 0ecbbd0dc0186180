"""Score texts for toxicity by compression distance.

Two Zstandard dictionaries are trained, one on the words that mark toxic texts
and one on ordinary words. Every word of a text is a window that is compressed
with both: what the toxic dictionary saves over the ordinary one says how much
the word is like those of toxic texts, also if it was never seen. Words stand in
a fixed frame in the dictionaries and the windows, so that a known word costs
one match and even short ones tell. The savings of a text are turned into a
probability by a logistic curve fitted on labelled texts that the dictionaries
did not see.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import run_dir

WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts to learn from, about, of which half choose the dictionaries' words and half fit the curve.
LABELLED = 40_000
#: Words in the two dictionaries, and labelled texts that fit the curve, at most.
TOXIC_WORDS, ORDINARY_WORDS, CALIBRATED = 1000, 4000, 20_000
#: Toxic texts that a marking word must occur in.
SUPPORT = 5
#: How much more often toxic texts should be assumed than the labels have them.
TOXIC_ODDS = 3
#: Word savings that a worker remembers (about 50 MB).
REMEMBERED = 400_000
_PARAMETERS = {"window_log": 18, "chain_log": 17, "hash_log": 17, "search_log": 7, "min_match": 4, "target_length": 64,
               "strategy": zstandard.STRATEGY_LAZY2, "write_content_size": False, "write_dict_id": False}


def _framed(word: str) -> bytes:
    return f"<word> {word} </word>\n".encode()


class Savings(dict):
    """Maps a word to the bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        super().__init__()
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(
                compression_params=zstandard.ZstdCompressionParameters(**_PARAMETERS),
                dict_data=zstandard.ZstdCompressionDict(b"".join(map(_framed, words)), dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for words in (toxic, ordinary))

    def __missing__(self, word: str) -> int:
        window = _framed(word)
        saved = len(self.ordinary(window)) - len(self.toxic(window))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = saved
        return saved

    def features(self, text: str | None) -> list[float]:
        """The three largest savings, and the share of words with a clear one; zeros for a text without words."""
        saved = sorted((self[x] for x in set(WORD.findall((text or "").lower()))), reverse=True)
        clear = sum(x >= 5 for x in saved)
        return [*(saved + [0, 0, 0])[:3], clear / max(1, len(saved)) ** 0.5]


class Model(NamedTuple):
    """Dictionary words, most telling last, and the logistic curve over the features."""

    toxic: list[str]
    ordinary: list[str]
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of each row of features; 0 if there were no labels to learn from."""
        if not len(self.weights):
            return np.zeros(len(features))
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


def fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a light penalty; constant first. Empty if a class is missing.

    The constant is raised as if toxic texts were TOXIC_ODDS times as frequent:
    missing one is worse than a second look at a clean text.
    """
    if len(set(labels.tolist())) < 2:
        return np.zeros(0)
    rows = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([1e-6] + [1.0] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (labels - p) - penalty @ weights)
    weights[0] += np.log(TOXIC_ODDS)
    return weights


def _featured(words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(*words.value)
        for batch in batches:
            rows = [savings.features(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["toxic", "features"])
    return run


def fit(labelled: DataFrame) -> Model:
    """Learn from texts (doc_id, text, toxic 0/1); rows with a NULL label are left out.

    Half of the texts, by a hash of doc_id, choose the dictionaries' words: toxic
    ones by how much more often they occur in toxic texts, ordinary ones by how
    often they occur at all. Of the other half, at most about CALIBRATED texts
    fit the curve. Repeated rows count as often as they occur. An empty table, or
    one with a single class, gives a model whose scores are all 0.
    """
    labelled = labelled.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"),
                                                         F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), F.lit(0)))
    seen = labelled.where("half = 0").select("toxic", F.explode(words).alias("word"))
    totals = labelled.where("half = 0").agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = seen.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")).cache()
    excess = F.log(F.col("toxic") / max(totals[0], 1) / ((F.col("ordinary") + 0.5) / max(totals[1], 1)))
    marking = counts.where(F.col("toxic") >= SUPPORT).where(excess > 2).orderBy((F.col("toxic") * excess).desc(), "word").limit(TOXIC_WORDS)
    common = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS)
    toxic, ordinary = ([x.word for x in df.select("word").collect()][::-1] for df in (marking, common))
    counts.unpersist()

    rest = labelled.where("half = 1")
    shared = labelled.sparkSession.sparkContext.broadcast((toxic, ordinary))
    sample = rest.sample(min(1.0, CALIBRATED / max(rest.count(), 1)), seed=1).select("toxic", "text")
    found = sample.mapInArrow(_featured(shared), "toxic int, features array<double>").toArrow()
    features = np.array(found["features"].to_pylist(), dtype=float).reshape(-1, 4)
    return Model(toxic, ordinary, fit_curve(features, found["toxic"].to_numpy().astype(float)))


def toxicity(text: Column, model: Model) -> Column:
    """Score of a text column from 0 to 1, the same for equal texts; NULL and empty texts are scored as texts without words."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        savings = Savings(shared.value.toxic, shared.value.ordinary)
        for texts in batches:
            rows = np.array([savings.features(x.as_py()) for x in texts], dtype=float).reshape(-1, 4)
            yield pa.array(shared.value.scores(rows))

    return score(text)


def held_out() -> Column:
    """A third of all documents, by a checksum of doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_model(spark: SparkSession, folder: str) -> Model:
    """A model of labelled documents that are not held out.

    About ``LABELLED`` of them are drawn by a hash of doc_id, all if there are
    fewer. Their ids are sent to the documents, so no text is shuffled.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1 << 30)) * F.lit(labels.count()) < LABELLED << 30)
    path = run_dir(spark, "labelled")
    spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").write.parquet(path)
    return fit(spark.read.parquet(path))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents table; held-out rows show how well the model does on new texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", toxicity(F.col("text"), document_model(spark, folder)).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
