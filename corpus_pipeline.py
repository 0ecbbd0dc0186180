"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before kept. All but the last return the columns
of the documents table: texts that look toxic go, one text of each group of near
duplicates stays, texts that repeat benchmark items go, and secrets are blotted
out. The last stage turns the texts into token sequences. Decisions belong to
rows, so documents without a doc_id or with one that others have are judged by
their own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.contamination import benchmark_overlap, contaminated
from cardwatch.llm.graph import saved
from cardwatch.llm.near_duplicates import near_duplicates
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.secrets import find_secrets, redacted
from cardwatch.llm.toxicity import document_model, toxicity
from cardwatch.session import run_dir

#: Texts with this score or more go.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts whose toxicity score, learnt from the labels table, is below TOXIC."""
    scored = docs.withColumn("_toxicity", toxicity(F.col("text"), document_model(spark, folder)))
    return scored.where(F.col("_toxicity") < TOXIC).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in _row, saved so that every read finds the same numbers."""
    path = run_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the text with the smallest doc_id of each group that shares four fifths of its five-word shingles."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    shared = saved(groups.join(groups.where("_row <> component_id").select("component_id").distinct(), "component_id", "left_semi")
                   .join(rows.select("_row", "doc_id"), "_row"))
    first = shared.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"].alias("_row"))
    repeated = shared.select("_row").join(first, "_row", "left_anti")
    return rows.join(repeated, "_row", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts of which a twentieth or more stands in items of the benchmark table."""
    rows = _numbered(spark, docs)
    overlap = benchmark_overlap(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(overlap.where(contaminated()).select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; n_chars follows."""
    clean = find_secrets(docs).withColumn("text", F.when(F.size("spans") > 0, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed lengths, one row for each piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents table; what each keeps is written to the shared folder."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return STAGES[-1][1](spark, docs, folder)
