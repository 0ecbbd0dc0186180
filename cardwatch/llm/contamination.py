"""Find benchmark items that occur in training documents.

An item occurs in a document where ``window`` consecutive words of the item
stand there in the same order. Only the parts that a match must have are
joined:

1. Every window is a set of three-word shingles. All of them must occur in a
   document that holds the window, so the rarest one is prefix enough. Rarity
   is counted over all documents, for shingles of the benchmark only.
2. A document offers the places where one of those rarest shingles may stand (a
   Bloom filter of bounded size sorts out the rest), each with the hashes of the
   windows around it that fit into the document.
3. An equi-join on the shingle pairs places with windows, and the window's own
   offset picks the hash that has to be equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bloom import as_array, filter_words, may_hold, word_bits_for
from cardwatch.llm.graph import saved
from cardwatch.llm.words import ALNUM, Words, hash_texts, mix, windows

SHINGLE = 3
#: Largest filter that is sent to the workers, as a power of two of its words (128 MB).
LARGEST = 24


def _shingle_keys(words: Words, length: int) -> Words:
    """Shingles of windows of ``length`` words; windows of another length have other keys."""
    shingles = windows(words, min(SHINGLE, length))
    return Words(mix(shingles.hashes + np.uint64(length)), shingles.begins)


def _item_windows(window: int):
    """For every window of every item: its hash and length, and its shingles with their offsets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, words in hash_texts(batch.column(1), ALNUM):
                for item, (a, b) in enumerate(zip(words.begins[:-1], words.begins[1:], strict=True), begin):
                    if a == b:
                        continue
                    own = Words(words.hashes[a:b], np.array([0, b - a]))
                    length = min(window, b - a)
                    whole, shingles = windows(own, length).hashes, _shingle_keys(own, length).hashes
                    inside = length - min(SHINGLE, length) + 1
                    at = np.arange(len(whole))[:, None] + np.arange(inside)
                    n = at.size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[item].as_py()] * n, pa.string()),
                         pa.array(np.repeat(whole, inside).view(np.int64)), pa.array(np.full(n, length), pa.int64()),
                         pa.array(np.tile(np.arange(inside), len(whole)), pa.int64()),
                         pa.array(shingles[at.ravel()].view(np.int64))],
                        names=["item_id", "window", "length", "offset", "shingle"])
    return run


def _filter(shingles: DataFrame) -> np.ndarray:
    """A filter over the column ``shingle``, of a size to be sent to the workers."""
    word_bits = word_bits_for(shingles.agg(F.approx_count_distinct("shingle")).first()[0], LARGEST)
    return as_array(filter_words(shingles, "shingle", word_bits), word_bits)


def _count(held, lengths: list[int]):
    """How often each shingle that the filter may hold stands in a slice of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in hash_texts(batch.column(0), ALNUM):
                for length in lengths:
                    keys = _shingle_keys(words, length).hashes
                    keys, counts = np.unique(keys[may_hold(held.value, keys)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
                                                     names=["shingle", "times"])
    return run


def _places(held, lengths: list[int]):
    """Each text's number of words, and the places where a held shingle may stand with the windows around them."""
    place = pa.struct([("length", pa.int64()), ("at", pa.int64()), ("shingle", pa.int64()), ("around", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in hash_texts(batch.column(1), ALNUM):
                found = [[] for _ in range(end - begin)]
                counts = np.diff(words.begins)
                for length in lengths:
                    shingles = _shingle_keys(words, length)
                    hits = np.flatnonzero(may_hold(held.value, shingles.hashes))
                    text = np.searchsorted(shingles.begins, hits, side="right") - 1
                    whole = np.flatnonzero(counts[text] >= length)
                    hits, text = hits[whole], text[whole]
                    at = hits - shingles.begins[text]
                    offsets = np.arange(length - min(SHINGLE, length) + 1)
                    starts = at[:, None] - offsets
                    fits = (starts >= 0) & (starts + length <= counts[text][:, None])
                    first = np.where(fits, starts + words.begins[text][:, None], 0)
                    span = words.hashes[first[..., None] + np.arange(length)] if len(hits) else np.zeros((0, len(offsets), length), np.uint64)
                    around = windows(Words(span.reshape(-1), np.arange(first.size + 1) * length), length).hashes
                    around = np.where(fits, around.reshape(first.shape).view(np.int64), 0)
                    for k in range(len(hits)):
                        found[text[k]].append({"length": length, "at": int(at[k]), "shingle": int(shingles.hashes[hits[k]].view(np.int64)),
                                               "around": around[k].tolist()})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))],
                    names=["doc_id", "n_words", "places"])
    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Words of each document (doc_id, text) that stand in a window of an item (item_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurrence of any window)
    and items (ids of the items that occur, sorted), one row for each doc_id.
    Words are runs of ASCII letters and digits and all other non-ASCII
    characters, A-Z as a-z. An item of fewer than ``window`` words is one window
    of all its words; texts without words neither hit nor are hit. Rows that
    repeat a doc_id count as one document: its words are those of the longest
    row, its hits those of all rows. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    parts = saved(items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        _item_windows(window), "item_id string, window long, length long, offset long, shingle long"))
    lengths = sorted(x.length for x in parts.select("length").distinct().collect())
    held = context.broadcast(_filter(parts))
    times = (docs.select("text").mapInArrow(_count(held, lengths), "shingle long, times long")
             .groupBy("shingle").agg(F.sum("times").alias("times")))
    rarest = saved(parts.select("window", "length", "offset", "shingle").distinct().join(times, "shingle", "left")
                   .groupBy("window", "length")
                   .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("rarest"))
                   .where("rarest.times > 0").select("window", "length", "rarest.shingle", "rarest.offset"))
    held = context.broadcast(_filter(rarest))
    offered = saved(docs.select("doc_id", "text").mapInArrow(
        _places(held, lengths),
        "doc_id long, n_words long, places array<struct<length long, at long, shingle long, around array<long>>>"))
    found = (offered.select("doc_id", F.explode("places").alias("p")).select("doc_id", "p.*")
             .join(rarest.drop("length"), "shingle")
             .where(F.get("around", F.col("offset").cast("int")) == F.col("window"))
             .select("doc_id", "window", F.struct((F.col("at") - F.col("offset")).alias("begin"),
                                                  (F.col("at") - F.col("offset") + F.col("length")).alias("end")).alias("span")))
    found = saved(found.groupBy("doc_id", "window").agg(F.collect_set("span").alias("spans")))
    covered = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(so_far["reach"], span["begin"]))).alias("n"),
            F.greatest(so_far["reach"], span["end"]).alias("reach")))
    hits = found.groupBy("doc_id").agg(covered["n"].alias("n_hit"))
    named = (found.select("doc_id", "window").join(parts.select("window", "item_id").distinct(), "window")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (offered.groupBy("doc_id").agg(F.max("n_words").alias("n_words")).alias("d")
            .join(hits.alias("h"), F.expr("d.doc_id <=> h.doc_id"), "left")
            .join(named.alias("i"), F.expr("d.doc_id <=> i.doc_id"), "left")
            .select("d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words stand in benchmark items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of the documents table with the benchmark table, item ids as a digest."""
    found = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
