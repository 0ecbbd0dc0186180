"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct word shingles. Two documents are linked
when the Jaccard similarity of their sets reaches a threshold; linked documents
form groups, and the one with the smallest id stays.

1. Every set gets a signature of 16-bit MinHash values, split into chunks of
   ``CHUNK`` values. If two signatures differ in at most ``2 * chunks - 1``
   values, then by the pigeonhole principle some chunk differs in at most one.
   So each chunk is indexed once for each single value left out, and all such
   pairs meet under an equal key. The number of chunks follows from the
   similarity: a pair at the threshold is missed with a chance below ``MISS``.
2. Equal sets are one node. Nodes that meet under a key, directly or through
   others, form a neighbourhood.
3. Within a neighbourhood, links are confirmed on the full sets. In a large one
   all nodes are first compared with its hub, the node that most others have
   met. Those linked with the hub hang together already and need to meet only
   the others. What is left is compared in blocks of a fixed size, and a block
   reports which of its nodes hang together, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.graph import components, saved
from cardwatch.llm.words import SPACED, Words, hash_texts, mix, windows

CHUNK = 7
MISS = 1e-4
#: Nodes in one side of a block; small neighbourhoods share blocks of SHARED nodes.
BLOCK, SHARED = 512, 128


def chunks_for(similarity: float) -> int:
    """Chunks needed so that a pair at ``similarity`` escapes every chunk with a chance below MISS."""
    caught = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return max(1, int(np.ceil(np.log(MISS) / np.log(1 - min(caught, 1 - 1e-9)))))


def signatures(shingles: Words, length: int) -> np.ndarray:
    """A row of ``length`` 16-bit MinHash values for each text; texts without shingles get zeros."""
    counts = np.diff(shingles.begins)
    full = np.flatnonzero(counts)
    out = np.zeros((len(counts), length), dtype=np.uint64)
    if len(full):
        seeds = mix(np.arange(1, 2 * length + 1, dtype=np.uint64))
        for k in range(length):
            lowest = np.minimum.reduceat(shingles.hashes * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1],
                                         shingles.begins[full])
            out[full, k] = mix(lowest) & np.uint64(0xFFFF)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """Index keys of each row: every chunk with each of its values left out in turn."""
    rows, length = signature.shape
    parts = signature.reshape(rows, length // CHUNK, CHUNK)
    place = mix(np.arange(1, length + 1, dtype=np.uint64)).reshape(1, -1, CHUNK)
    terms = mix(parts + (place & ~np.uint64(0xFFFF)))
    return mix(terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms + place).reshape(rows, length)


def _distinct(words: Words, size: int) -> Words:
    """The distinct shingles of each text, sorted."""
    shingles = windows(words, size)
    sets = [np.unique(shingles.hashes[a:b]) for a, b in zip(shingles.begins[:-1], shingles.begins[1:], strict=True)]
    return Words(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])]))


def _nodes(sets: Words) -> np.ndarray:
    """One hash for each set of shingles, whatever their order."""
    total = np.zeros(len(sets.hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(sets.hashes + np.uint64(1)), out=total[1:])
    return mix(total[sets.begins[1:]] - total[sets.begins[:-1]] + np.diff(sets.begins).astype(np.uint64)).view(np.int64)


def _describe(shingle: int, chunks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in hash_texts(batch.column(1), SPACED):
                sets = _distinct(words, shingle)
                counts = np.diff(sets.begins)
                keys = chunk_keys(signatures(sets, chunks * CHUNK)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(counts, pa.int64()),
                     pa.array(_nodes(sets), pa.int64(), mask=counts == 0),
                     pa.ListArray.from_arrays(pa.array(np.arange(end - begin + 1) * keys.shape[1], pa.int32()),
                                              pa.array(keys.ravel()))],
                    names=["doc_id", "n_shingles", "node", "keys"])
    return run


def _sets(shingle: int):
    """Sets of the texts that have the node named beside them; another text under the same doc_id gives no row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in hash_texts(batch.column(1), SPACED):
                sets = _distinct(words, shingle)
                node = batch.column(0).slice(begin, end - begin)
                found = pa.RecordBatch.from_arrays(
                    [node, pa.ListArray.from_arrays(pa.array(sets.begins, pa.int32()), pa.array(sets.hashes.view(np.int64)))],
                    names=["node", "shingles"])
                yield found.filter(pa.array(node.to_numpy(zero_copy_only=False) == _nodes(sets)))
    return run


def linked_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set of its group, where sets at ``percent`` or more are linked."""
    sizes = np.array([len(x) for x in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    times = np.bincount(column)
    rank = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    row, column = row[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _confirm(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        nodes = block["node"].to_numpy()
        label = linked_in_block([np.asarray(x) for x in block["shingles"]], percent)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]})
    return run


def _blocks(neighbourhoods: DataFrame) -> DataFrame:
    """(node, block): two nodes of a neighbourhood share a block, unless both are ``settled``; no block outgrows its bound.

    Settled nodes of one neighbourhood are known to hang together, so they need
    to meet only the others.
    """
    sizes = neighbourhoods.groupBy("component").agg(F.count("*").alias("size"), F.count_if(~F.col("settled")).alias("open"))
    shared = neighbourhoods.join(sizes, "component").where("open > 0")
    few = shared.where(F.col("size") <= SHARED)
    bins = few.count() // SHARED + 1
    parts, rest = F.ceil(F.col("open") / BLOCK), F.ceil((F.col("size") - F.col("open")) / BLOCK)
    mine = F.when(F.col("settled"), parts + F.pmod(F.xxhash64("node"), rest)).otherwise(F.pmod(F.xxhash64("node"), parts))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("settled"), parts).otherwise(parts + rest) - 1)
    return few.select("node", F.struct(F.pmod(F.xxhash64("component"), F.lit(bins)).alias("of"),
                                       F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high")).alias("block")).union(
        shared.where(F.col("size") > SHARED)
        .select("node", "component", mine.alias("mine"), F.explode(others).alias("other"))
        .select("node", F.struct(F.col("component").alias("of"), F.least("mine", "other").alias("low"),
                                 F.greatest("mine", "other").alias("high")).alias("block")))


def _linked_to_hub(sets: DataFrame, neighbourhoods: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of the nodes in large neighbourhoods to the node b there that most others have met."""
    parts = neighbourhoods.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > SHARED).select(
        "component", F.ceil(F.col("size") / BLOCK).alias("parts"))
    large = neighbourhoods.join(parts, "component")
    meetings = met.groupBy("b").agg(F.count("*").alias("times"))
    hubs = (large.join(meetings, F.col("node") == F.col("b")).groupBy("component", "parts")
            .agg(F.max_by("b", F.struct("times", "b")).alias("hub")))
    # One copy of the hub's set for each part of its neighbourhood, so that no task gets a whole large one.
    hub_sets = (hubs.join(sets.toDF("hub", "hub_shingles"), "hub")
                .select("component", "hub", "hub_shingles", F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part")))
    members = large.select("node", "component", (F.pmod(F.xxhash64("node"), "parts") + 1).alias("part"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (sets.join(members, "node").join(hub_sets, ["component", "part"])
            .where(100 * common >= percent * (F.size("shingles") + F.size("hub_shingles") - common))
            .select(F.col("node").alias("a"), F.col("hub").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept (doc_id is that smallest id), one row for each input row. Words are
    runs of non-blank characters, A-Z as a-z; a text with fewer than ``shingle``
    words has one shingle, all its words. Texts that are NULL, empty or blank
    have no shingles and are linked with nothing. Rows that repeat a doc_id are
    all returned and count as one document in their group; a NULL doc_id is
    never the smallest unless its group has no other, and is not kept. Other
    columns are ignored.
    """
    text = docs.select("doc_id", "text").alias("text")
    described = saved(text.mapInArrow(
        _describe(shingle, chunks_for(percent / 100)),
        "doc_id long, n_shingles long, node long, keys array<long>"))
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    least = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    met = saved(keyed.join(least, "key").where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())
    neighbourhoods = saved(components(met))

    chosen = (described.where("node IS NOT NULL").join(neighbourhoods.select("node"), "node", "left_semi")
              .groupBy("node").agg(F.min("doc_id").alias("doc_id")).alias("chosen"))
    sets = saved(text.join(chosen, F.expr("text.doc_id <=> chosen.doc_id")).select("node", "text")
                 .mapInArrow(_sets(shingle), "node long, shingles array<long>").dropDuplicates(["node"]))
    to_hub = saved(_linked_to_hub(sets, neighbourhoods, met, percent))
    settled = to_hub.select(F.col("a").alias("node"), F.lit(True).alias("settled"))
    rest = neighbourhoods.join(settled, "node", "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    links = to_hub.union(sets.join(_blocks(rest), "node").groupBy("block")
                         .applyInPandas(_confirm(percent), "a long, b long"))
    groups = components(links)

    grouped = described.drop("keys").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return grouped.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("first_id", "doc_id"), F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=85)
