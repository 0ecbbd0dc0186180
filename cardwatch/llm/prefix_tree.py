"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share a node for each of them. The
tree tells how much of a corpus is repeated context, and how many words training
or serving saves that handles each shared beginning once.

A conversation is reduced to its path, one 128-bit hash for each turn. Paths are
range-partitioned and sorted, so the members of a node stand side by side. Only
nodes on a path where one range ends and the next begins can have members in
several ranges. These few form a skeleton that every task knows. A task finishes
all other nodes of its range in one pass and returns partial sums for those of
the skeleton, which are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.graph import saved

#: Bytes of a turn's hash in a path.
TURN = 16
#: Ids that a piece of a long list of conversations holds.
PIECE = 8192
_NONE = hashlib.sha256(b"").hexdigest()
_SCHEMA = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string()), ("piece", pa.int64())])
_COLUMNS = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
            "n_children long, n_leaves long, saved_tokens long, ends string, piece long")


class Edges(NamedTuple):
    """What the first path of a range shares with the range before, and the last with the range after; None where there is none."""

    before: bytes | None
    after: bytes | None


class _Node:
    """A node with what is known of it so far in one range; sums cover finished nodes below."""

    __slots__ = ("children", "depth", "ends", "finished", "inner", "key", "least", "leaves", "n", "open", "pieces", "prefix", "saved", "starts", "words")

    def __init__(self, depth: int, prefix: bytes | None, words: int, edges: Edges):
        self.depth, self.prefix, self.words = depth, prefix, words
        self.n = self.children = self.leaves = self.saved = self.pieces = 0
        self.least, self.inner, self.ends, self.finished = None, False, [], []
        self.starts, self.open = True, False
        if prefix is not None:
            self.key = hashlib.blake2b(prefix, digest_size=TURN).digest()
            self.starts = edges.before is None or not edges.before.startswith(prefix)
            self.open = edges.after is not None and edges.after.startswith(prefix)


class _Range:
    """Passes once over the sorted conversations of a range and collects rows of ``_SCHEMA``."""

    def __init__(self, shard: int, edges: Edges):
        self.shard, self.edges, self.stack, self.path, self.rows = shard, edges, [], b"", []

    def add(self, conv_id: int, path: bytes, words: list[int]) -> None:
        stack, shared = self.stack, 0
        if stack:
            while shared < min(len(path), len(self.path)) and path[shared:shared + TURN] == self.path[shared:shared + TURN]:
                shared += TURN
            self.close(shared // TURN + 1)
        else:
            stack.append(_Node(0, b"", 0, self.edges))
        for depth in range(len(stack), len(path) // TURN + 1):
            prefix = None
            if stack[-1].prefix is not None:
                prefix = path[:depth * TURN]
                if not any(edge is not None and edge.startswith(prefix) for edge in self.edges):
                    prefix = None
            stack.append(_Node(depth, prefix, words[depth - 1], self.edges))
        node, self.path = stack[-1], path
        node.n += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        node.ends.append(str(conv_id))
        if node.prefix is not None and len(node.ends) >= PIECE:
            self.part(node)

    def close(self, depth: int) -> None:
        """Finish the open nodes from ``depth`` on."""
        while len(self.stack) > depth:
            node = self.stack.pop()
            node.leaves += not node.inner and not node.open
            node.saved += (node.n - node.starts) * node.words
            if self.stack:
                parent = self.stack[-1]
                parent.n += node.n
                parent.least = node.least if parent.least is None else min(parent.least, node.least)
                parent.children += node.starts
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.inner = True
            self.rows += [(*row[:4], node.least, *row[5:]) for row in node.finished]
            if node.prefix is not None:
                self.part(node, node.n, node.children, node.leaves, node.saved)
                continue
            ends = hashlib.sha256(",".join(node.ends).encode()).hexdigest() if node.ends else _NONE
            row = (None, parent.key if parent.prefix is not None else None, node.depth, node.least, None, node.n, node.children, node.leaves, node.saved, ends, None)
            (self.rows if parent.prefix is not None else parent.finished).append(row)

    def part(self, node: _Node, *sums: int) -> None:
        """A row that adds to a node of the skeleton: sums, and ids of conversations that end there."""
        parent = self.stack[node.depth - 1].key if node.depth else None
        self.rows.append((node.key, parent, node.depth, node.least, None, *(sums or (0, 0, 0, 0)), ",".join(node.ends) or None, (self.shard << 32) + node.pieces))
        node.pieces += 1
        node.ends = []


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _SCHEMA.types, strict=True)], schema=_SCHEMA)


def _scan(edges):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            shard, conv_ids, paths, words = (x.to_pylist() for x in batch.columns)
            if shard and own is None:
                own = _Range(shard[0], edges.value[shard[0]])
            for row in zip(conv_ids, paths, words, strict=True):
                own.add(*row)
            if own and own.rows:
                yield _batch(own.rows)
                own.rows = []
        if own:
            own.close(0)
            yield _batch(own.rows)
    return run


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces (key, ends) of each key, joined by commas; pieces of a key follow each other."""
    key, state = None, None
    for batch in batches:
        for new, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if new != key:
                if state:
                    yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends"])
                key, state = new, hashlib.sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): a hash and a number of words for each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull(), "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("hash"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    paths = (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.words").alias("words")))
    if conversations is None:
        return paths
    known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return known.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("words", F.array().cast("array<int>")).alias("words"))


def _edges(shards: DataFrame) -> dict[int, Edges]:
    """For each range what it shares with its neighbours: at most a path for each end of a range."""
    ends = [tuple(x) for x in shards.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()]
    shared = [commonprefix([bytes(a[2]), bytes(b[1])]) for a, b in zip(ends, ends[1:])]
    shared = [None, *(x[:len(x) // TURN * TURN] for x in shared), None]
    return {row[0]: Edges(*pair) for row, pair in zip(ends, zip(shared, shared[1:]))}


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of conversations (conv_id, turn, role, text), the root without turns included.

    Returns for each node conv_id (the smallest of its members, the
    conversations that begin with it), depth, parent_conv_id (that of the node
    above; NULL for the root), n_convs (members), n_children, n_leaves (nodes
    without children in its subtree, itself included), saved_tokens (over the
    subtree, the words of each node's last turn once for each member but the
    first) and ends_sha256 (hash of the comma-joined ids, in ascending order, of
    members that end there).

    Turns follow ``turn``, NULL first; those with equal numbers follow their
    content, so that repeated rows are repeated turns. A NULL role or text
    counts as empty. Turns without a conv_id belong to no conversation.
    ``conversations`` (conv_id) names all conversations where some may have no
    turns. No conversations have no nodes. Other columns are ignored. The turn
    hashes of one conversation must fit a task, its texts need not.
    """
    paths = saved(conversation_paths(turns, conversations))
    shards = saved(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .select(F.spark_partition_id().alias("shard"), "conv_id", "path", "words"))
    edges = turns.sparkSession.sparkContext.broadcast(_edges(shards))
    nodes = saved(shards.mapInArrow(_scan(edges), _COLUMNS))

    parts = nodes.where("key IS NOT NULL")
    sums = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    lists = (parts.where("ends IS NOT NULL").select("key", "ends", "piece").repartition("key").sortWithinPartitions("key", "piece")
             .select("key", "ends").mapInArrow(_hash_lists, "key binary, ends string"))
    skeleton = saved(sums.join(lists, "key", "left").withColumn("ends", F.coalesce("ends", F.lit(_NONE))))

    # The skeleton has at most one path for each border between ranges.
    above = F.broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    columns = ["parent_key", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    found = nodes.where("key IS NULL").select(*columns, "parent_conv_id").union(skeleton.select(*columns, F.lit(None).cast("long")))
    return found.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.col("ends").alias("ends_sha256"))
