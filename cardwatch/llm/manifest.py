"""A Merkle manifest of a dataset: prove that a document is unchanged without the rest.

Every document is hashed to a leaf. The leaves of a source stand in doc_id order
and are hashed together in runs of ``FAN`` until one node is left; the nodes of
all sources are reduced in the same way to one root. Whoever has the root can
check a document with the few hashes beside its path.

Leaves get their places without being sorted. The ids of a source are kept as a
bitmap of 64-bit words in which only words in use are stored; a directory holds
the number of ids before each word. A document's place is the directory's entry
plus the bits before its own. Each run of a level is then an array with a slot
for each place, so a level is one aggregation and has a sixteenth of the rows of
the level below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.graph import saved
from cardwatch.operators.sampling import preceding_total

#: Nodes that are hashed together, as a power of two.
FAN_BITS = 4
FAN = 1 << FAN_BITS
#: An entry of the directory covers this many entries of the level below, as a power of two.
DIRECTORY_BITS = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for NULL."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _counted(words: DataFrame, low: int, high: int) -> DataFrame:
    """Words (tree, word, ..., n) with ``before``, the ids of the tree in words before, and ``total``, all its ids.

    A directory over the directory keeps each window small: it spans 256 entries
    at most, or all of a tree once no tree can have more.
    """
    order = Window.partitionBy("tree", "up").orderBy("word")
    inside = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if high - low < 1 << DIRECTORY_BITS:
        return (words.withColumn("up", F.lit(0)).withColumn("before", inside)
                .withColumn("total", F.sum("n").over(Window.partitionBy("tree", "up"))).drop("up"))
    numbered = words.withColumn("up", F.shiftright("word", DIRECTORY_BITS))
    above = _counted(numbered.groupBy("tree", F.col("up").alias("word")).agg(F.sum("n").alias("n")), low >> DIRECTORY_BITS, high >> DIRECTORY_BITS)
    above = above.select(F.struct("tree", F.col("word").alias("up")).alias("entry"), F.col("before").alias("above"), "total")
    return (numbered.withColumn("inside", inside).withColumn("entry", F.struct("tree", "up")).join(above, "entry")
            .withColumn("before", F.col("above") + F.col("inside")).drop("entry", "up", "above", "inside"))


def with_places(rows: DataFrame) -> DataFrame:
    """Add to rows (tree, doc_id) ``place``, the number of smaller ids in the tree, and ``n``, its distinct ids.

    Rows of a tree with the same doc_id share a place. A NULL id comes before all others.
    """
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    def shifted(ones: int) -> Column:
        return F.call_function("shiftleft", F.lit(ones).cast("long"), F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int"))

    keyed = rows.withColumn("word", F.shiftright("doc_id", 6))
    words = keyed.groupBy("tree", "word").agg(F.bit_or(shifted(1)).alias("bits")).withColumn("n", F.bit_count("bits").cast("long"))
    words = _counted(words, (low or 0) >> 6, (high or 0) >> 6).select(F.struct("tree", "word").alias("entry"), "bits", "before", "total")
    return (keyed.withColumn("entry", F.struct("tree", "word")).join(words, "entry")
            .withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1)))))
            .withColumn("n", F.col("total")).drop("entry", "word", "bits", "before", "total"))


def _rise(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees of nodes (tree, place, n, node) of at most ``most`` nodes each.

    Returns the runs of each level (tree, place, n, slots), lowest first, and
    the last node of each tree with the level that it stands on. Where several
    rows share a place, the smallest node counts.
    """
    levels, tops = [], nodes.where("n = 1").groupBy("tree").agg(F.min("node").alias("node")).withColumn("level", F.lit(0))
    while most > 1:
        slots = [F.min(F.when(F.col("place").bitwiseAND(FAN - 1) == k, F.col("node"))) for k in range(FAN)]
        runs = saved(nodes.where("n > 1").groupBy("tree", "n", F.shiftright("place", FAN_BITS).alias("run"))
                     .agg(F.array_compact(F.array(*slots)).alias("slots")).withColumnRenamed("run", "place"))
        levels.append(runs)
        nodes = runs.select("tree", "place", F.expr(f"(n + {FAN - 1}) div {FAN}").alias("n"), F.sha2(F.array_join("slots", ""), 256).alias("node"))
        tops = tops.union(nodes.where("n = 1").select("tree", "node", F.lit(len(levels))))
        most = -(-most // FAN)
    return levels, saved(tops)


def _step(slots: Column, place: Column) -> Column:
    """The hashes left and right of a place in its run, joined; no step where there is no run."""
    k = place.bitwiseAND(FAN - 1).cast("int")
    sides = F.struct(F.array_join(F.slice(slots, F.lit(1), k), "").alias("left"), F.array_join(F.slice(slots, k + 2, F.lit(FAN)), "").alias("right"))
    return F.when(slots.isNull(), F.array().cast("array<struct<left:string,right:string>>")).otherwise(F.array(sides))


def _with_path(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Nodes (tree, place, ...) with ``path``: the steps from there to the root."""
    above = runs.select(F.struct("tree", "place").alias("of"), F.col("slots").alias("beside"), "above")
    return (nodes.withColumn("of", F.struct("tree", F.shiftright("place", FAN_BITS).alias("place"))).join(above, "of")
            .withColumn("path", F.concat(_step(F.col("beside"), F.col("place")), "above")).drop("of", "beside", "above"))


def _fall(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs (tree, place, slots) with the steps above them, given those above the last node of each tree (tree, level, above)."""
    def alone(level: int) -> DataFrame:
        return tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), F.lit(None).cast("array<string>").alias("slots"), "above")

    runs = alone(len(levels))
    for level in reversed(range(len(levels))):
        runs = _with_path(levels[level], runs).select("tree", "place", "slots", F.col("path").alias("above")).union(alone(level))
    return runs


def folded(node: Column, path: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its path."""
    return F.aggregate(path, node, lambda x, step: F.sha2(F.concat(step["left"], x, step["right"]), 256))


def document_proofs(docs: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Build the manifest of documents (the columns ``COLUMNS``) and check received copies against it.

    Returns for each row doc_id, source, leaf, subroot (the last node of the
    source), root, path (for each level the hashes left and right of the own
    node, joined), folded_root and verified. These follow from the received row
    with the same doc_id; without ``received``, from the row itself, and a
    document that was not received has a NULL folded_root and is not verified.
    A NULL source is a source, and a NULL doc_id an id. Rows of one source that share
    a doc_id share a leaf, the smallest of their hashes, so rows that differ from it are not verified;
    of received rows that share a doc_id the smallest hash counts. An empty
    table has no rows and no root. Other columns are ignored.
    """
    leaves = docs.select("doc_id", F.col("source").alias("tree"), leaf_hash().alias("leaf"))
    if received is None:
        leaves = leaves.withColumn("given", F.col("leaf"))
    else:
        given = received.select(F.struct("doc_id").alias("of"), leaf_hash().alias("given")).groupBy("of").agg(F.min("given").alias("given"))
        leaves = leaves.withColumn("of", F.struct("doc_id")).join(given, "of", "left").drop("of")
    leaves = saved(with_places(saved(leaves)))
    levels, tops = _rise(leaves.select("tree", "place", "n", F.col("leaf").alias("node")), leaves.agg(F.max("n")).first()[0] or 0)

    sources = saved(preceding_total(tops, [F.col("tree").asc_nulls_first()], out="place").withColumn("place", F.col("place").cast("long")))
    count = sources.count()
    upper, top = _rise(sources.select(F.lit(0).alias("tree"), "place", F.lit(count).cast("long").alias("n"), "node"), count)
    root = F.lit((top.first() or {"node": None})["node"])
    above = _fall(upper, top.select("tree", "level", F.array().cast("array<struct<left:string,right:string>>").alias("above")))
    named = sources.select(F.lit(0).alias("tree"), "place", F.col("tree").alias("source"), "level", "node")
    tops = saved(_with_path(named, above).select(F.col("source").alias("tree"), "level", "node", F.col("path").alias("above")))

    # The last node of a source travels down with the path, so that no source's rows meet in one place.
    marked = tops.withColumn("above", F.concat("above", F.array(F.struct(F.col("node").alias("left"), F.lit(None).cast("string").alias("right")))))
    found = _with_path(leaves, _fall(levels, marked))
    path = F.slice("path", F.lit(1), F.size("path") - 1)
    return (found.select("doc_id", F.col("tree").alias("source"), "leaf", F.element_at("path", -1)["left"].alias("subroot"), root.alias("root"), path.alias("path"), "given")
            .withColumn("folded_root", folded(F.col("given"), F.col("path"))).drop("given")
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def path_hash(path: Column) -> Column:
    """SHA-256 of all hashes beside a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
