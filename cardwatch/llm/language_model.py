"""Score texts with a word-pair language model that is kept in a filter.

Counts of words and word pairs are gathered over all training texts. All of them
go into a log-frequency Bloom filter: an n-gram that occurs at least 1, 2, 3, 4,
6, 8, 12, ... times is a member once for each of these levels, so probing for
higher and higher levels until one misses gives its count, rounded down. Together
with exact counts of the most frequent words it yields

    P(word | previous) = w * count(pair) / count(previous) + (1 - w) * P(word)

where w is fitted on all training texts with each pair's own occurrence taken out.
As pairs are rounded down and the word before them is not, the shares of all
words after it add up to at most 1, false positives of the filter apart.

The filter is sent to every worker. One that is too large for that is split by
the n-grams' hashes; then the distinct n-grams of each slice of texts travel to
the parts that hold them, and their levels come back. Texts are read equally
often either way.

The plain word score beside it uses exact counts for every word: frequent words
are looked up in the table that the workers have, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bloom import key_bits, may_hold
from cardwatch.llm.graph import saved
from cardwatch.llm.words import SPACED, Words, hash_texts, mix
from cardwatch.session import run_dir

#: Words with exact counts on every worker (16 MB), and the largest part of the filter: 2^25 words of 64 bits (256 MB).
FREQUENT, LARGEST = 1 << 20, 25
#: Filter bits for each member, and levels of the counts.
BITS, STEPS = 12, 80
END, BEGIN = np.uint64(0x656E64), np.uint64(0x626567)
#: Turns an n-gram's hash into its member for each level.
_STEP = mix(np.arange(1, STEPS + 1, dtype=np.uint64))
#: The least count of each level, from 0: 0, 1, 2, 3, 4, 6, 8, 12, ...
_LEAST = np.array([0, 1, *((2 + k % 2) << k // 2 for k in range(STEPS))], dtype=float)
#: Bits of a hash from this one on tell the part of the filter; those below find the place in it.
_PART = 44
#: Power of two of the words in a block, in which the filter is made and fetched (128 KB, or all of a small filter).
_BLOCK = 14


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where texts begin."""
    return np.insert(words.hashes, words.begins[1:], END), words.begins + np.arange(len(words.begins))


def pairs_of(own: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before."""
    before = np.roll(own, 1)
    before[begins[:-1]] = BEGIN
    return mix(mix(before) + own)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in hash_texts(batch.column(0), SPACED):
            own, begins = tokens(words)
            for size, keys in enumerate((own, pairs_of(own, begins)), 1):
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), size, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
                                                 names=["size", "gram", "n"])


class Model(NamedTuple):
    """Numbers of tokens, distinct ones and texts, sorted hashes and counts of the frequent words, folder, size and number of the filter's parts, and the weight of pairs."""

    total: int
    distinct: int
    texts: int
    frequent: np.ndarray
    counts: np.ndarray
    folder: str
    word_bits: int
    parts: int
    weight: float

    def known(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens are frequent words, and their exact counts (0 for others)."""
        if not len(self.frequent):
            return np.zeros(len(own), dtype=bool), np.zeros(len(own))
        at = np.minimum(np.searchsorted(self.frequent, own), len(self.frequent) - 1)
        hit = self.frequent[at] == own
        return hit, np.where(hit, self.counts[at], 0)


class Tokens(NamedTuple):
    """Tokens of some texts: hashes, where texts begin, which are frequent words, exact counts of those, and the levels that word and pair reach."""

    own: np.ndarray
    begins: np.ndarray
    hit: np.ndarray
    counts: np.ndarray
    steps: np.ndarray

    def shares(self, model: Model, seen: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The pair's and the word's share of each token's probability; ``seen`` occurrences are taken out.

        After a word that training never saw, the pair's share is that of the word.
        """
        words, pairs = self.steps
        before = np.roll(np.where(self.hit, self.counts, np.where(words, _LEAST[words + 1] - 1, 0)), 1)
        before[self.begins[:-1]] = model.texts
        before = np.maximum(before - seen, 0)
        word = (np.where(self.hit, self.counts, _LEAST[words]) + 0.5) / (model.total + 0.5 * (model.distinct + 1))
        return np.where(before, np.clip(_LEAST[pairs] - seen, 0, before) / np.maximum(before, 1), word), word


def _fill(word_bits: int):
    """Make the blocks of the filter that members (block, key) belong to."""
    size = 1 << min(_BLOCK, word_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            own, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            order = np.argsort(own, kind="stable")
            own, keys = own[order], keys[order]
            words, bits = (keys & np.uint64(size - 1)).astype(np.int64), key_bits(keys, word_bits)
            cuts = [*np.flatnonzero(np.diff(own, prepend=-1)), len(own)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                np.bitwise_or.at(blocks.setdefault(int(own[a]), np.zeros(size, np.uint64)), words[a:b], bits[a:b])
        for block, held in blocks.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([held.tobytes()], pa.binary())], names=["block", "words"])
    return run


class Filter:
    """A part of the filter, put together from its blocks."""

    def __init__(self, word_bits: int) -> None:
        self.blocks = np.zeros(1 << word_bits, np.uint64).reshape(-1, 1 << min(_BLOCK, word_bits))

    def add(self, block: int, words: pa.Buffer) -> None:
        self.blocks[block % len(self.blocks)] |= np.frombuffer(words, np.uint64)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """How many levels each n-gram reaches."""
        held, steps, at = self.blocks.ravel(), np.zeros(len(grams), np.uint8), np.arange(len(grams))
        for step in range(STEPS):
            at = at[may_hold(held, grams[at] ^ _STEP[step])]
            if not len(at):
                break
            steps[at] = step + 1
        return steps


def _asked(model: Model, own: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens are frequent words, their counts, and the n-grams to look up: all other words, then all pairs."""
    hit, counts = model.known(own)
    return hit, counts, np.concatenate([own[~hit], pairs_of(own, begins)])


def _answered(own: np.ndarray, begins: np.ndarray, hit: np.ndarray, counts: np.ndarray, levels: np.ndarray) -> Tokens:
    steps = np.zeros((2, len(own)), np.uint8)
    steps[0, ~hit], steps[1] = np.split(levels, [len(levels) - len(own)])
    return Tokens(own, begins, hit, counts, steps)


def _look_up(shared, use):
    """Look all n-grams up in the one filter that every worker has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held = shared.value
        for batch in batches:
            for begin, end, words in hash_texts(batch.column(1), SPACED):
                own, begins = tokens(words)
                hit, counts, grams = _asked(model, own, begins)
                yield use(model, batch.column(0).slice(begin, end - begin), _answered(own, begins, hit, counts, held.levels(grams)))
    return run


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each slice of texts, in one row."""
    for batch in batches:
        for begin, end, words in hash_texts(batch.column(1), SPACED):
            own, begins = tokens(words)
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).slice(begin, end - begin).to_pylist()], pa.list_(pa.int64())),
                                              pa.array([begins.astype(np.int64).tobytes()], pa.binary()), pa.array([own.tobytes()], pa.binary())],
                                             names=["doc_ids", "begins", "own"])


def _by_part(model: Model, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in order of their parts, where each part begins, and the place of every n-gram among them."""
    grams, place = np.unique(grams, return_inverse=True)
    part = (grams >> np.uint64(_PART)) & np.uint64(model.parts - 1)
    order = np.argsort(part, kind="stable")
    return grams[order], np.searchsorted(part[order], np.arange(model.parts + 1)), np.argsort(order)[place]


def _read_slice(begins: pa.Scalar, own: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(begins.as_buffer(), np.int64)


def _ask(shared):
    """The distinct n-grams of slices (slice, begins, own) for each part of the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for number, *tokens_of in zip(*batch.columns, strict=True):
                grams, cuts, _ = _by_part(model, _asked(model, *_read_slice(*tokens_of))[2])
                parts = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), pa.array([number.as_py()] * len(parts), pa.int64()), pa.array([None] * len(parts), pa.int64()),
                     pa.array([grams[cuts[k]:cuts[k + 1]].tobytes() for k in parts], pa.binary())], names=["part", "slice", "block", "words"])
    return run


def _answer(word_bits: int):
    """Levels of the n-grams that slices ask for; the blocks of each part come before its questions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = now = None
        for batch in batches:
            for part, number, block, words in zip(*batch.columns, strict=True):
                if part != now:
                    held, now = None, part
                    held = Filter(word_bits)
                if block.is_valid:
                    held.add(block.as_py(), words.as_buffer())
                else:
                    levels = held.levels(np.frombuffer(words.as_buffer(), np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array([number.as_py()]), pa.array([levels.tobytes()], pa.binary())],
                                                     names=["part", "slice", "levels"])
    return run


def _use_answers(shared, use):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for doc_ids, begins, own, answers in zip(*batch.columns, strict=True):
                own, begins = _read_slice(begins, own)
                hit, counts, grams = _asked(model, own, begins)
                levels = np.frombuffer(b"".join(x["levels"] for x in answers.as_py()), np.uint8)
                yield use(model, doc_ids.values, _answered(own, begins, hit, counts, levels[_by_part(model, grams)[2]]))
    return run


def _looked_up(docs: DataFrame, model: Model, use, schema: str) -> DataFrame:
    """What ``use`` makes of documents (doc_id, text) and the levels that each token's word and pair reach, with a number for each row.

    The texts are read once, however many parts the filter has, and no worker
    holds more than one part at a time.
    """
    spark = docs.sparkSession
    rows, blocks = docs.select("doc_id", "text"), spark.read.parquet(model.folder).select("part", "block", "words")
    if model.parts == 1:
        held = Filter(model.word_bits)
        for block, words in zip(*blocks.select("block", "words").toArrow().columns, strict=True):
            held.add(block.as_py(), words.as_buffer())
        shared = spark.sparkContext.broadcast((model, held))
        found = rows.mapInArrow(_look_up(shared, use), schema)
    else:
        shared = spark.sparkContext.broadcast(model)
        slices = saved(rows.mapInArrow(_slices, "doc_ids array<long>, begins binary, own binary").withColumn("slice", F.monotonically_increasing_id()))
        asked = slices.select("slice", "begins", "own").mapInArrow(_ask(shared), "part int, slice long, block long, words binary")
        answers = (blocks.select("part", F.lit(None).cast("long").alias("slice"), "block", "words").unionByName(asked)
                   .repartition(2 * model.parts, "part").sortWithinPartitions("part", F.col("slice").asc_nulls_first())
                   .mapInArrow(_answer(model.word_bits), "part int, slice long, levels binary")
                   .groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("part", "levels"))).alias("answers")))
        found = slices.join(answers, "slice").select("doc_ids", "begins", "own", "answers").mapInArrow(_use_answers(shared, use), schema)
    found = saved(found.withColumn("row", F.monotonically_increasing_id()))
    shared.unpersist()
    return found


def _ratios(model: Model, doc_ids: pa.Array, found: Tokens) -> pa.RecordBatch:
    """How many times the word's share the pair's is, with each token's own occurrence taken out: values above 0, and the number of zeros."""
    pair, word = found.shares(model, seen=1)
    ratios = (pair / word)[pair > 0].astype(np.float32)
    return pa.RecordBatch.from_arrays([pa.array([ratios.tobytes()], pa.binary()), pa.array([len(pair) - len(ratios)], pa.int64())], names=["ratios", "zeros"])


def _slopes(weight: float):
    """First and negative second derivative, by the weight, of the log probability of tokens (ratios, zeros)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slope = bend = 0.0
            for ratios, zeros in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                gain = np.frombuffer(ratios.as_buffer(), np.float32).astype(float) - 1
                gain /= 1 + weight * gain
                slope += gain.sum() - zeros / (1 - weight)
                bend += gain @ gain + zeros / (1 - weight) ** 2
            yield pa.RecordBatch.from_arrays([pa.array([slope]), pa.array([bend])], names=["slope", "bend"])
    return run


def _fitted(ratios: DataFrame) -> float:
    """The weight of pairs, from 0.0001 to 0.9, that makes all tokens together most probable (0.1 if there are none)."""
    low, high, weight = 1e-4, 0.9, 0.1
    for _ in range(30):
        slope, bend = ratios.select("ratios", "zeros").mapInArrow(_slopes(weight), "slope double, bend double").agg(F.sum("slope"), F.sum("bend")).first()
        if not bend:
            break
        low, high = (weight, high) if slope > 0 else (low, weight)
        before, weight = weight, weight + slope / bend
        if not low < weight < high:
            weight = (low + high) / 2
        if abs(weight - before) < 1e-5:
            break
    return float(weight)


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Count all words and pairs of texts (text); return the model and the table of words (gram, n)."""
    spark = texts.sparkSession
    path = run_dir(spark, "ngrams")
    (texts.select("text").mapInArrow(_count, "size int, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n"))
     .write.parquet(path))
    grams = spark.read.parquet(path)
    words = grams.where("size = 1").select("gram", "n")
    total, distinct, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                                      F.coalesce(F.sum(F.when(F.col("gram") == int(END), F.col("n"))), F.lit(0))).first()
    frequent = words.orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    keys = frequent["gram"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)

    # Words more frequent than the last one in the table need no place in the filter.
    least = int(frequent["n"].to_numpy().min(initial=np.iinfo(np.int64).max))
    grams = grams.where((F.col("size") == 2) | (F.col("n") <= least))
    half = F.greatest(F.floor(F.log2("n") + 1e-12).cast("int") - 1, F.lit(0))
    steps = (2 * half + F.call_function("shiftright", F.col("n"), half)).cast("int")
    entries = grams.agg(F.sum(steps)).first()[0] or 1
    size = max(10, (int(entries) * BITS // 64).bit_length())
    word_bits = min(LARGEST, size)
    parts = 1 << (size - word_bits)
    members = grams.select("gram", F.explode(F.slice(F.lit(_STEP.view(np.int64).tolist()), 1, steps)).alias("step"))
    key, part = F.col("gram").bitwiseXOR(F.col("step")), F.shiftrightunsigned("gram", _PART).bitwiseAND(parts - 1)
    block = min(_BLOCK, word_bits)
    place = F.shiftleft(part, word_bits - block).bitwiseOR(F.shiftright(key.bitwiseAND((1 << word_bits) - 1), block))
    folder = run_dir(spark, "ngram_filter")
    (members.select(place.alias("block"), key.alias("key")).repartition("block").mapInArrow(_fill(word_bits), "block long, words binary")
     .withColumn("part", F.shiftright("block", word_bits - block)).write.partitionBy("part").parquet(folder))
    model = Model(int(total), int(distinct), int(ends), keys[order], frequent["n"].to_numpy()[order].astype(float), folder, word_bits, parts, 0.1)

    ratios = _looked_up(texts.select(F.lit(None).cast("long").alias("doc_id"), "text"), model, _ratios, "ratios binary, zeros long")
    return model._replace(weight=_fitted(ratios)), words


def _score(model: Model, doc_ids: pa.Array, found: Tokens) -> pa.RecordBatch:
    floor = model.total + 0.5 * (model.distinct + 1)
    own, begins, hit, counts, _ = found
    pair, word = found.shares(model)
    add = lambda values: np.add.reduceat(values, begins[:-1])
    rare = np.concatenate([[0], np.cumsum(~hit)])[begins]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(begins), pa.int64()), pa.array(add(hit.astype(np.int64))),
         pa.array(add(np.where(hit, np.log10((counts + 0.5) / floor), 0.0))),
         pa.array(add(np.log10(model.weight * pair + (1 - model.weight) * word))),
         pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(own[~hit].view(np.int64)))],
        names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])


def score_texts(docs: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """Log10 probability of each text of documents (doc_id, text), one row for each row.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in
    training), base_score (words alone, exact counts) and score (the model). A
    NULL or empty text is its end alone. Other columns are ignored.
    """
    found = _looked_up(docs, model, _score, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    n = F.coalesce("n", F.lit(0))
    rare = (found.select("row", F.explode("rare").alias("gram")).join(words, "gram", "left").groupBy("row")
            .agg(F.count("n").alias("more_known"), F.sum(F.log10((n + 0.5) / (model.total + 0.5 * (model.distinct + 1)))).alias("more_score")))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score")


def held_out() -> Column:
    """A fifth of all documents, by a checksum of doc_id, that the model does not count."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents table with a model of the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model, words = fit(docs.where(~held_out()))
    return score_texts(docs, model, words).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
