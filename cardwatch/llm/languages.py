"""Tell the languages of a text word by word, also where it switches between them.

A linear-chain conditional random field labels every word. What speaks for a
language are a word's affixes, its letter groups and whether it is one of the
frequent words; learned transitions say how rarely a text switches. The
forward-backward algorithm turns both into a probability of each language for
each word, given the whole text. A text's language is the one with the most words.

Only whole texts are labelled, so training texts are cut into runs of words and
shuffled: that gives chains that switch, with a known language for every word.

All words of many texts are handled at once with numpy. They form one chain that
begins anew at each text and is cut into blocks: the blocks are first reduced to
one matrix each, which makes the state at every block's border known, and are
then all run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts of each language that the model learns from, about, and their largest size in bytes.
LEARNED, LONGEST = 500, 1 << 16
#: Buckets for the weights of affixes and letter groups, and frequent words that have weights of their own.
BUCKETS, LEXICON = 1 << 16, 4096
#: Words in a run of one language, in a training step, and passes over the training texts.
RUN, STEP, PASSES = (3, 40), 8192, 3
SLICE_BYTES = 1 << 20
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


class Text(NamedTuple):
    """Words of some texts: where each begins and ends in the bytes, and the first word of each text (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray


def read_words(texts: list[bytes]) -> Text:
    """Words are runs of letters; every non-ASCII character counts as one."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n\n\n\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_LETTER[data].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    offsets = np.cumsum([1, *(len(x) + 1 for x in texts)])
    return Text(data, starts, ends, np.searchsorted(starts, offsets))


def _bucket(values: np.ndarray, kind: int) -> np.ndarray:
    """Buckets from 1 on; 0 has no weight."""
    spread = (values + np.uint32(kind * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    spread ^= spread >> np.uint32(15)
    return ((spread * np.uint32(0xC2B2AE35)) >> np.uint32(16)).astype(np.int32) % (BUCKETS - 1) + 1


class Features(NamedTuple):
    """Buckets of each word's affixes, those of all letter groups with the word of each, and each word's key."""

    affixes: list[np.ndarray]
    groups: np.ndarray
    word: np.ndarray
    keys: np.ndarray


def describe(text: Text) -> Features:
    """Affixes of two to four bytes, all groups of three bytes, and a key from the ends and the length of the word."""
    data, starts, ends, _ = text
    four = data[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        four |= data[k:len(data) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    sizes = ends - starts
    affixes = []
    for k in (2, 3, 4):
        affixes.append(np.where(sizes >= k, _bucket(four[starts] & _MASKS[k], k), 0))
        affixes.append(np.where(sizes >= k, _bucket(four[np.maximum(ends - k, 0)] & _MASKS[k], k + 4), 0))
    inside = np.maximum(sizes - 2, 0)
    word = np.repeat(np.arange(len(starts)), inside)
    at = np.arange(len(word)) + np.repeat(starts - np.cumsum(inside) + inside, inside)
    short = np.minimum(sizes, 4)
    keys = (four[starts] & _MASKS[short]).astype(np.uint64) | (four[ends - short] & _MASKS[short]).astype(np.uint64) << np.uint64(32)
    return Features(affixes, _bucket(four[at] & _MASKS[3], 1), word, keys * np.uint64(2 * 0x9E3779B97F4A7C15 + 1 & 0xFFFFFFFFFFFFFFFF) + sizes.astype(np.uint64))


class Model(NamedTuple):
    """Languages; weights of buckets, then of frequent words (sorted keys); and of a switch from one language to another."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    switches: np.ndarray

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """Rows of the weights for words of the lexicon, 0 for others."""
        if not len(self.lexicon):
            return np.zeros(len(keys), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, keys), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == keys, at + BUCKETS, 0)

    def evidence(self, found: Features) -> np.ndarray:
        """How much each word alone speaks for each language, as a factor."""
        rows = [*found.affixes, self.frequent(found.keys)]
        out = np.empty((len(found.keys), len(self.languages)))
        for k, column in enumerate(self.weights.T):
            out[:, k] = np.bincount(found.word, column[found.groups], len(found.keys))
            for row in rows:
                out[:, k] += column[row]
        return np.exp(out - out.max(axis=1, keepdims=True)) + 1e-12


def _scaled(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def forward_backward(evidence: np.ndarray, first: np.ndarray, switches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how likely each language is from the words up to it, and what the words after it say of it.

    ``first`` marks the first word of each text, where all languages are alike.
    """
    n, size = evidence.shape
    width = int(n**0.5) + 1
    blocks = -(-n // width)
    padded = np.ones((blocks * width, size))
    padded[:n] = evidence
    begins = np.ones(blocks * width, dtype=bool)
    begins[:n] = first
    padded, begins = padded.reshape(blocks, width, size), begins.reshape(blocks, width)
    step = np.exp(switches)

    whole = np.tile(np.eye(size), (blocks, 1, 1))
    for k in range(width):
        after = (whole.reshape(-1, size) @ step).reshape(whole.shape)
        new = np.flatnonzero(begins[:, k])
        if len(new):
            after[new] = whole[new].sum(axis=2, keepdims=True)
        after *= padded[:, k, None, :]
        whole = after
        if k % 8 == 7:
            whole /= whole.max(axis=(1, 2), keepdims=True)
    before, after = np.full((blocks, size), 1 / size), np.full((blocks, size), 1 / size)
    for k in range(blocks - 1):
        before[k + 1] = _scaled(before[k] @ whole[k] + 1e-300)
        after[-k - 2] = _scaled(whole[-k - 1] @ after[-k - 1] + 1e-300)

    ahead, back = np.empty_like(padded), np.empty_like(padded)
    for k in range(width):
        before = _scaled(np.where(begins[:, k, None], 1.0, before @ step) * padded[:, k])
        ahead[:, k] = before
        back[:, -k - 1] = after
        after = after * padded[:, -k - 1]
        after = _scaled(np.where(begins[:, -k - 1, None], 1.0, after @ step.T))
    return ahead.reshape(-1, size)[:n], back.reshape(-1, size)[:n]


def _runs(texts: list[bytes], labels: list[int], rng: np.random.Generator) -> Iterator[tuple[list[bytes], list[int]]]:
    """All texts cut into runs of words, in random order, in groups of about STEP words."""
    runs = []
    for text, label in zip(texts, labels, strict=True):
        words, at = text.split(), 0
        for size in rng.integers(*RUN, len(words) // RUN[0] + 1).tolist():
            if at >= len(words):
                break
            runs.append((b" ".join(words[at:at + size]), label))
            at += size
    order, count = rng.permutation(len(runs)).tolist(), max(1, STEP * 2 // sum(RUN))
    for low in range(0, len(order), count):
        yield tuple(zip(*(runs[k] for k in order[low:low + count]), strict=True))


def learn(texts: list[bytes], labels: list[str]) -> Model:
    """Fit a model to texts in small letters and their languages by gradient steps on the likelihood of every word's language."""
    languages = sorted(set(labels))
    keys, counts = np.unique(describe(read_words(texts)).keys, return_counts=True)
    lexicon = np.sort(keys[np.argsort(-counts, kind="stable")[:LEXICON]])
    size = len(languages)
    model = Model(languages, np.zeros((BUCKETS + LEXICON, size)), lexicon, np.zeros((size, size)))
    slopes, turns, rng = np.full_like(model.weights, 1e-2), np.full_like(model.switches, 1e-2), np.random.default_rng(1)
    numbers = [languages.index(x) for x in labels]
    for runs, known in (x for _ in range(PASSES) for x in _runs(texts, numbers, rng)):
        text = read_words(list(runs))
        if not len(text.starts):
            continue
        found = describe(text)
        truth = np.repeat(known, np.diff(text.begins))
        evidence, first = model.evidence(found), np.arange(len(truth)) == 0
        ahead, back = forward_backward(evidence, first, model.switches)
        wrong = _scaled(ahead * back)
        wrong[np.arange(len(truth)), truth] -= 1
        rows = np.concatenate([*found.affixes, model.frequent(found.keys), found.groups])
        for k in range(size):
            column = wrong[:, k]
            slope = np.bincount(rows, np.concatenate([np.tile(column, len(found.affixes) + 1), column[found.word]]), len(slopes))
            slope[0] = 0
            slopes[:, k] += slope**2
            model.weights[:, k] -= 0.2 * slope / np.sqrt(slopes[:, k])
        pairs = ahead[:-1, :, None] * np.exp(model.switches) * (evidence * back)[1:, None, :]
        slope = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        np.subtract.at(slope, (truth[:-1], truth[1:]), 1)
        turns += slope**2
        model.switches[:] -= 0.2 * slope / np.sqrt(turns)
    return model._replace(weights=model.weights.astype(np.float32))


def fit(docs: DataFrame) -> Model:
    """Learn from documents (doc_id, text, lang), rows with a NULL text or lang left out.

    Of each language about ``LEARNED`` texts are used, drawn by a hash of doc_id
    from those of at most ``LONGEST`` bytes; all of them if there are fewer.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= LONGEST)).select("doc_id", "lang", "text")
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("n") < LEARNED << 30
    sample = usable.join(F.broadcast(counts), "lang").where(drawn).select("lang", F.lower("text").alias("text")).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    return learn(sample["text"].cast(pa.binary()).to_pylist(), sample["lang"].to_pylist())


def _label(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        for batch in batches:
            texts = pc.utf8_lower(batch.column(1).cast(pa.large_string())).cast(pa.large_binary()).fill_null(b"")
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            begin = 0
            while begin < len(texts):
                low = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
                yield _label_slice(model, batch.column(0).slice(begin, end - begin), texts.slice(begin, end - begin).to_pylist())
                begin = end
    return run


def _label_slice(model: Model, ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    text = read_words(texts)
    count = np.diff(text.begins)
    shares, best = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
    heads = tails = of = labels = np.zeros(0, dtype=np.int64)
    points = np.zeros(len(text.data) + 1, dtype=np.int64)
    if len(text.starts) and model.languages:
        first = np.zeros(len(text.starts) + 1, dtype=bool)
        first[text.begins] = True
        ahead, back = forward_backward(model.evidence(describe(text)), first[:-1], model.switches)
        chances = _scaled(ahead * back)
        total = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances, axis=0)])[text.begins]
        total = np.diff(total, axis=0) / np.maximum(count, 1)[:, None]
        shares, best = np.clip(total.max(axis=1), 0, 1), total.argmax(axis=1)
        labels = chances.argmax(axis=1)
        new = first.copy()
        new[1:-1] |= labels[1:] != labels[:-1]
        new[-1] = True
        heads, tails = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        of = np.searchsorted(text.begins, heads, side="right") - 1
        np.cumsum((text.data & 0xC0) != 0x80, out=points[1:])
    names, known = np.array([*model.languages, None], dtype=object), (count > 0) & bool(model.languages)
    origin = points[np.cumsum([1, *(len(x) + 1 for x in texts)])[of]]
    spans = pa.StructArray.from_arrays(
        [pa.array(points[text.starts[heads]] - origin, pa.int32()), pa.array(points[text.ends[tails]] - origin, pa.int32()), pa.array(names[labels[heads]], pa.string())],
        names=["begin", "end", "lang"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([ids, pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(shares), lists], names=["doc_id", "lang", "score", "spans"])


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Languages of documents (doc_id, text), one row for each row.

    Returns doc_id, lang (``und`` if a text has no letter), score (the share of
    the text's words in that language, by their probabilities; 0 without letters) and spans
    (begin, end and lang of each run of words in one language; code points from
    0, the end excluded). NULL and empty texts have no letters. A model that had
    nothing to learn from knows no language and answers ``und``. Repeated rows
    are all returned. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return (docs.select("doc_id", lettered.alias("text")).mapInArrow(_label(shared), "doc_id long, lang string, score double, spans array<struct<begin:int,end:int,lang:string>>")
            .withColumn("lang", F.coalesce("lang", F.lit("und"))))


def held_out() -> Column:
    """A fifth of all documents, by a checksum of doc_id, that the model does not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table; held-out rows show how well the model does on new texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = label_languages(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score")
