"""Token ids of a corpus in files that give quick access to single documents.

Documents lie in ascending doc_id order. Each is a Zstandard frame of its own,
compressed with one dictionary for the whole corpus, since most documents are
too short to compress well alone. A file is

    frames | index | length of the index (8 bytes)

The index is an Arrow record batch with doc_id, frame end and number of tokens
for each document; its metadata name the SHA-256 of the dictionary, which lies
beside the files. The dictionary is fitted on a bounded sample of text windows;
every document is written whole.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.files import new_file, open_file
from cardwatch.llm.graph import saved
from cardwatch.llm.tokens import encoder, tokenizer_text
from cardwatch.session import run_dir

#: The dictionary's size, and the windows of text that it is fitted on: how many, of how many characters.
DICTIONARY_BYTES, SAMPLED, SAMPLED_CHARS = 1 << 16, 1000, 4000
#: Bytes of ids that a reader returns at a time.
RETURNED = 1 << 22


def fit_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A Zstandard dictionary for id arrays, from at most about SAMPLED windows anywhere in the texts."""
    rows = docs.count()
    window = F.expr(f"substring(text, 1 + pmod(xxhash64(doc_id), greatest(length(text) - {SAMPLED_CHARS}, 1)), {SAMPLED_CHARS})")
    texts = docs.sample(min(1.0, SAMPLED / max(rows, 1)), seed=1).select(window.alias("text")).toArrow()["text"].to_pylist()
    samples = [ids for ids in map(encoder(definition).encode, texts) if ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to fit one: their bytes serve as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _save_dictionary(folder: str, dictionary: bytes) -> str:
    with new_file(folder, ".dictionary") as (name, out):
        out.write(dictionary)
    return name


def _dictionary(name: str, digest: str) -> zstandard.ZstdCompressionDict:
    with open_file(name) as file:
        data = file.read()
    if hashlib.sha256(data).hexdigest() != digest:
        raise ValueError(f"{name} is not the dictionary that the ids were written with")
    return zstandard.ZstdCompressionDict(data)


def _write(folder: str, dictionary_file: str, digest: str, definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        compress = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary_file, digest)).compress
        end = struct.pack("<I", end_id)
        doc_ids, ends, counts, size = [], [], [], 0
        with new_file(folder, ".tokens") as (name, out):
            for batch in batches:
                doc_ids += batch.column(0).to_pylist()
                for text in batch.column(1):
                    ids = encode(text.as_py()) + end
                    frame = compress(ids)
                    out.write(frame)
                    size += len(frame)
                    ends.append(size)
                    counts.append(len(ids) // 4)
            index = pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(ends, pa.int64()), pa.array(counts, pa.int64())],
                schema=pa.schema([("doc_id", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())],
                                 metadata={"dictionary": dictionary_file, "sha256": digest}))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as writer:
                writer.write_batch(index)
            footer = sink.getvalue()
            out.write(footer)
            out.write(struct.pack("<Q", footer.size))
        if doc_ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([doc_ids[0]], pa.int64()), pa.array([len(doc_ids)], pa.int64()), pa.array([sum(counts)], pa.int64())],
                names=["file", "first_id", "n_docs", "n_tokens"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode documents (doc_id, text) and write them to new files in a shared folder.

    Returns one row for each file in doc_id order: file, first_id, n_docs,
    n_tokens and start (tokens in all files before). ``end_id`` closes every
    document; a NULL or empty text is that id alone. Rows that repeat a doc_id
    are written one after another; a NULL doc_id comes first. An empty table
    gives no files. Other columns are ignored.
    """
    docs, definition = docs.select("doc_id", "text"), tokenizer_text(tokenizer_file)
    dictionary = fit_dictionary(docs, definition)
    name = _save_dictionary(folder, dictionary)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    files = saved(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _write(folder, name, hashlib.sha256(dictionary).hexdigest(), shared, end_id),
        "file string, first_id long, n_docs long, n_tokens long"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """One file, open for reading; ``ids(k)`` reads the k-th document alone."""

    def __init__(self, name: str):
        self.file = open_file(name)
        size = self.file.size()
        self.file.seek(size - 8)
        (length,) = struct.unpack("<Q", self.file.read(8))
        self.file.seek(size - 8 - length)
        self.index = pa.ipc.open_stream(self.file.read(length)).read_all()
        known = {k.decode(): v.decode() for k, v in self.index.schema.metadata.items()}
        self.ends = np.concatenate([[0], self.index["end"].to_numpy()])
        self.decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(known["dictionary"], known["sha256"])).decompress

    def ids(self, k: int) -> bytes:
        self.file.seek(int(self.ends[k]))
        return self.decompress(self.file.read(int(self.ends[k + 1] - self.ends[k])))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            file = TokenFile(name)
            counts = file.index["n_tokens"].to_numpy()
            starts = start + np.concatenate([[0], np.cumsum(counts)[:-1]])
            first, ids, size = 0, [], 0
            for k in range(len(counts)):
                ids.append(file.ids(k))
                size += len(ids[-1])
                if size >= RETURNED or k == len(counts) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [file.index["doc_id"].slice(first, len(ids)).combine_chunks(), pa.array(starts[first : k + 1], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "ids"])
                    first, ids, size = k + 1, [], 0


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the files that ``write_token_files`` named: doc_id, start (tokens before it) and ids (32-bit little-endian)."""
    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(_read, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as token files, read them back and describe each document's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, run_dir(spark, "tokens"))).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
