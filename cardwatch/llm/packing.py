"""Pack tokenized documents into training sequences of a few fixed lengths.

Documents longer than the largest window fill windows of their own; what is
left of them, and all shorter documents, go to the smallest tier that holds
them. Tiers are packed from the longest down: a window starts with a document
of its tier, and its gap is filled from the shorter tiers, whole documents
first, the last one cut to fit. So every window is full, at 1024, 512 or 256
tokens. Each task packs the documents it reads, without a shuffle; only what
remains at its very end is cut at powers of two, which need no padding either.
Windows of one tier are grouped into steps with the same number of tokens.
"""

from __future__ import annotations

import struct
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tokens import encoder, tokenizer_text

TIERS = (1024, 512, 256)
#: Tokens in a step, a multiple of every tier; tokens gathered before packing starts.
STEP_TOKENS, GATHERED = 1 << 16, 1 << 20

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, window long, step long")


class Piece(NamedTuple):
    """A run of one document's ids (32-bit each), beginning at token ``start``."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


class Packer:
    """Holds the documents of one task until their windows are full."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.waiting: dict[int, deque[Piece]] = {x: deque() for x in tiers}
        self.tokens = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document; yield the windows that it fills alone."""
        while piece.length >= self.tiers[0]:
            full, piece = piece.cut(self.tiers[0])
            yield [full]
        if piece.length:
            self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        self.waiting[min(x for x in self.tiers if x >= piece.length)].append(piece)
        self.tokens += piece.length

    def _take(self, gap: int, tier: int) -> Piece | None:
        """A piece of at most ``gap`` tokens: a whole one of a shorter tier if one comes next there, else a cut one."""
        lower = [self.waiting[x] for x in self.tiers if x < tier and self.waiting[x]]
        for queue in lower:
            if queue[0].length <= gap:
                piece = queue.popleft()
                self.tokens -= piece.length
                return piece
        for queue in lower or [self.waiting[tier]]:
            if queue:
                piece = queue.popleft()
                self.tokens -= piece.length
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    self._wait(rest)
                return piece
        return None

    def pack(self) -> Iterator[list[Piece]]:
        """Full windows, until what waits fills none; that keeps waiting."""
        for tier in self.tiers:
            while self.waiting[tier]:
                window, gap = [], tier
                while gap and (piece := self._take(gap, tier) if window else self.waiting[tier].popleft()):
                    self.tokens -= 0 if window else piece.length
                    window.append(piece)
                    gap -= piece.length
                if gap:
                    for piece in window:
                        self._wait(piece)
                    break
                yield window

    def rest(self) -> Iterator[list[Piece]]:
        """What waits, cut into windows at powers of two."""
        left = [piece for queue in self.waiting.values() for piece in queue]
        while total := sum(x.length for x in left):
            window, gap = [], min(1 << (total.bit_length() - 1), self.tiers[0])
            while gap:
                piece = left.pop()
                if piece.length > gap:
                    piece, more = piece.cut(gap)
                    left.append(more)
                window.append(piece)
                gap -= piece.length
            yield window


def _pack(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, made = encoder(definition.value).encode, Packer(), {}
        first, end = TaskContext.get().partitionId() << 32, struct.pack("<I", end_id)
        schema = pa.schema([(x.split()[0], pa.binary() if x.split()[1] == "binary" else pa.int64()) for x in SCHEMA.split(", ")])

        def rows(windows: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            out = []
            for window in windows:
                size, offset = sum(x.length for x in window), 0
                sequence = first + sum(made.values())
                made[size] = made.get(size, 0) + 1
                step = first + (size << 20) + (made[size] - 1) * size // STEP_TOKENS
                for piece in window:
                    out.append((piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, sequence, offset, size, step))
                    offset += piece.length
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            alone = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                alone += packer.add(Piece(doc_id.as_py(), 0, ids, len(ids) // 4))
                if packer.tokens + TIERS[0] * len(alone) >= GATHERED:
                    yield from rows(iter(alone))
                    yield from rows(packer.pack())
                    alone = []
            yield from rows(iter(alone))
        yield from rows(packer.pack())
        yield from rows(packer.rest())
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode documents (doc_id, text), close each with ``end_id`` and pack them.

    Returns one row for each piece of a document: doc_id, start (tokens of the
    document before it), length, ids (32-bit little-endian), doc_tokens,
    sequence_id, offset in the sequence, window (the sequence's length) and
    step. A NULL or empty text is the closing id alone. Every row is a document
    of its own, also if its doc_id is NULL or repeated. An empty table gives no
    pieces. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_file))
    return docs.select("doc_id", "text").mapInArrow(_pack(definition, end_id), SCHEMA)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents table; ids as a checksum."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
