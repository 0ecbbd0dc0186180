"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed alone. Each bundle
ends with a seek table in a skippable frame, in the public seekable format of
Zstandard, so ordinary tools read the file as one stream while ours jump to a
frame. The index maps every record to its frame and the offset inside it.

A page whose content was stored under another page is written as a revisit
record, without the content.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.files import new_file, open_file
from cardwatch.llm.graph import saved
from cardwatch.session import run_dir

#: Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 18
#: Bytes of payload that a reader returns at a time.
RETURNED = 1 << 22
#: Magic numbers of a skippable frame and of the seek table in it.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, file string, frame long, offset long, length long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``refers_to`` with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        with new_file(folder, ".warc.zst") as (name, out):
            sizes, waiting, rows, length = [], [], [], 0

            def close_frame() -> None:
                data = b"".join(waiting)
                frame = compress(data)
                out.write(frame)
                sizes.append((len(frame), len(data)))
                waiting.clear()

            for batch in batches:
                for page_id, url, html, digest, refers_to in zip(*batch.columns, strict=True):
                    data = record(page_id.as_py(), url.as_py(), html.as_py(), base64.b32encode(digest.as_py()).decode(), refers_to.as_py(), date)
                    rows.append((page_id.as_py(), name, len(sizes), length, len(data)))
                    waiting.append(data)
                    length += len(data)
                    if length >= FRAME_BYTES:
                        close_frame()
                        length = 0
            if waiting:
                close_frame()
            table = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) if k == 1 else pa.array(x, pa.int64()) for k, x in enumerate(zip(*rows, strict=True))],
                                             names=["page_id", "file", "frame", "offset", "length"])
    return run


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) to new bundles in a shared folder; return the index of the records.

    Of pages with equal content, also empty, the one with the largest page_id
    is the response and the others revisit it. A NULL html is an empty payload.
    Rows that repeat that largest page_id are all responses; so are pages with a
    NULL page_id if no page of equal content has one. Other columns are ignored.
    """
    content = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", content.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    holders = pages.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return saved(pages.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
                 .mapInArrow(_write(folder, date), INDEX))


class Bundle:
    """One bundle, open for reading; ``frame(k)`` decompresses the k-th frame alone."""

    def __init__(self, name: str):
        self.file = open_file(name)
        size = self.file.size()
        self.file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        self.file.seek(size - 9 - 8 * frames)
        self.sizes = np.frombuffer(self.file.read(8 * frames), dtype="<u4").reshape(-1, 2).astype(np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])

    def frame(self, k: int) -> bytes:
        self.file.seek(int(self.begins[k]))
        return zstandard.ZstdDecompressor().decompress(self.file.read(int(self.sizes[k, 0])), max_output_size=int(self.sizes[k, 1]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, bundle, at, frame, rows, size = None, None, None, b"", [], 0

    def found() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          names=["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])

    for batch in batches:
        for page_id, file, number, offset, length in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if file != name:
                name, bundle, at = file, Bundle(file), None
            if number != at:
                at, frame = number, bundle.frame(number)
            fields, http, payload = parse(frame[offset : offset + length])
            refers_to = fields.get("WARC-Refers-To")
            rows.append((page_id, fields["WARC-Target-URI"], fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                         int(http["Content-Length"]), int(refers_to[len("<urn:page:") : -1]) if refers_to else None, payload))
            size += length
            if size >= RETURNED:
                yield found()
                rows, size = [], 0
    if rows:
        yield found()


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name, whole or any part of it.

    Returns page_id, url, record_type, payload_digest, payload_bytes, refers_to
    and payload (empty for a revisit).
    """
    return index.select("page_id", "file", "frame", "offset", "length").mapInArrow(
        _read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table and describe the records as read back from the bundles."""
    index = write_bundles(spark.read.parquet(f"{folder}/pages.parquet"), run_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
