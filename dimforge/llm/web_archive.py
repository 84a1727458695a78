"""WARC records in seekable Zstandard bundles.

Records are grouped into independent frames.  Each file ends with a seek table
in the Zstandard seekable format (a skippable frame that other decoders pass
over), and an index maps every page to its frame and the offset within it.
Pages whose payload was already archived become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.files import new_file, open_file
from dimforge.sources.storage import materialize, scratch_path

#: Record bytes after which a frame is closed, and file bytes after which a file is.
FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PAGE_URI = "urn:page:"


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, payload, sha1 and refers_to.

    ``refers_to`` is the smallest page_id with the same payload, null on that
    page itself and on payloads under ``least_bytes``.  Only payloads that
    repeat take part in the join, with one row each.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(F.col("page_id") != F.col("first_page"), F.col("first_page"))
    return rows.join(repeated, "sha1", "left").select("page_id", "url", "payload", "sha1", refers_to.alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URI}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {re.sub(r'\s', '', url or '') or 'about:blank'}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[5:5] = [
            f"WARC-Refers-To: <{PAGE_URI}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Frames of records on a stream, with the seek table at the end."""

    def __init__(self, out):
        self.out, self.packer = out, zstandard.ZstdCompressor(level=3)
        self.open: list[bytes] = []
        self.open_bytes = self.written = 0
        self.frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame that gets ``record``, and its offset there."""
        if self.open_bytes and self.open_bytes + len(record) > FRAME_BYTES:
            self._close_frame()
        at = len(self.frames), self.open_bytes
        self.open.append(record)
        self.open_bytes += len(record)
        return at

    def _close_frame(self) -> None:
        frame = self.packer.compress(b"".join(self.open))
        self.out.write(frame)
        self.frames.append((len(frame), self.open_bytes))
        self.written += len(frame)
        self.open, self.open_bytes = [], 0

    def finish(self) -> None:
        if self.open:
            self._close_frame()
        table = b"".join(struct.pack("<2I", *f) for f in self.frames)
        self.out.write(struct.pack("<2I", SKIPPABLE, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.frames), 0, SEEKABLE))


def write_web_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`with_first_copies` to bundles; returns page_id, path, frame, offset and length.

    Pages with null url or html get a record too (no address, an empty
    payload).  The index must be stored before it is used.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(v.as_py() for v in row) for b in batches for row in zip(*b.columns))
        row = next(rows, None)
        while row is not None:
            placed = []
            with new_file(folder, ".warc.zst") as (path, out):
                bundle = BundleWriter(out)
                while row is not None and bundle.written < FILE_BYTES:
                    page_id, url, payload, sha1, refers_to = row
                    record = _record(page_id, url, payload, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to)
                    frame, offset = bundle.add(record)
                    placed.append({"page_id": page_id, "path": path, "frame": frame, "offset": offset, "length": len(record)})
                    row = next(rows, None)
                bundle.finish()
            yield pa.RecordBatch.from_pylist(placed, INDEX)

    return pages.mapInArrow(write, "page_id bigint, path string, frame int, offset bigint, length bigint")


INDEX = pa.schema(
    [("page_id", pa.int64()), ("path", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]
)
RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def seek_table(stream) -> list[tuple[int, int, int]]:
    """Start, compressed and plain size of every frame, from the end of a bundle."""
    size = stream.size()
    stream.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    stream.seek(size - 9 - 8 * n)
    start, frames = 0, []
    for packed, plain in struct.iter_unpack("<2I", stream.read(8 * n)):
        frames.append((start, packed, plain))
        start += packed
    return frames


def _frame(stream, frame: tuple[int, int, int]) -> bytes:
    start, packed, plain = frame
    stream.seek(start)
    return zstandard.ZstdDecompressor().decompress(stream.read(packed), max_output_size=plain)


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block_end = end + 4 + int(head["Content-Length"])
    kind, page = head["WARC-Type"], head["WARC-Record-ID"][len(PAGE_URI) + 1 : -1]
    digest, payload = head["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if kind == "response":
        payload = data[data.index(b"\r\n\r\n", end + 4) + 4 : block_end]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"page {page}: the payload differs from its digest")
    original = head.get("WARC-Refers-To")
    record = {
        "page_id": int(page) if page else None,
        "payload_bytes": int(head["X-Payload-Length"]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": int(original[len(PAGE_URI) + 1 : -1]) if original else None,
        "payload": payload,
    }
    return record, block_end + 4


def read_page(path: str, frame: int, offset: int) -> dict:
    """One record by its place in the index, decoding its frame alone."""
    with open_file(path) as stream:
        return parse_record(_frame(stream, seek_table(stream)[frame]), offset)[0]


def read_web_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the bundles that ``index`` names; ``payload`` is null on revisits or if not asked for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with open_file(path) as stream:
                for frame in seek_table(stream):
                    data, at, records = _frame(stream, frame), 0, []
                    while at < len(data):
                        record, at = parse_record(data, at)
                        records.append(record if payloads else record | {"payload": None})
                    yield pa.RecordBatch.from_pylist(records, RECORD)

    paths = index.select("path").distinct()
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read,
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary",
    )


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new bundles in the shared scratch folder and read their records back."""
    folder = scratch_path(spark, "web_archive")
    index = materialize(spark, write_web_archive(with_first_copies(pages), folder), "web_index")
    return read_web_archive(index.df, payloads=False).drop("payload")
