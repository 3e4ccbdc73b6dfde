"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table in a
skippable frame at the end of each archive gives every frame's sizes, so a record is
read by decompressing one frame. An index maps record ids to archive, frame offset
and place in the frame. Any Zstandard program can also read an archive from end to
end as a plain WARC file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table, stage
from fareflow.session import new_work_dir

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
#: Compressed bytes of frames that one task reads back.
READ_BYTES = 4 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_ENTRY = struct.Struct("<II")

INDEX = ("record_id long, archive string, frame_offset long, frame_bytes long, record_offset long, record_bytes long")
RECORD = ("record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as in WARC-Payload-Digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str | None) -> str:
    """A header value: line breaks would end the header."""
    return (value or "").replace("\r", " ").replace("\n", " ")


def make_record(record_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC response, or a revisit that names the record holding the same payload."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if not revisit:
        body += payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {_line(url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode() + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a frame as RECORD rows; a response whose payload has another digest raises."""
    def number(value: str) -> int | None:
        digits = value.removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in data[at:head_end].decode().split("\r\n")[1:])
        at = head_end + 4 + int(head["Content-Length"]) + 4
        http, _, payload = data[head_end + 4:at - 4].partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and (len(payload) != size or payload_digest(payload) != digest):
            raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
        yield (number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"],
               number(head["WARC-Refers-To"]) if revisit else None, digest, size, None if revisit else payload)


class ArchiveWriter:
    """Write records into frames, then the seek table; gives an index row for each record."""

    def __init__(self, folder: str, frame_bytes: int):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = pafs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.frame_bytes, self.offset = system.open_output_stream(path, compression=None), frame_bytes, 0
        self.frames: list[tuple[int, int]] = []
        self.records: list[tuple[int | None, bytes]] = []
        self.waiting = 0

    def add(self, record_id: int | None, record: bytes) -> Iterator[tuple]:
        self.records.append((record_id, record))
        self.waiting += len(record)
        if self.waiting >= self.frame_bytes:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        if not self.records:
            return
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, r in self.records))
        self.out.write(packed)
        at = 0
        for record_id, record in self.records:
            yield record_id, self.path, self.offset, len(packed), at, len(record)
            at += len(record)
        self.frames.append((len(packed), self.waiting))
        self.offset += len(packed)
        self.records, self.waiting = [], 0

    def close(self) -> Iterator[tuple]:
        yield from self.end_frame()
        table = b"".join(_ENTRY.pack(*f) for f in self.frames) + _FOOTER.pack(len(self.frames), 0, _SEEKABLE)
        self.out.write(_ENTRY.pack(_SKIPPABLE, len(table)) + table)
        self.out.close()


def read_seek_table(source: pa.NativeFile, size: int) -> list[tuple[int, int]]:
    """(offset, bytes) of every frame, from the end of an archive."""
    source.seek(size - _FOOTER.size)
    count, _, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the archive")
    source.seek(size - _FOOTER.size - count * _ENTRY.size)
    frames, at = [], 0
    for packed, _ in _ENTRY.iter_unpack(source.read(count * _ENTRY.size)):
        frames.append((at, packed))
        at += packed
    return frames


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


_INDEX = pa.schema([("record_id", pa.int64()), ("archive", pa.string()), *((n, pa.int64()) for n in (
    "frame_offset", "frame_bytes", "record_offset", "record_bytes"))])
_RECORD = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, frame_bytes: int = FRAME_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each (page_id, url, html) row under folder; returns the record index.

    A null html is an empty payload. Of equal payloads of at least
    least_revisit_bytes the page with the largest page_id is stored, the others refer
    to it; rows that repeat the largest id are all stored. A page without an id is
    stored. Archives get fresh names and the index lists those of finished tasks
    only, so a repeated task leaves nothing wrong behind. The folder has to be one
    that all executors share.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            index: list[tuple] = []
            for page_id, url, html, latest in zip(*(batch.column(c) for c in ("page_id", "url", "html", "latest"))):
                page_id, latest, payload = page_id.as_py(), latest.as_py(), (html.as_py() or "").encode()
                writer = writer or ArchiveWriter(folder, frame_bytes)
                revisit = latest is not None and page_id is not None and page_id != latest
                record = make_record(page_id, url.as_py(), payload, payload_digest(payload), len(payload), latest, revisit)
                index += writer.add(page_id, record)
                if writer.offset >= archive_bytes:
                    index += writer.close()
                    writer = None
            if index:
                yield _batch(index, _INDEX)
        if writer and (rest := list(writer.close())):
            yield _batch(rest, _INDEX)

    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(html, 256).alias("content"))
    repeated = (keyed.where(F.octet_length(html) >= least_revisit_bytes).groupBy("content")
                .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").select("content", "latest"))
    return stage(keyed.join(repeated, "content", "left").select("page_id", "url", "html", "latest").mapInArrow(write, INDEX), "index")


def read_records(index: DataFrame) -> DataFrame:
    """The indexed records; each frame that holds any of them is read once.

    Filter the index first to read a few records without touching other frames.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset, size, places in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = pafs.FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    if (offset, size) not in read_seek_table(source, source.size()):
                        raise ValueError(f"no frame at {offset} in {path}")
                    source.seek(offset)
                    data = zstandard.ZstdDecompressor().decompress(source.read(size))
                rows = [row for p in places for row in parse_records(data[p["record_offset"]:p["record_offset"] + p["record_bytes"]])]
                yield _batch(rows, _RECORD)

    # The index is small, so tasks are made by what it points to, not by its own size.
    frame = ["archive", "frame_offset", "frame_bytes"]
    stored = index.select(*frame).distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    frames = index.repartition(1 + stored // READ_BYTES, *frame).groupBy(*frame).agg(
        F.collect_list(F.struct("record_offset", "record_bytes")).alias("places"))
    return frames.mapInArrow(read, RECORD)


def run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then report every record as read back from the archives."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    records = read_records(write_archives(pages, new_work_dir(spark, "warc")))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
