"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames. A bundle ends with a seek
table, a skippable frame that lists every frame's compressed and full size, so any
Zstandard reader can unpack the bundle and a seeking one can open a single frame.
Beside each bundle stands a map from record ids to a frame and an offset in it.
A payload that an earlier page has too is written once; the others refer to it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import utf8

FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 22
# Payloads from this size on are written once.
REVISIT_BYTES = 100
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:x-page:"

_ENTRY = pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])
_BUNDLE_DDL = "content binary, records array<struct<record_id:string,frame:int,offset:long,length:long>>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that refers to another page's."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id, type, target, payload and its stated size and digest of one record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = fields["WARC-Record-ID"][len(_ID) + 1 : -1], fields.get("WARC-Refers-To", "")[len(_ID) + 1 : -1]
    return {
        "page_id": int(page) if page else None,
        "record_type": fields["WARC-Type"],
        "url": fields.get("WARC-Target-URI"),
        "payload": payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": int(refers) if refers else None,
    }


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames, self.sizes, self.entries, self.open, self.length = [], [], [], [], 0

    def add(self, record_id: str, record: bytes) -> None:
        self.entries.append({"record_id": record_id, "frame": len(self.frames), "offset": self.length, "length": len(record)})
        self.open.append(record)
        self.length += len(record)
        if self.length >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.length))
            self.open, self.length = [], 0

    def packed(self) -> int:
        return sum(packed for packed, _ in self.sizes)

    def finish(self) -> tuple[bytes, list[dict]]:
        """The bundle with its seek table, and the map of its records."""
        self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", _SKIPPABLE, len(table)), table]), self.entries


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Where each frame begins and ends, read from the bundle's footer."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    begin, frames = 0, []
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        frames.append((begin, begin + packed))
        begin += packed
    return frames


def read_record(bundle: bytes, entry: dict) -> bytes:
    """One record by its entry in the map; only its own frame is unpacked."""
    begin, end = seek_table(bundle)[entry["frame"]]
    return zstandard.ZstdDecompressor().decompress(bundle[begin:end])[entry["offset"] : entry["offset"] + entry["length"]]


def page_bundles(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as WARC records into bundles of some MB: (content, records).

    Of pages with equal payloads of REVISIT_BYTES or more, that with the smallest
    id is a response and the others revisit it. A null html is an empty payload. A
    page without an id is a response that nothing refers to. No pages, no bundles.
    """
    source = pages.select("page_id", "url", utf8(F.col("html")).alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    repeated = source.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    rows = source.join(repeated.drop("n"), "digest", "left").withColumn("refers_to", refers_to)
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(bundle: BundleWriter) -> pa.RecordBatch:
            content, entries = bundle.finish()
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary()), pa.array([entries], pa.list_(_ENTRY))], ["content", "records"])

        bundle = BundleWriter(frame_bytes)
        for batch in batches:
            for page, url, payload, size, digest, refers in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                bundle.add(f"{_ID}{'' if page is None else page}", warc_record(page, url, payload or b"", size, digest, refers, date))
                if bundle.packed() >= BUNDLE_BYTES:
                    yield row(bundle)
                    bundle = BundleWriter(frame_bytes)
        if bundle.entries:
            yield row(bundle)

    return rows.select("page_id", "url", "payload", "size", "digest", "refers_to").mapInArrow(write, _BUNDLE_DDL)


def bundle_records(bundles: DataFrame) -> DataFrame:
    """Read every record of the bundles back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for content, records in zip(batch.column(0), batch.column(1), strict=True):
                bundle = content.as_py()
                frames, current, found = seek_table(bundle), (-1, b""), []
                for entry in records.as_py():
                    if entry["frame"] != current[0]:
                        begin, end = frames[entry["frame"]]
                        current = entry["frame"], unpack(bundle[begin:end])
                    found.append(parse_record(current[1][entry["offset"] : entry["offset"] + entry["length"]]))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds, strict=True)], names)

    return bundles.select("content", "records").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
