"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file whose records are grouped into independent Zstandard
frames, followed by a seek table in a skippable frame, so that ordinary zstd
tools read it too. The index maps each record to its file, its frame and its
offset in the decompressed frame; reading one record decompresses one frame.

Pages with equal payloads are stored once: the one with the smallest page_id is
a response record, the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwise.llm.scratch import Scratch, one_per_task
from cropwise.llm.words import text_chunks
from cropwise.session import ship_code
from cropwise.sources.report_files import filesystem

FRAME_BYTES = 1 << 18
FILE_BYTES = 128_000_000
MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Numbers of the Zstandard seekable format.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX_SCHEMA = "page_id long, file string, frame_start long, frame_bytes long, offset long, record_bytes long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").rpartition(":")[2]
    return None if number in ("", "unknown") else int(number)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = UNKNOWN_DATE) -> bytes:
    """A response record with its HTTP header, or a revisit record with the header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and body of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:end])
        block = data[end + 4 : end + 4 + int(fields["Content-Length"])]
        http, _, body = block.partition(b"\r\n\r\n")
        yield fields, _fields(http), body
        at = end + 8 + len(block)


class _Bundle:
    """An open bundle: collects records into frames and ends with the seek table."""

    def __init__(self, stream) -> None:
        self.stream, self.frames, self.records, self.size = stream, [], [], 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append((page_id, record))
        self.size += len(record)

    def flush(self) -> list[tuple[int | None, int, int, int, int]]:
        """Write the collected records as one frame; returns their index entries."""
        if not self.records:
            return []
        start, packed = self.stream.tell(), self.packer.compress(b"".join(r for _, r in self.records))
        self.stream.write(packed)
        self.frames.append((len(packed), self.size))
        entries, at = [], 0
        for page_id, record in self.records:
            entries.append((page_id, start, len(packed), at, len(record)))
            at += len(record)
        self.records, self.size = [], 0
        return entries

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


def seek_table(stream, size: int) -> list[tuple[int, int]]:
    """(start, compressed bytes) of each frame of an open bundle of ``size`` bytes."""
    stream.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table")
    stream.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", stream.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


def _with_refers_to(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """(page_id, url, html, digest, refers_to). Only ids and digests are shuffled by digest, so that a payload with many copies is no burden."""
    keys = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    first = scratch.save(first, "first")  # so that Spark can split a hot digest in the next join
    revisits = keys.join(first.hint("merge"), "digest").where("not page_id <=> refers_to").select(F.col("page_id").alias("p"), F.col("digest").alias("d"), "refers_to").distinct()
    return pages.join(revisits.hint("merge"), F.col("page_id").eqNullSafe(F.col("p")) & (F.col("digest") == F.col("d")), "left").select("page_id", "url", "html", "digest", "refers_to")


def write_bundles(pages: DataFrame, path: str, frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES, date: str = UNKNOWN_DATE) -> DataFrame:
    """Write every row of ``pages`` as a WARC record under ``path``; returns the record index.

    Payloads under 100 bytes are always stored. A null html is an empty
    payload, and a null url is left out. A row without page_id never stands for
    others. Rows that repeat a page_id and its payload are written as often as
    they occur, all as the same type. ``path`` must not hold bundles yet. The
    index is written last and names only files of successful task attempts.
    """
    ship_code(pages.sparkSession)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = filesystem(f"{path}/bundles")
        fs.create_dir(folder, recursive=True)
        bundle, file = None, ""
        names = ["page_id", "file", "frame_start", "frame_bytes", "offset", "record_bytes"]
        types = [pa.int64(), pa.string(), *[pa.int64()] * 4]

        def entries() -> pa.RecordBatch:
            rows = [(p, file, *rest) for p, *rest in bundle.flush()]
            return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in text_chunks(batches, "html"):
            for row in batch.to_pylist():
                if bundle is None:
                    file = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
                    bundle = _Bundle(fs.open_output_stream(f"{folder}/{file}", compression=None, buffer_size=1 << 20))
                bundle.add(row["page_id"], warc_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date))
                if bundle.size >= frame_bytes:
                    yield entries()
                    if bundle.stream.tell() >= file_bytes:
                        bundle.close()
                        bundle = None
        if bundle is not None:
            yield entries()
            bundle.close()

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = _with_refers_to(pages.withColumn("digest", F.sha2("html", 256)), Scratch(pages.sparkSession, "page-digests"))
    pages.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """A row per archived record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Frames are found by the seek tables. Payloads of response records are
    hashed again, and a digest that differs from the stored one is an error.
    """
    ship_code(spark)
    files = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").select("file").distinct()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = filesystem(f"{path}/bundles")
        for file in (f for batch in batches for f in batch.column("file").to_pylist()):
            with fs.open_input_file(f"{folder}/{file}") as stream:
                for start, size in seek_table(stream, stream.size()):
                    stream.seek(start)
                    yield _summaries(zstandard.ZstdDecompressor().decompress(stream.read(size)))

    return one_per_task(files).mapInArrow(read, RECORD_SCHEMA)


def _summaries(frame: bytes) -> pa.RecordBatch:
    rows = []
    for fields, http, body in parse_records(frame):
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and hashlib.sha256(body).hexdigest() != digest:
            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
        rows.append((_page_id(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To"))))
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def read_record(path: str, entry: dict) -> tuple[dict[str, str], dict[str, str], bytes]:
    """One record by its index entry, decompressing only its frame."""
    fs, folder = filesystem(f"{path}/bundles")
    with fs.open_input_file(f"{folder}/{entry['file']}") as stream:
        stream.seek(entry["frame_start"])
        frame = zstandard.ZstdDecompressor().decompress(stream.read(entry["frame_bytes"]))
    return next(parse_records(frame[entry["offset"] : entry["offset"] + entry["record_bytes"]]))
