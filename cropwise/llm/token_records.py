"""Token ids in length-delimited binary files, with an offset index for shuffled reads.

A record is framed as: payload length (8 bytes), masked checksum of the length
(4), payload, masked checksum of the payload (4). Numbers are little-endian.
A masked checksum is the CRC-32 rotated right by 15 bits plus 0xA282EAD8, so
that data holding checksums of its own is not mistaken for a valid frame.

The payload is the doc_id (8 bytes), a flag that is 1 if the doc_id is null,
the width of an id in bytes (2 or 4), and the ids.

Files hold ascending doc_ids. Each task attempt writes files of its own, and
the index, written last, names only those of attempts that succeeded. Files
that a lost executor left behind are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwise.llm.encoding import ship_tokenizer, shipped_encoder
from cropwise.llm.scratch import one_per_task
from cropwise.llm.words import text_chunks
from cropwise.session import ship_code
from cropwise.sources.report_files import filesystem

END_ID = 2
FILE_BYTES = 128_000_000

_HEADER = struct.Struct("<QI")
_PAYLOAD = struct.Struct("<qBB")
_CHECKSUM = struct.Struct("<I")

INDEX_SCHEMA = "part int, file_no int, file string, doc_id long, offset long, record_bytes long, n_tokens long"
RECORD_SCHEMA = "part int, file_no int, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    payload = _PAYLOAD.pack(doc_id or 0, doc_id is None, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + _CHECKSUM.pack(masked_checksum(length)) + payload + _CHECKSUM.pack(masked_checksum(payload))


def read_frame(stream) -> tuple[int | None, np.ndarray] | None:
    """The next record of a binary stream, or None at its end. Damaged records raise ValueError."""
    head = stream.read(_HEADER.size)
    if not head:
        return None
    if len(head) < _HEADER.size or masked_checksum(head[:8]) != _HEADER.unpack(head)[1]:
        raise ValueError("damaged record length")
    size = _HEADER.unpack(head)[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked_checksum(body[:size]) != _CHECKSUM.unpack(body[size:])[0]:
        raise ValueError("damaged record")
    doc_id, missing, width = _PAYLOAD.unpack_from(body)
    ids = np.frombuffer(body, f"<u{width}", (size - _PAYLOAD.size) // width, _PAYLOAD.size)
    return None if missing else doc_id, ids.astype("<u4")


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode every text, append ``end_id``, and write records under ``path``; returns the offset index.

    Records are ordered by doc_id, then by text, so repeated rows are written
    as often as they occur. Null doc_ids come first. A null text is empty and
    has the end id only. ``path`` must not hold records yet.
    """
    spark = docs.sparkSession
    ship_code(spark)
    name = ship_tokenizer(spark, tokenizer)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, file_no, out, file = TaskContext.get().partitionId(), -1, None, ""
        fs, folder = filesystem(f"{path}/records")
        fs.create_dir(folder, recursive=True)
        with shipped_encoder(name) as encoder:
            for batch in text_chunks(batches):
                ids, edges = encoder.encode(batch.column("text"))
                rows = []
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    if out is None or out.tell() >= file_bytes:
                        if out is not None:
                            out.close()
                        file_no, file = file_no + 1, f"part-{part:06d}-{file_no + 1:04d}-{uuid.uuid4().hex}.tokens"
                        out = fs.open_output_stream(f"{folder}/{file}", compression=None, buffer_size=1 << 20)
                    own = np.append(ids[edges[i] : edges[i + 1]], np.uint32(end_id))
                    record, at = frame(doc_id, own), out.tell()
                    out.write(record)
                    rows.append((part, file_no, file, doc_id, at, len(record), len(own)))
                names = ["part", "file_no", "file", "doc_id", "offset", "record_bytes", "n_tokens"]
                types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        if out is not None:
            out.close()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all indexed files and return a row per record: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all records before it. ids_crc32 is taken over
    the ids as little-endian unsigned 32-bit integers.
    """
    ship_code(spark)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    files = index.groupBy("part", "file_no", "file").agg(F.sum("n_tokens").alias("tokens"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = filesystem(f"{path}/records")
        for batch in batches:
            for row in batch.to_pylist():
                rows, start = [], 0
                with fs.open_input_stream(f"{folder}/{row['file']}", compression=None, buffer_size=1 << 20) as stream:
                    while (record := read_frame(stream)) is not None:
                        doc_id, ids = record
                        rows.append((row["part"], row["file_no"], doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                names = ["part", "file_no", "doc_id", "start_in_file", "n_tokens", "ids_crc32"]
                types = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    records = one_per_task(files.select("part", "file_no", "file")).mapInArrow(read, RECORD_SCHEMA)
    # One row per file of 128 MB, so this running sum stays small.
    before = F.expr("coalesce(sum(tokens) OVER (ORDER BY part, file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    starts = files.select("part", "file_no", before.alias("before"))
    return records.join(F.broadcast(starts), ["part", "file_no"]).select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
