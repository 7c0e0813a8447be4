"""Token-id files of length-delimited binary records with a separate offset index.

A record is: payload length (8 bytes), masked CRC-32C of those 8 bytes (4), payload, masked CRC-32C
of the payload (4), all little-endian; common record readers take the files as they are.  A payload
holds one document's token ids, 2 bytes each if the vocabulary fits, else 4.  The index is a Parquet
table with one row per record, so that a reader can fetch records in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.llm.checksum import crc32c, masked
from stormgrid.llm.tokens import encoder
from stormgrid.session import cut_lineage

INDEX = "doc_id bigint, file_no int, file string, offset bigint, ids_before bigint, n_tokens bigint, id_bytes int"
FRAME = 16


def folder_uri(path: str) -> str:
    """A folder as Spark names it, under the scheme that Arrow knows: ``s3a`` and ``s3n`` are ``s3`` there."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", path))


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder URI, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder_uri(path))


def frame(payloads: list[bytes]) -> list[bytes]:
    """Put lengths and masked checksums around payloads."""
    heads = [struct.pack("<Q", len(p)) for p in payloads]
    sums = zip(masked(crc32c(heads)).tolist(), masked(crc32c(payloads)).tolist())
    return [b"".join((h, struct.pack("<I", a), p, struct.pack("<I", b))) for h, p, (a, b) in zip(heads, payloads, sums)]


def unframe(data: bytes, offsets: list[int]) -> list[bytes]:
    """The payloads of the records at the offsets; raises ValueError if one is damaged."""
    heads = [data[o : o + 8] for o in offsets]
    ends = [o + 12 + struct.unpack("<Q", h)[0] for o, h in zip(offsets, heads)]
    payloads = [data[o + 12 : e] for o, e in zip(offsets, ends)]
    stored = [data[o + 8 : o + 12] + data[e : e + 4] for o, e in zip(offsets, ends)]
    found = np.stack([masked(crc32c(heads)), masked(crc32c(payloads))], 1).astype("<u4").tobytes()
    if found != b"".join(stored):
        raise ValueError("a record's checksum does not match its content")
    return payloads


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize every text, write the ids in ascending ``doc_id`` order, and return the stored index.

    ``folder`` is a new folder that all executors share.  ``end_id`` closes each document; a null or
    empty text has that id alone.  Rows without ``doc_id`` come first.  Other columns are ignored.
    Every task writes a file of its own name, and the index lists only files of tasks that count, so
    a task that fails or runs twice leaves no wrong record.
    """
    id_bytes = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        name = f"ids-{number:06d}-{uuid.uuid4().hex}.records"
        store, path = open_folder(folder)
        offset = before = 0
        out = None
        try:
            for batch in batches:
                ids_of = batch.column("doc_id")
                for row, ids, ends in encoder(tokenizer).encode(batch.column("text")):
                    out = out or store.open_output_stream(f"{path}/{name}")
                    closed = np.insert(ids, ends[1:], end_id).astype(f"<u{id_bytes}").tobytes()
                    ends = ends + np.arange(len(ends))
                    cuts = (ends * id_bytes).tolist()
                    records = frame([closed[a:b] for a, b in zip(cuts, cuts[1:])])
                    out.write(b"".join(records))
                    n, sizes = len(records), np.array([len(r) for r in records])
                    counts = np.diff(ends)
                    columns = [ids_of[row : row + n], np.full(n, number, np.int32), pa.array([name] * n), offset + np.cumsum(sizes) - sizes, before + ends[:-1], counts, np.full(n, id_bytes, np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "file_no", "file", "offset", "ids_before", "n_tokens", "id_bytes"])
                    offset, before = offset + int(sizes.sum()), before + int(ends[-1])
        finally:
            if out:
                out.close()

    store, path = open_folder(folder)
    store.create_dir(path)
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(rows.mapInArrow(write, INDEX), path=f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read indexed records back and check them: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian unsigned
    32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            rows = batch.to_pandas()
            rows["bytes"] = rows["n_tokens"] * rows["id_bytes"] + FRAME
            run = (rows["file"].ne(rows["file"].shift()) | (rows["bytes"].groupby(rows["file"]).cumsum() // (32 << 20)).diff().ne(0)).cumsum()
            for _, part in rows.groupby(run, sort=False):
                first = int(part["offset"].min())
                with store.open_input_file(f"{path}/{part['file'].iloc[0]}") as source:
                    data = source.read_at(int((part["offset"] + part["bytes"]).max()) - first, first)
                payloads = unframe(data, (part["offset"] - first).tolist())
                ids = [np.frombuffer(p, f"<u{size}").astype("<u4").tobytes() for p, size in zip(payloads, part["id_bytes"])]
                keys = batch.column("doc_id").take(pa.array(part.index))
                yield pa.RecordBatch.from_arrays([keys, pa.array(part["start"]), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("file_ids"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("file_ids").over(earlier), F.lit(0)).alias("files_before"))
    placed = index.join(files, "file_no").withColumn("start", F.col("files_before") + F.col("ids_before"))
    return placed.sortWithinPartitions("file_no", "offset").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
