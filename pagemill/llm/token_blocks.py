"""Token ids as a compact binary table.

Ids are stored in blocks of up to 1,024 by patched frame of reference: the block's smallest
id is taken off all others, and the rest is packed with as many bits each as most of them
need.  The few that need more keep their low bits in place and their high bits in a list of
exceptions.  The width is the percentile of needed bits with the smallest result.

The table is a folder of Parquet files in ascending order of document.  A row is a
document: its place in the whole sequence of ids, its blocks as one binary value, and an
index of where each block starts, so a reader can skip to any part of a long document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tokens import encoder
from pagemill.llm.workers import share_package

BLOCK = 1024
END_ID = 2
HEADER = np.dtype([("least", "<u4"), ("count", "<u2"), ("width", "u1"), ("patch_width", "u1"), ("patches", "<u2")])


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each value, one after the other, lowest bit first."""
    if not width or not len(values):
        return b""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(data: np.ndarray, count: int, width: int) -> np.ndarray:
    if not width or not count:
        return np.zeros(count, np.uint32)
    bits = np.unpackbits(data, count=count * width, bitorder="little").reshape(count, width)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def byte_length(count: int, width: int) -> int:
    return (count * width + 7) // 8


def encode_block(ids: np.ndarray) -> bytes:
    """A header, the packed low bits, the places of the exceptions and their high bits."""
    least = ids.min()
    rest = ids - least
    needed = np.frexp(rest.astype(np.float64))[1]
    at_width = np.bincount(needed, minlength=33)
    over = len(ids) - np.cumsum(at_width)  # values that need more bits than each width
    most = int(needed.max())
    widths = np.arange(most + 1)
    size = len(ids) * widths + over[:most + 1] * (16 + most - widths)
    width = int(size.argmin())
    odd = np.flatnonzero(needed > width)
    header = np.array([(least, len(ids), width, most - width, len(odd))], HEADER)
    return b"".join([header.tobytes(), pack_bits(rest, width), odd.astype("<u2").tobytes(),
                     pack_bits(rest[odd] >> np.uint32(width), most - width)])


def decode_block(data: np.ndarray) -> np.ndarray:
    head = data[:HEADER.itemsize].view(HEADER)[0]
    count, width, patch_width, patches = (int(head[k]) for k in ("count", "width", "patch_width", "patches"))
    at = HEADER.itemsize
    ids = unpack_bits(data[at:at + byte_length(count, width)], count, width)
    if patches:
        at += byte_length(count, width)
        odd = np.frombuffer(data[at:at + 2 * patches].tobytes(), "<u2")
        high = unpack_bits(data[at + 2 * patches:], patches, patch_width)
        ids[odd] |= high << np.uint32(width)
    return ids + head["least"]


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of a document and the byte at which each starts."""
    blocks = [encode_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])]).tolist()


def decode_ids(data: bytes, starts: list[int], first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a document, or of some of its blocks."""
    raw = np.frombuffer(data, np.uint8)
    bounds = [*starts, len(data)]
    chosen = range(len(starts))[first_block:last_block]
    return np.concatenate([decode_block(raw[bounds[i]:bounds[i + 1]]) for i in chosen] or [np.zeros(0, np.uint32)])


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, followed by ``end_id``, and write the table to ``path``.

    Documents are range-partitioned by id, so file ``n`` holds smaller ids than file
    ``n + 1`` and each file is sorted; documents without an id come first and repeated rows
    follow each other.  Null and empty texts are ``end_id`` alone.
    """
    share_package(docs.sparkSession)
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file).encode
        file, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(words(t.as_py()) + end, "<u4") for t in batch.column(1)]
            packed = [encode_ids(i) for i in ids]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            ends = start + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([file] * len(ids), pa.int32()), pa.array(ends - counts), pa.array(counts),
                 pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.list_(pa.int32()))],
                ["doc_id", "file", "start_in_file", "n_tokens", "blocks", "block_starts"])
            start = int(ends[-1]) if len(ids) else start

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, file int, start_in_file long, n_tokens long, blocks binary, block_starts array<int>")
     .write.parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``: the number of ids of all documents before each.

    That takes one sum for each file, found from the counts alone and small enough to send
    to every task, so the blocks themselves stay where they are."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.groupBy("file").agg(F.sum("n_tokens").alias("sum")).select(
        "file", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("ahead"))
    return rows.join(F.broadcast(ahead), "file").withColumn("start", F.col("ahead") + F.col("start_in_file")).drop("ahead", "file", "start_in_file")


def digests(stored: DataFrame) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``) of stored documents, from their
    decoded ids; the checksum is over little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [decode_ids(b.as_py(), s.as_py()) for b, s in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, ids), pa.int64()),
                 pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("doc_id", "start", "blocks", "block_starts").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
