"""Packing texts into token sequences of a fixed length.

Texts longer than a sequence are cut; everything else stays whole.  Pieces are placed by
the sum-of-squares rule: of all open sequences with room, the one whose use leaves the
smallest sum, over every possible gap, of the squared number of open sequences with that
gap.  That keeps gaps of all sizes at hand for what is still to come.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.tokens import encoder
from pagemill.llm.workers import share_package
from pagemill.sources.workspace import materialize

END_ID = 2


def cut(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = END_ID,
        id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of every text: ``doc_id``, ``piece`` from 0, ``start`` (ids of the text
    before it), ``length``, ``ids_crc32`` and, if asked for, ``ids`` as little-endian
    unsigned 32-bit integers.

    A text's ids are followed by ``end_id``; null and empty texts are that id alone.  All
    pieces but the first have ``capacity`` ids.
    """
    share_package(docs.sparkSession)
    end = int(end_id).to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part)) + ((part,) if with_ids else ()))
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return rows.mapInArrow(pieces, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece, all pieces shorter than
    ``capacity``.  Longest first; a new sequence is opened only if no open one has room."""
    open_at = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Change of the sum of squares when a gap g becomes g - size.  A gap that closes
        # only leaves its count; any other also joins the count of what it becomes.
        gaps = open_at[size:capacity]
        change = np.where(gaps > 0, 1 - 2 * gaps, never)
        change[1:] += np.where(gaps[1:] > 0, 1 + 2 * open_at[1:capacity - size], 0)
        best = int(change.argmin())
        gap = size + best
        if change[best] == never:
            gap, sequence, opened = capacity, opened, opened + 1
        else:
            sequence = waiting[gap].pop()
            open_at[gap] -= 1
        where[i], offset[i] = sequence, capacity - gap
        if gap > size:
            waiting[gap - size].append(sequence)
            open_at[gap - size] += 1
    return where, offset


def pack(pieces: DataFrame, capacity: int = 1024, group_size: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (any columns with ``length``).

    ``pieces`` must be a stored table, so that its rows number alike each time.  Pieces
    that fill a sequence need no partner.  The others are dealt evenly into groups of about
    ``group_size``, packed side by side; a group leaves only its last few sequences
    unfilled, so groups cost next to nothing and no task grows with the corpus.
    """
    columns = pieces.columns
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    full = numbered.where(F.col("length") >= capacity).select(
        *columns, (2 * F.col("_row") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = numbered.where(F.col("length") < capacity)
    groups = max(1, round(loose.count() / group_size))
    loose = loose.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.drop(columns=["_group", "_row"]).assign(
            sequence_id=2 * (sequence * groups + rows["_group"].to_numpy()), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in full.schema)
    return full.unionByName(loose.groupBy("_group").applyInPandas(pack_group, schema))


def pack_texts(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, with_ids: bool = False,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack whole texts.  Repeated rows are packed as often as they occur; columns
    beside id and text are ignored.  With token ids the groups that are packed side by side
    are smaller, since a task holds those of a whole group."""
    return pack(materialize(cut(docs, tokenizer_file, capacity, id_col=id_col, text_col=text_col,
                                with_ids=with_ids)), capacity, 10_000 if with_ids else 50_000)
