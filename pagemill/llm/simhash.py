"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, one vote of all word shingles each, so texts that share most
shingles differ in few bits.  Fingerprints that differ in at most ``max_bits`` bits are
found without comparing all pairs: cut into ``max_bits // 2 + 1`` segments, two of them
must have a segment that differs in at most one bit.  Each segment is therefore indexed
once per bit with that bit left out; equal entries are joined and their distance checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.components import connected_components
from pagemill.llm.workers import share_package
from pagemill.sources.workspace import materialize

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: bit b is set if it is set in over half of the 64-bit
    hashes (XXH64, seed 42) of its shingles, repeats included.

    Words are runs without ASCII white space, A-Z in lower case.  A text of fewer words
    than a shingle has one shingle, all of them; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    ends = ends[-n:]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        part = slice(i, min(n, i + SHINGLES_AT_ONCE))
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part].tolist(), ends[part].tolist())],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(``doc_id``, ``bits``): the fingerprint of each row's whole text as a signed long."""
    share_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, bits long")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``), a < b, of distinct fingerprints in the column ``bits`` that
    differ in 1 to ``max_bits`` bits, each once.

    A pair can meet in several index entries.  It is kept only in the first segment that
    qualifies and, there, at the bit that differs (the lowest if none does).  That and the
    distance are conditions of the join itself, so no candidate list is ever written.
    The index has 64 rows for each fingerprint, which the planner's size estimate leaves
    out; the merge hint keeps it from being gathered on the driver as a small table.
    """
    count = max_bits // 2 + 1
    bounds = [64 * i // count for i in range(count + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(bounds, bounds[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    entries = [(s, bit, signed(mask), signed(mask & ~(1 << bit)), signed(1 << bit))
               for s, (mask, lo, hi) in enumerate(zip(masks, bounds, bounds[1:])) for bit in range(lo, hi)]
    index = F.array(*[F.struct(F.lit(bit).alias("bit"), F.col("bits").bitwiseAND(F.lit(kept)).alias("rest"))
                      for _, bit, _, kept, _ in entries])
    rows = prints.select("bits").distinct().select("bits", F.inline(index))
    a, b = rows.alias("a"), rows.alias("b")
    differ = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    segment_of = {bit: s for s, bit, *_ in entries}
    first = F.lit(False)
    for s in range(count):
        within = F.bit_count(differ.bitwiseAND(F.lit(signed(masks[s]))))
        earlier = [F.bit_count(differ.bitwiseAND(F.lit(signed(masks[e])))) > 1 for e in range(s)]
        lowest = bounds[s]
        here = (F.col("a.bit") >= bounds[s]) & (F.col("a.bit") < bounds[s + 1])
        for condition in earlier:
            here = here & condition
        at_bit = F.expr("(shiftrightunsigned(a.bits ^ b.bits, a.bit) & 1) = 1")
        first = first | (here & F.when(within == 0, F.col("a.bit") == lowest).otherwise(at_bit))
    assert len(segment_of) == 64
    return a.join(b.hint("merge"), (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.bits") < F.col("b.bits")) & (F.bit_count(differ) <= max_bits) & first
                  ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for each row.

    ``component_id`` is the smallest id that the row reaches over links between
    fingerprints at most ``max_bits`` bits apart, itself included.  Equal texts, repeated
    rows and all texts without words share a fingerprint and so a group.  Rows without an
    id are grouped like others but never name a group; a group of only such rows has a
    null ``component_id``.  Columns beside id and text are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_pairs(prints, max_bits), "a", "b")
    joined = nodes.join(roots, nodes.bits == roots.node, "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    names = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.join(names, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
