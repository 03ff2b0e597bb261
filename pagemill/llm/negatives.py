"""Hard negatives for contrastive training by exact integer inner products.

Several candidates share one multiplication (Kronecker substitution): their components are
made non-negative by a bias and put side by side into separate fields of one wide integer.
Multiplied with an anchor's components and summed up, the fields hold the products of all
of them, as long as none outgrows its field.  The wide integers are kept in doubles, which
are exact up to 53 bits and which matrix products are fastest with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.nearest import best
from pagemill.llm.workers import share_package
from pagemill.sources.workspace import materialize, new_run_folder

EXACT_BITS = 53
LARGEST = 1 << 26  # products of larger components might not fit a long
ROWS_AT_ONCE = 1024


class PackedProducts:
    """Inner products of a block of anchors with vectors whose components lie between
    ``low`` and ``high``."""

    def __init__(self, anchors: np.ndarray, low: int, high: int):
        self.bias = -low
        # A field holds sums from -reach to reach; adding reach makes them non-negative.
        self.reach = max(1, int(np.abs(anchors).sum(axis=1).max(initial=0)) * (high - low))
        self.width = (2 * self.reach).bit_length()
        self.fields = EXACT_BITS // self.width
        self.anchors = anchors.T.astype(np.float64) if self.fields else anchors.T
        self.of_bias = self.bias * anchors.sum(axis=1)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each vector, one column for each anchor."""
        if not self.fields:
            return vectors @ self.anchors
        rows = -(-len(vectors) // self.fields)
        wide = np.zeros((rows, vectors.shape[1]))
        for field in range(self.fields):
            part = vectors[field * rows:(field + 1) * rows]
            wide[:len(part)] += (part + self.bias) * float(1 << field * self.width)
        sums = (wide @ self.anchors).astype(np.int64) + sum(self.reach << field * self.width for field in range(self.fields))
        mask = (1 << self.width) - 1
        fields = [((sums >> field * self.width) & mask) - self.reach for field in range(self.fields)]
        return np.concatenate(fields)[:len(vectors)] - self.of_bias


def search(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, products: PackedProducts, length: int, same_label: bool,
           bounds: list[tuple[np.ndarray, np.ndarray]], count: int) -> DataFrame:
    """(``anchor``, ``slot``, ``vec_id``, ``score``): for each anchor, by its place in ``ids``,
    and each slot, a pair of least and greatest scores in ``bounds``, the ``count`` best that
    each task finds among its own rows."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, labels, products, bounds))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, products, bounds = shared.value
        held = [(np.zeros(0, np.int64),) * 3 for _ in bounds]
        least = [low.copy() for low, _ in bounds]
        for whole in batches:
            whole = whole.take(pa.array(np.flatnonzero(pc.list_value_length(whole.column(2)).to_numpy() == length)))
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                vec_id, label = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                scores = products.scores(batch.column(2).flatten().to_numpy().reshape(len(vec_id), length))
                fits = ((label[:, None] == labels) == same_label) & (vec_id[:, None] != ids)
                for slot, (_, most) in enumerate(bounds):
                    row, anchor = np.nonzero(fits & (scores >= least[slot]) & (scores <= most))
                    new = anchor, -scores[row, anchor], vec_id[row]
                    held[slot] = best(*map(np.concatenate, zip(held[slot], new)), count)
                    anchors = held[slot][0]
                    full = np.flatnonzero(np.bincount(anchors, minlength=len(ids)) == count)
                    least[slot][full] = -held[slot][1][np.searchsorted(anchors, full, "right") - 1]
        for slot, (anchor, score, vec_id) in enumerate(held):
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(np.full(len(anchor), slot)), pa.array(vec_id), pa.array(-score)],
                                             ["anchor", "slot", "vec_id", "score"])

    found = rows.mapInArrow(find, "anchor long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, block: int = 4096) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``) for rows of (``vec_id``, ``label``, ``v``), ``v`` an array of integers.

    A row's score is its inner product with the anchor; higher ones come first, ties by the
    smaller id.  The ``positives`` best other rows of an anchor's label are its positives.
    For each of them the ``negatives`` best rows of other labels follow whose score is
    between the two percentages of the positive's.  A positive without any has no rows.

    Rows without an id, label or vector, with a null component or one beyond 2**26 take no
    part; of rows that repeat an id the least label and vector counts.  Only vectors of equal
    length are compared.  Anchors meet all rows in blocks of about ``block``; each task keeps
    only its best finds, so neither a frequent label nor many equal vectors fill a task.
    """
    spark = rows.sparkSession
    share_package(spark)
    usable = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | (F.abs(x) > LARGEST))
    held = materialize(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("v").cast("array<long>").alias("v"))
                       .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
                       .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.label", "row.v"))
    anchors = held.where(is_anchor(F.col("vec_id"))).withColumn("length", F.size("v"))
    ranges = {r.length: r for r in held.groupBy(F.size("v").alias("length")).agg(F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias("high")).collect()}
    folder, found = new_run_folder(spark, "hard-negatives"), False
    for length, anchor_count in sorted(anchors.groupBy("length").count().collect()):
        low, high = ranges[length].low or 0, ranges[length].high or 0
        blocks = -(-anchor_count // block)
        for number in range(blocks):
            part = anchors.where((F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)).orderBy("vec_id").collect()
            if not part:
                continue
            ids, labels = np.array([r.vec_id for r in part]), np.array([r.label for r in part])
            products = PackedProducts(np.array([r.v for r in part], np.int64).reshape(len(part), length), low, high)
            lowest, highest = np.full(len(ids), np.iinfo(np.int64).min), np.full(len(ids), np.iinfo(np.int64).max)
            near = search(held, ids, labels, products, length, True, [(lowest, highest)], positives).collect()
            # An anchor without a positive in a slot accepts no score there.
            positive_id, score = np.zeros((positives, len(ids)), np.int64), np.zeros((positives, len(ids)), np.int64)
            bounds = np.tile([[[1]], [[0]]], (1, positives, len(ids)))
            for r in near:
                positive_id[r.rank - 1, r.anchor], score[r.rank - 1, r.anchor] = r.vec_id, r.score
                bounds[:, r.rank - 1, r.anchor] = -(-least_percent * r.score // 100), most_percent * r.score // 100
            names = spark.createDataFrame([(a, s, int(ids[a]), int(positive_id[s, a]), int(score[s, a])) for s in range(positives) for a in range(len(ids))],
                                          "anchor long, slot long, anchor_id long, positive_id long, positive_score long")
            far = search(held, ids, labels, products, length, False, list(zip(*bounds)), negatives)
            far.join(F.broadcast(names), ["anchor", "slot"]).select(
                "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/part={length}-{number}")
            found = True
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(schema).parquet(f"{folder}/part=*") if found else spark.createDataFrame([], schema)
