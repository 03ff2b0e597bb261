"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random direction, drawn from a normal distribution,
and cuts the line into steps of one width; near vectors tend to fall into the same step.
Each table joins several such steps into one bucket.  Besides its own bucket a query visits
those next to it, in the order in which they are likeliest to hold its neighbours (Lv et
al., 2007), so that few tables are enough.  Everything found is ranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.workers import share_package
from pagemill.sources.workspace import materialize


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``vec_id``, ``v``) without vectors that are null, empty or zero or hold null or
    non-finite components."""
    v = F.col(vector_col).cast("array<double>")
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v"))
            .where(F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0)))


def probes(steps: np.ndarray, most: int) -> list[np.ndarray]:
    """Changes to a bucket, likeliest to succeed first.

    ``steps`` holds, for each hash function, how far into its step the query lies, from 0 to
    1.  Moving down costs that distance squared and moving up that to the upper edge; sets
    of moves are taken in order of total cost, never both ways for one function."""
    k = len(steps)
    costs = np.concatenate([steps, 1 - steps]) ** 2
    order = np.argsort(costs, kind="stable")
    found = [np.zeros(k, np.int64)]
    heap = [(costs[order[0]], (0,))]
    while heap and len(found) < most:
        cost, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < 2 * k:
            heapq.heappush(heap, (cost + costs[order[last + 1]], (*chosen, last + 1)))
            heapq.heappush(heap, (cost - costs[order[last]] + costs[order[last + 1]], (*chosen[:-1], last + 1)))
        moves = order[list(chosen)]
        if len(set(moves % k)) == len(moves):
            change = np.zeros(k, np.int64)
            change[moves % k] = np.where(moves < k, -1, 1)
            found.append(change)
    return found


class Hashing:
    """The hash functions of all tables for vectors of one length."""

    def __init__(self, length: int, width: float, tables: int, functions: int, seed: int):
        draw = np.random.default_rng([seed, length])
        self.tables, self.functions = tables, functions
        self.lines = draw.normal(size=(length, tables * functions)) / width
        self.shifts = draw.random(tables * functions)
        self.mixer = draw.integers(1, 1 << 62, functions, np.int64) | 1

    def at(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies, in steps, for each table and function."""
        return (vectors @ self.lines + self.shifts).reshape(len(vectors), self.tables, self.functions)

    def bucket(self, steps: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (steps.astype(np.int64) * self.mixer).sum(axis=-1)


class Visits:
    """Which queries visit which buckets."""

    def __init__(self, hashing: Hashing, queries: np.ndarray, visits: int):
        self.hashing = hashing
        at = hashing.at(queries)
        steps = np.floor(at)
        self.by_table = []
        for t in range(hashing.tables):
            found = [(hashing.bucket(steps[i, t] + np.array(probes(at[i, t] - steps[i, t], visits)))) for i in range(len(queries))]
            owner = np.repeat(np.arange(len(queries)), [len(f) for f in found])
            bucket = np.concatenate(found)
            order = np.argsort(bucket, kind="stable")
            self.by_table.append((bucket[order], owner[order]))

    def meet(self, vectors: np.ndarray, queries: int) -> np.ndarray:
        """True for each query and vector that share a bucket in any table."""
        met = np.zeros((queries, len(vectors)), bool)
        buckets = self.hashing.bucket(np.floor(self.hashing.at(vectors)))
        for t, (visited, owner) in enumerate(self.by_table):
            first = np.searchsorted(visited, buckets[:, t])
            count = np.searchsorted(visited, buckets[:, t], "right") - first
            vector = np.repeat(np.arange(len(vectors)), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            met[owner[place], vector] = True
        return met


def best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` smallest scores of each query, ties to the smaller id."""
    order = np.lexsort((vec_id, score, query))
    query, score, vec_id = query[order], score[order], vec_id[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < count
    return query[keep], score[keep], vec_id[keep]


def typical_distance(rows: DataFrame, sample: int = 2000, seed: int = 3) -> float:
    """The median distance to the tenth nearest of up to ``sample`` vectors, chosen by a
    hash of their id, among each other; it sets the width of a hash step."""
    held = [r.v for r in rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(sample).select("v").collect()]
    sizes = {len(v) for v in held}
    if len(held) < 2:
        return 1.0
    x = np.array([v for v in held if len(v) == max(sizes, key=lambda n: sum(len(v) == n for v in held))])
    squares = (x ** 2).sum(axis=1)
    distances = np.sqrt(np.maximum(squares[:, None] + squares - 2 * x @ x.T, 0))
    tenth = np.sort(distances, axis=1)[:, min(10, len(x) - 1)]
    return float(np.median(tenth)) or 1.0


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, count: int, hashing: Hashing | None,
                 visits: int) -> DataFrame:
    """The ``count`` nearest vectors to each of a block of queries that each task finds among
    its own rows; with ``hashing`` only those in visited buckets are compared."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, Visits(hashing, queries, visits) if hashing else None))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, visited = shared.value
        held = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        limit = np.full(len(ids), np.inf)
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                same = np.flatnonzero(pc.list_value_length(batch.column(1)).to_numpy() == queries.shape[1])
                if not len(same):
                    continue
                batch = batch.take(pa.array(same))
                x = batch.column(1).flatten().to_numpy().reshape(len(same), -1)
                vec_id = batch.column(0).to_numpy()
                met = visited.meet(x, len(ids)) if visited else np.ones((len(ids), len(x)), bool)
                met &= ids[:, None] != vec_id
                query, vector = np.nonzero(met)
                score = np.concatenate([np.sqrt(((x[vector[i:i + 50_000]] - queries[query[i:i + 50_000]]) ** 2).sum(axis=1))
                                        for i in range(0, len(query), 50_000)] or [np.zeros(0)])
                near = score <= limit[query]
                new = query[near], score[near], vec_id[vector[near]]
                held = best(*map(np.concatenate, zip(held, new)), count)
                full = np.flatnonzero(np.bincount(held[0], minlength=len(ids)) == count)
                limit[full] = held[1][np.searchsorted(held[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[2]), pa.array(held[1])],
                                         ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, tables: int = 24, functions: int = 8,
                       visits: int = 60, width: float = 1.5, seed: int = 17, block: int = 1000, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``count`` nearest of ``vectors``
    found for each of ``queries`` by Euclidean distance, the query's own id left out, ties
    to the smaller id.

    ``width`` is the step of a hash function in units of the typical distance to the tenth
    neighbour.  Queries go to the vectors in blocks of about ``block``, with the buckets that they
    visit; every task keeps only the nearest it has seen, so no list of candidates is
    shuffled.  Of equal vectors only the ``count + 1`` smallest ids are searched, which are
    all that can rank.  Queries whose buckets hold fewer than ``count`` others are compared
    with all vectors.  Unusable vectors and those of another length than the query's take no
    part; of rows that repeat an id one counts.
    """
    share_package(vectors.sparkSession)
    copies = Window.partitionBy("v").orderBy("vec_id")
    held = materialize(usable(vectors, id_col, vector_col).dropDuplicates(["vec_id"])
                       .withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= count + 1).drop("_n"))
    asked = materialize(usable(queries, id_col, vector_col).dropDuplicates(["vec_id"]).withColumn("_length", F.size("v")))
    blocks = asked.groupBy("_length").agg(F.ceil(F.count("*") / block).alias("_blocks"))
    asked = materialize(asked.join(blocks, "_length").withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.col("_blocks"))))
    step = width * typical_distance(held)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    results = held.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for part in asked.select("_length", "_block").distinct().orderBy("_length", "_block").collect():
        rows = asked.where((F.col("_length") == part[0]) & (F.col("_block") == part[1])).orderBy("vec_id").collect()
        ids, points = np.array([r.vec_id for r in rows]), np.array([r.v for r in rows])
        hashing = Hashing(part[0], step, tables, functions, seed)
        found = materialize(search_block(held, ids, points, count, hashing, visits))
        enough = {r[0] for r in found.groupBy("query_id").count().where(F.col("count") >= count).select("query_id").collect()}
        short = np.array([i not in enough for i in ids.tolist()])
        if short.any():
            found = found.unionByName(search_block(held, ids[short], points[short], count, None, visits)).distinct()
        results = results.unionByName(found)
    return (results.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
