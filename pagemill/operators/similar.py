"""Which pages are alike by their weighted terms: related pages and topic groups.

A page is the vector of its term weights, scaled to length 1, so the similarity of two
pages is the sum over their common terms of the products of weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.shipping import ship_worker_modules
from pagemill.sources.workspace import materialize

PAGES_A_SLICE = 2000
MOST_WORDS = 50  # pages with more words on average go into smaller slices
SLICES_IN_A_ROW = 100  # as many slices one task compares with its own


def unit_vectors(weights: DataFrame) -> DataFrame:
    """(``pageid``, ``vector``): an array of (``word``, ``weight``) in the order of the words
    for each page of ``weights`` (``pageid``, ``word``, ``tfidf``).  Pages whose weights are
    all 0 have none."""
    rows = weights.where(F.col("pageid").isNotNull() & F.col("word").isNotNull() & (F.col("tfidf") != 0))
    terms = rows.groupBy("pageid").agg(F.array_sort(F.collect_list(F.struct("word", F.col("tfidf").alias("weight")))).alias("terms"))
    # Summed up in the order of the words, so that equal pages get equal vectors.
    length = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"]))
    return terms.withColumn("length", length).select("pageid", F.transform("terms", lambda t: F.struct(
        t["word"].alias("word"), (t["weight"] / F.col("length")).alias("weight"))).alias("vector"))


def arranged(entries: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted page ids of a slice, and its (row, word, weight) entries in the order of the words."""
    page, word, weight = (x.to_numpy() for x in entries.values.flatten())
    pages, row = np.unique(page, return_inverse=True)
    order = np.lexsort((row, word))
    return pages, row[order], word[order], weight[order]


def similarities(ours, theirs, strongest: int) -> np.ndarray:
    """The similarity of each page of one slice to each page of another.  Words on at least
    ``strongest`` pages of the first are multiplied as matrices, others entry by entry."""
    (pages, row, word, weight), (others, other_row, other_word, other_weight) = ours, theirs
    known, first, n = np.unique(word, return_index=True, return_counts=True)
    at = np.searchsorted(known, other_word).clip(max=len(known) - 1)
    common = known[at] == other_word
    at, other_row, other_weight = at[common], other_row[common], other_weight[common]
    often, place = n >= strongest, np.repeat(np.arange(len(known)), n)

    def matrix(size: int, row: np.ndarray, place: np.ndarray, weight: np.ndarray) -> np.ndarray:
        held, found = often[place], np.zeros((size, often.sum()))
        np.add.at(found, (row[held], np.cumsum(often)[place[held]] - 1), weight[held])
        return found

    found = matrix(len(pages), row, place, weight) @ matrix(len(others), other_row, at, other_weight).T
    rare = ~often[at]
    at, other_row, other_weight = at[rare], other_row[rare], other_weight[rare]
    times = n[at]
    entry = np.arange(times.sum()) + np.repeat(first[at] - (np.cumsum(times) - times), times)
    np.add.at(found.reshape(-1), row[entry] * len(others) + np.repeat(other_row, times), weight[entry] * np.repeat(other_weight, times))
    return found


def nearest_pages(k: int, strongest: int):
    """A function of pairs of slices (``slice``, ``asked``, ``held``) to the ``k`` nearest pages
    of each page asked for, of those that it met in a row."""
    def best(rows: np.ndarray, ids: np.ndarray, similarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -similarity, rows))
        rows = rows[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return rows[kept], ids[order][kept], similarity[order][kept]

    def result(pages: np.ndarray, found) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pages[found[0]]), pa.array(found[1]), pa.array(found[2])], ["pageid", "related_id", "similarity"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = ours = found = None
        for batch in batches:
            for number, asked, held in zip(*batch.columns):
                if number != now:
                    if found:
                        yield result(ours[0], found)
                    now, ours = number, arranged(asked)
                    found, limit = (np.zeros(0, int), np.zeros(0, int), np.zeros(0)), np.zeros(len(ours[0]))
                theirs = arranged(held)
                alike = similarities(ours, theirs, strongest)
                alike[np.intersect1d(ours[0], theirs[0], return_indices=True)[1:]] = 0
                if not len(found[0]) and alike.shape[1] > k:
                    limit = np.partition(alike, -k, axis=1)[:, -k]
                row, column = np.nonzero(alike >= np.maximum(limit - 1e-9, 1e-12)[:, None])
                # Rounded, so that equal pages tie however their products were summed up.
                new = row, theirs[0][column], alike[row, column].round(12)
                found = best(*map(np.concatenate, zip(found, new)))
                last = np.searchsorted(found[0], np.arange(len(limit)), "right") - 1
                full = np.bincount(found[0], minlength=len(limit)) == k
                limit[full] = found[2][last[full]]
        if found:
            yield result(ours[0], found)

    return compare


def related_pages(weights: DataFrame, k: int = 10, strongest: int = 40) -> DataFrame:
    """The ``k`` other pages with the greatest similarity above 0 for each page, ties to the
    smaller id: (``pageid``, ``rank``, ``related_id``, ``similarity``).

    Pages are dealt into slices, and every slice meets every other as a product of matrices,
    so the memory of a task doesn't grow with the pages.  The work does with their square.
    Of pages with equal vectors only the ``k + 1`` smallest ids can rank, so only those are
    looked at.
    """
    ship_worker_modules()
    vectors = materialize(unit_vectors(weights))
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("pageid")
    entries = (vectors.withColumn("ranks", F.row_number().over(copies) <= k + 1)
               .select("pageid", "ranks", F.inline("vector")))
    words = materialize(entries.select("word").distinct().select("word", F.monotonically_increasing_id().alias("number")))
    entries = materialize(entries.join(words, "word").select("pageid", "ranks", "number", "weight"))
    size = vectors.agg(F.count(F.lit(1)).alias("pages"), F.sum(F.size("vector")).alias("entries")).first()
    slices = max(1, math.ceil(max(size.pages, (size.entries or 0) / MOST_WORDS) / PAGES_A_SLICE))

    def sliced(entries: DataFrame, name: str) -> DataFrame:
        return (entries.groupBy(F.pmod(F.xxhash64("pageid"), F.lit(slices)).alias("slice"))
                .agg(F.collect_list(F.struct("pageid", "number", "weight")).alias(name)))

    asked = materialize(sliced(entries, "asked")).repartitionByRange(slices, "slice")
    held = materialize(sliced(entries.where("ranks"), "held")).select("held").coalesce(math.ceil(slices / SLICES_IN_A_ROW))
    found = (asked.hint("shuffle_replicate_nl").crossJoin(held).select("slice", "asked", "held")
             .mapInArrow(nearest_pages(k, strongest), "pageid long, related_id long, similarity double"))
    nearest = Window.partitionBy("pageid").orderBy(F.desc("similarity"), "related_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("pageid", F.col("rank").cast("int").alias("rank"), "related_id", "similarity"))


def page_topic_groups(weights: DataFrame, k: int = 20, settled: float = 0.01, labels: int = 10) -> DataFrame:
    """Pages split into up to ``k`` groups by k-means: (``pageid``, ``group_no``, ``terms``),
    ``terms`` being the ``labels`` words with the greatest means in the group.

    The means start from ``k`` different vectors and are aggregates over the pages of a
    group, kept as a table by word.  The split is final once at most the share ``settled`` of
    pages lies nearer to another group's mean.  Equal pages are one weighted vector, so they
    share a group; with up to ``k`` different vectors each is a group of its own.
    """
    key = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("key")
    pages = materialize(unit_vectors(weights).select("pageid", key, "vector"))
    vectors = materialize(pages.groupBy("key").agg(F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("n")))
    terms = materialize(vectors.select("key", "n", F.explode("vector").alias("t")).select("key", "n", "t.word", "t.weight"))
    total, starts = pages.count(), Window.orderBy("key")
    groups = materialize(vectors.orderBy("key").limit(k).select("key", "n", (F.row_number().over(starts) - 1).alias("group_no")))
    if not total:
        return pages.select("pageid", F.lit(0).alias("group_no"), F.array(F.lit("")).alias("terms"))
    for step in count():
        sizes = dict(groups.groupBy("group_no").agg(F.sum("n")).collect())
        mean = lambda g: F.sum(F.when(F.col("group_no") == g, F.col("n") * F.col("weight")).otherwise(0.0)) / sizes[g]
        means = materialize(terms.join(groups.select("key", "group_no"), "key").groupBy("word").agg(*[mean(g).alias(f"m{g}") for g in sizes]))
        squares = means.agg(*[F.sum(F.col(f"m{g}") ** 2).alias(f"m{g}") for g in sizes]).first()
        # Rounded, so that a vector between two means doesn't change sides for ever.
        distance = lambda g: F.round(squares[f"m{g}"] - 2 * F.sum(F.col("weight") * F.coalesce(f"m{g}", F.lit(0.0))), 12)
        nearest = materialize(terms.join(means, "word", "left").groupBy("key", "n")
                              .agg(F.array_min(F.array(*[F.struct(distance(g).alias("distance"), F.lit(g).alias("group_no")) for g in sizes])).alias("nearest"))
                              .select("key", "n", "nearest.group_no"))
        moved = nearest.join(groups, ["key", "group_no"], "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        # At first only the starting vectors have a group.
        if moved <= (settled * total if step else 0):
            break
        groups = nearest
    heaviest = Window.partitionBy("group_no").orderBy(F.desc("mean"), "word")
    by_group = F.explode(F.array(*[F.struct(F.lit(g).alias("group_no"), F.col(f"m{g}").alias("mean")) for g in sizes]))
    named = (means.select("word", by_group.alias("m")).select("word", "m.group_no", "m.mean").where("mean > 0")
             .withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= labels)
             .groupBy("group_no").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("all"))
             .select("group_no", F.transform("all", lambda t: t["word"]).alias("terms")))
    return (pages.join(groups.select("key", "group_no"), "key").join(named, "group_no", "left")
            .select("pageid", "group_no", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))
