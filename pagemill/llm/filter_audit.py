"""How text filters interact: what each removes, depending on which ran before it.

Each document gets the set of filters that it fails.  Only the number of documents with
each set is needed to know what any order of the filters keeps and removes.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from pagemill.functions.joins import broadcast_if_small
from pagemill.llm.workers import share_package
from pagemill.sources.workspace import materialize

# A: few words.  B: few different words.  C: many capitals.  D: marks of markup or code.
# E: a text that an earlier document has.
FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))  # of a character in UTF-8


def text_failures(text: bytes) -> int:
    """Which of A to D a text fails, as bits from the lowest."""
    words = text.split()
    count = lambda chars: len(text) - len(text.translate(None, chars))
    failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
              100 * count(CAPITALS) > 3 * (len(text) - count(NOT_FIRST_BYTES)), count(MARKS) > 0]
    return sum(fails << i for i, fails in enumerate(failed))


@F.arrow_udf(IntegerType())
def failures(texts: pa.Array) -> pa.Array:
    return pa.array([text_failures(t.as_py()) for t in texts], pa.int32())


def repeated_texts(rows: DataFrame, hashes: DataFrame, slice_rows: int = 10_000) -> DataFrame:
    """The ``rows`` (``doc_id``, ``text``, ``hash``) whose text a row of smaller id has too.

    ``hashes`` holds the ``hash`` of every row.  Only texts whose hash occurs twice are
    compared, each with the smallest id of its text; the rows of a text with many copies are
    dealt over several tasks.
    """
    shared = materialize(hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select("hash", F.ceil(F.col("n") / slice_rows).alias("slices")))
    copies = rows.join(broadcast_if_small(shared), "hash")
    firsts = copies.groupBy("hash", "text", "slices").agg(F.min("doc_id").alias("first")).select(
        "hash", "text", "first", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    c, f = copies.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices")).alias("c"), firsts.alias("f")
    same = [F.col(f"c.{name}") == F.col(f"f.{name}") for name in ("hash", "slice", "text")]
    return c.join(f, [*same, F.col("f.first") < F.col("c.doc_id")], "left_semi").select(*rows.columns)


def failure_sets(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """(``part``, ``good``, ``toxic``, ``failed``, ``docs``): the number of documents for each
    set of failed filters, written as their letters."""
    share_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    marked = materialize(rows.select("doc_id", "part", "hash", failures(F.col("text").cast("binary")).alias("failed"), F.lit(1).alias("docs")))
    repeated = repeated_texts(rows, marked.select("hash")).select("doc_id", "part", "hash", F.lit(1 << FILTERS.index("E")).alias("failed"), F.lit(0).alias("docs"))
    failed = marked.unionByName(repeated).groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("bits"), F.sum("docs").alias("docs"))
    is_one = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(is_one("quality").alias("good"), is_one("toxic"))
    letters = F.concat(*[F.when(F.col("bits").bitwiseAND(1 << i) != 0, name).otherwise("") for i, name in enumerate(FILTERS)])
    return (failed.join(known, "doc_id", "left")
            .groupBy("part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), letters.alias("failed"))
            .agg(F.sum("docs").alias("docs")))


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """What each filter does at each step of each order, for each value of ``part``.

    ``docs`` has ``doc_id``, ``text`` and the columns of ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  The result has ``part``, ``filter_order``, ``step`` and the
    numbers of documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail
    its filter but were gone), ``unique_fails`` (they fail only its filter), ``good_lost`` and
    ``toxic_lost`` (removed by it, labelled so), and ``shapley``: what its filter removes,
    summed over all orders.

    A null text is empty and a null part is ''.  Repeated rows are documents of their own and
    don't make each other copies, nor does a row without an id.  No documents give no rows.
    """
    sets = materialize(failure_sets(docs, labels, part))
    steps = (sets.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.col("filter_order").substr(F.col("step"), F.lit(1)))
             .withColumn("before", F.expr("length(translate(substring(filter_order, 1, step - 1), failed, '')) < step - 1")))
    fails, before = F.col("failed").contains(F.col("filter")), F.col("before")
    docs_if = lambda name, condition: F.sum(F.when(condition, F.col("docs")).otherwise(0)).alias(name)
    return (steps.groupBy("part", "filter_order", "step", "filter")
            .agg(docs_if("kept", ~fails & ~before), docs_if("removed", fails & ~before), docs_if("redundant", fails & before),
                 docs_if("unique_fails", F.col("failed") == F.col("filter")),
                 docs_if("good_lost", fails & ~before & F.col("good")), docs_if("toxic_lost", fails & ~before & F.col("toxic")))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter"))
