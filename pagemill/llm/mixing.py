"""Mixing sources to target weights.

Each source gets a share of the whole in proportion to its weight, but no more than
``most_epochs`` times what it holds.  A target of 2.4 times a source means two complete
passes and then 0.4 of the source, drawn without replacement so that better documents are
likelier to be in it (Efraimidis and Spirakis, 2006): every document gets the key
``-ln(u) / weight`` and the smallest keys fill the rest of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.running import running_totals

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_GAP = r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Runs without ASCII white space in the whole text; null: 0.

    Every word becomes one character and those are counted: ``regexp_count`` would hold
    all words of a text in an array."""
    trimmed = F.btrim(text.cast("string"), F.lit(WHITE_SPACE))
    return F.coalesce(F.length(F.regexp_replace(trimmed, WORD_AND_GAP, "x")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of a text's characters that are not digits or
    symbols, at least 0.05."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    odd = F.length(text) - F.length(F.translate(text, "0123456789#*$%&|<>{}[]\\^~=+_@", ""))
    return F.greatest(F.lit(0.05), 1 - odd / F.greatest(F.length(text), F.lit(1)))


def targets(sizes: DataFrame, most_epochs: int = 3) -> DataFrame:
    """Add ``target`` to sources (``source``, ``source_size``, ``weight``).

    The sum of all sizes is shared by weight.  A source whose share exceeds
    ``most_epochs`` times its size gets just that, and the excess is shared again by weight
    among the others until none exceeds it.  In order of size per weight, the sources at
    their limit come first; so one pass of running sums finds them.
    """
    ratio = F.col("source_size") / F.col("weight")
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)).cast("double").alias("_total"),
                      F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("_weights"))
    before = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.crossJoin(F.broadcast(total))
              .withColumn("_size_before", F.coalesce(F.sum("source_size").over(before), F.lit(0)))
              .withColumn("_weight_before", F.coalesce(F.sum("weight").over(before), F.lit(0))))
    rate = (F.col("_total") - most_epochs * F.col("_size_before")) / (F.col("_weights") - F.col("_weight_before"))
    held = F.when(rate * F.col("weight") <= most_epochs * F.col("source_size"), rate)
    common = ranked.agg(F.max(held).alias("_common"))
    return (sizes.crossJoin(F.broadcast(common))
            .withColumn("target", F.least(F.col("_common") * F.col("weight"),
                                          (most_epochs * F.col("source_size")).cast("double")))
            .drop("_common"))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight`` to sources: ``weights`` in turn by name, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (place % len(weights) + 1).cast("int")))


def draw(doc_id: Column, quality: Column, seed: int = 11) -> Column:
    """A document's key in the draw, ``-ln(u) / quality``; the smallest keys are drawn.  ``u``
    is a hash of the id and ``seed``, so reruns agree."""
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    return -F.ln(u) / quality


def in_blocks(docs: DataFrame, sources: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``draw`` and the number of a ``_block`` of about ``BLOCK_ROWS`` documents or fewer,
    which rises with it, to each document with words.

    ``sources`` has ``_source``, ``_rows`` and the mean ``_quality``.  Keys are exponential, so
    they lie densest at zero, where their density is the mean quality.  Blocks of equal width
    that are right there are too large nowhere, however qualities are spread."""
    scale = F.ceil(F.col("_rows") / BLOCK_ROWS) * F.col("_quality")
    return (docs.where("size > 0").select("source", "doc_id", "size", draw(F.col("doc_id"), F.col("quality"), seed).alias("draw"))
            .join(sources, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_block", F.floor(F.col("draw") * scale)).drop("_source", "_rows", "_quality"))


def plan_mix(docs: DataFrame, weigh=cyclic_weights, most_epochs: int = 3, seed: int = 11) -> DataFrame:
    """One row for each source: ``source``, ``source_size``, ``target``, ``passes`` (how
    often all of it is taken) and, for the rest of the target, the last document drawn as
    ``last_draw`` and ``last_id`` (null if none is).

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``quality`` (above 0).  ``weigh`` adds
    ``weight`` to the sources (``source``, ``source_size``).  The document that crosses the
    target is drawn if that brings the source nearer to it.

    Sources are cut into blocks of documents by their place in the draw, so the running sum
    over a source that holds a third of all rows is spread over many tasks.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"),
                                        F.avg("quality").alias("_quality"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets(weigh(sources), most_epochs).withColumn("passes", F.least(passes, F.lit(most_epochs)))
    plan = plan.withColumn("_rest", F.col("target") - F.col("passes") * F.col("source_size"))
    rows = in_blocks(docs, plan.select(F.col("source").alias("_source"), "_rows", "_quality", "_rest"), seed)
    summed = running_totals(rows, ["source"], "_block", [F.col("draw"), F.col("doc_id")], _before="size")
    last = (summed.where(F.col("_before") + F.col("size") / 2 <= F.col("_rest")).groupBy(F.col("source").alias("_source"))
            .agg(F.max(F.struct("draw", "doc_id")).alias("_last")))
    return (plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "passes", F.col("_last.draw").alias("last_draw"),
                    F.col("_last.doc_id").alias("last_id")))


def with_copies(docs: DataFrame, plan: DataFrame, quality: Column, has_words: Column, name: str = "copies",
                seed: int = 11) -> DataFrame:
    """Add how often each document (``doc_id``, ``source``) is taken under ``plan``.

    Only the plan, one row a source, is joined, so texts may ride along unshuffled.
    Documents without words are taken in complete passes only; rows that repeat an id are
    drawn together.
    """
    at = plan.select(F.struct(F.col("source"), "passes", "last_draw", "last_id").alias("_plan"))
    place = draw(F.col("doc_id"), quality, seed)
    drawn = has_words & ((place < F.col("_plan.last_draw")) | ((place == F.col("_plan.last_draw")) & (
        F.col("doc_id").isNull() | (F.col("doc_id") <= F.col("_plan.last_id")))))
    return (docs.join(at, F.col("source").eqNullSafe(F.col("_plan.source")))
            .withColumn(name, (F.col("_plan.passes") + F.coalesce(drawn, F.lit(False)).cast("long")).cast("long"))
            .drop("_plan"))
