"""Months in which a term suddenly stands on far more pages than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.operators.weights import publication_months
from pagemill.sources.workspace import materialize

SAME = 1e-9  # costs that differ less are equal


def term_bursts(weights: DataFrame, pages: DataFrame) -> DataFrame:
    """(``word``, ``start_month``, ``end_month``, ``pages``, ``strength``) for each unbroken
    series of burst months.

    A month is either normal, with the word on its usual share of pages, or a burst, with
    twice that share.  Of all ways to name the months the one that explains the counts best
    is taken; entering a burst costs extra, so that chance makes none, and of equal ways the
    one with the fewest bursts counts.  Words on half of all pages or more have no bursts.
    """
    dated = materialize(weights.select("pageid", "word").distinct().join(publication_months(pages), "pageid"))
    # One row for all months together; there are as many as the corpus is old.
    months = (dated.groupBy("month").agg(F.countDistinct("pageid").alias("d"))
              .agg(F.array_sort(F.collect_list(F.struct("month", "d"))).alias("months"), F.sum("d").alias("total")))
    held = dated.groupBy("word", "month").agg(F.count(F.lit(1)).alias("r")).groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "r"))).alias("held"), F.sum("r").alias("sum"))
    words = held.crossJoin(F.broadcast(months)).withColumn("p", F.col("sum") / F.col("total")).where("p < 0.5")

    def cost(r, d, q):
        return -r * F.log(q) - (d - r) * F.log(1 - q)

    def counted(month):
        r, d = F.coalesce(F.try_element_at("held", month["month"]), F.lit(0)), month["d"]
        return F.struct(month["month"].alias("month"), r.alias("r"), cost(r, d, F.col("p")).alias("normal"), cost(r, d, 2 * F.col("p")).alias("burst"))

    # The cheapest way to each state, month by month: its cost, its bursts and their marks.
    def way(total, bursts, marks):
        return F.struct(total.alias("cost"), bursts.alias("bursts"), marks.alias("marks"))

    def cheaper(a, b):
        first = (a["cost"] < b["cost"] - SAME) | (a["cost"] <= b["cost"] + SAME) & (a["bursts"] <= b["bursts"])
        return F.when(first, a).otherwise(b)

    def step(so_far, month):
        normal, burst = so_far["normal"], so_far["burst"]
        entered = way(normal["cost"] + F.log(F.size("months")), normal["bursts"], normal["marks"])
        before, into = cheaper(normal, burst), cheaper(entered, burst)
        return F.struct(way(before["cost"] + month["normal"], before["bursts"], F.concat(before["marks"], F.lit("-"))).alias("normal"),
                        way(into["cost"] + month["burst"], into["bursts"] + 1, F.concat(into["marks"], F.lit("+"))).alias("burst"))

    start = F.struct(way(F.lit(0.0), F.lit(0), F.lit("")).alias("normal"), way(F.lit(float("inf")), F.lit(0), F.lit("")).alias("burst"))
    counts = words.select("word", "months", F.transform("months", counted).alias("counts"))
    best = F.aggregate("counts", start, step, lambda last: cheaper(last["normal"], last["burst"])["marks"])
    marked = counts.withColumn("marks", best).where(F.col("marks").contains("+"))
    bursts = (marked.select("word", "marks", F.posexplode("counts").alias("at", "m")).where(F.substring("marks", F.col("at") + 1, F.lit(1)) == "+")
              .withColumn("series", F.col("at") - F.row_number().over(Window.partitionBy("word").orderBy("at"))))
    return bursts.groupBy("word", "series").agg(
        F.min("m.month").alias("start_month"), F.max("m.month").alias("end_month"), F.sum("m.r").alias("pages"),
        F.sum(F.col("m.normal") - F.col("m.burst")).alias("strength")).drop("series")
