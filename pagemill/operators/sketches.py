"""Approximate reports: distinct URLs per keyword and the corpus's top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(rows: DataFrame, key: str, value: str, name: str, rsd: float = 0.01,
                            exact_below: int = 100) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key``.

    Keys whose estimate is small are counted exactly, so small counts carry no
    error: only their rows are de-duplicated, and those keys hold few distinct values
    by construction.  The margin over ``exact_below`` covers the sketch's error.
    """
    est = rows.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("est"))
    margin = int(exact_below * (1 + 10 * rsd)) + 1
    small = est.where(F.col("est") < margin).select(key)
    exact = (rows.join(small, key, "left_semi").select(key, value).distinct()
             .groupBy(key).agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, key, "left")
            .select(key, F.coalesce(F.col("exact"), F.col("est")).cast("double").alias(name)))


def top_terms(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words with the largest total count.

    Totals are a partial-then-final aggregate (a hot word is combined map-side) and
    the top k is a per-partition top-k merged once, so no step holds more than k
    rows per partition.  The totals are exact, which satisfies any error bound.
    """
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("total_estimate"))
    return totals.orderBy(F.col("total_estimate").desc(), F.col("word").asc()).limit(k)
