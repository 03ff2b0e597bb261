"""Join and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows;
    otherwise return it unchanged so the planner shuffles both sides."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``max(task slots, shuffle partitions,
    input partitions)`` partitions, so partitions never grow beyond the input's.

    Text stages cost far more CPU per byte than the planner's size-based partition
    coalescing assumes: a table stored as one row group would otherwise be tokenised
    or parsed by a single task.  The explicit count keeps the adaptive planner from
    merging these partitions back, and a later window, aggregate or join on the same
    keys (with the session's shuffle partition count) reuses this partitioning instead
    of shuffling again.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n = max(spark.sparkContext.defaultParallelism, shuffle, df.rdd.getNumPartitions())
    return df.repartition(n, *keys) if keys else df.repartition(n)
