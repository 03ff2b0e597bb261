"""Running totals over data of any size, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: list[str], block: str, order: list[Column], **totals: str) -> DataFrame:
    """For each ``name=value`` add ``name``: the sum of the column ``value`` over the rows of
    the same ``group`` that come before, in the order of ``block`` and then ``order``.

    ``block`` must rise with the order and split a group into parts that fit one task.
    Each block is summed on its own; only those sums, one row a block, are gathered by
    group.  So a group that holds a third of all rows is still spread over many tasks.
    """
    keys = [*group, block]
    so_far = (Window.unboundedPreceding, -1)
    blocks = Window.partitionBy(*group).orderBy(block).rowsBetween(*so_far)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*so_far)
    zero = F.lit(0)
    sums = df.groupBy(*keys).agg(*[F.sum(value).alias(name) for name, value in totals.items()]).select(
        F.struct(*keys, *[F.coalesce(F.sum(name).over(blocks), zero).alias(name) for name in totals]).alias("_ahead"))
    within = df.select("*", *[F.coalesce(F.sum(value).over(inside), zero).alias(name) for name, value in totals.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_ahead.{k}")) for k in keys]
    return within.join(sums, on=same).withColumns(
        {name: F.col(name) + F.col(f"_ahead.{name}") for name in totals}).drop("_ahead")
