"""Database tables as sources and sinks.

The stored page and term tables may live in a relational database instead of
parquet.  Reads are range-partitioned on a numeric column so many tasks read in
parallel; appends go through Spark's batched JDBC writer.  A term-table upsert writes
the merged rows to a staging table; the database then applies one set-based merge
(the merge statement itself belongs to the database, not to Spark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: StructType,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Read ``table`` and shape it to ``schema`` (column order and types).

    With ``partition_column`` the read is split into ``partitions`` ranges between
    ``lower`` and ``upper``, one query per task; filters and column selections that
    follow are pushed into those queries by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; write errors raise."""
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def stage_for_merge(df: DataFrame, url: str, staging_table: str, properties: dict | None = None,
                    batch_size: int = 10_000) -> None:
    """Replace ``staging_table`` with ``df`` for a database-side merge."""
    writer = (df.write.mode("overwrite").format("jdbc").option("url", url)
              .option("dbtable", staging_table).option("batchsize", batch_size)
              .option("truncate", "true"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
