"""Where jobs write: the shared checkpoint folder of the cluster.

Jobs that write tables or keep streaming state place them under the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage; only a
local-mode session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` (a static setting), else the
    context's checkpoint folder; a local-mode session with neither gets a private
    temporary folder, a cluster session raises."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="pagemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<checkpoint>/pagemill/<job>/<time>-<uuid>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/pagemill/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into a parquet table under the shared work folder and read
    it back, cutting the lineage.

    Used for expensive results that several branches of a plan read (parsed pages,
    the candidate batch), so the HTML stage and the feed parsing run once and a lost
    executor re-reads the written table instead of re-parsing.  Unlike an RDD
    checkpoint of an uncached plan, this computes the rows a single time.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
