"""Approximate reports stay within their stated error."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pagemill import jobs
from pagemill.operators.sketches import approx_distinct_per_key


def test_distinct_urls_exact_when_small(spark, sf001):
    got = {r.keyword: r.urls_estimate for r in jobs.approx_distinct_urls_per_keyword(spark, sf001).collect()}
    exact = (jobs.redirect_resolution(spark, sf001).where(F.col("url").isNotNull())
             .groupBy("keyword").agg(F.countDistinct("url").alias("n")).collect())
    assert got == {r.keyword: float(r.n) for r in exact}


def test_distinct_estimate_within_bounds_for_large_groups(spark):
    rows = spark.range(20000).select((F.col("id") % 2).alias("k"), (F.col("id") % 7000).alias("v"))
    got = {r.k: r.est for r in approx_distinct_per_key(rows, "k", "v", "est").collect()}
    assert abs(got[0] - 3500) / 3500 < 0.1 and abs(got[1] - 3500) / 3500 < 0.1


def test_length_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {r.kind: r for r in jobs.approx_body_length_quantiles(spark, root).collect()}
    pages = pd.read_parquet(os.path.join(root, "corpus_pages.parquet"))
    kind = np.where(pages.url.str.contains("news.portal.example", regex=False), "news",
                    np.where(pages.url.str.contains("blog.portal.example", regex=False), "blog", "unsupported"))
    pages["kind"], pages["n"] = kind, pages.body.str.len()
    for k, g in pages.groupby("kind"):
        lengths = np.sort(g.n.to_numpy())
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[k], col)
            lo, hi = np.searchsorted(lengths, v, "left"), np.searchsorted(lengths, v, "right")
            target = q * len(lengths)
            assert lo - 0.01 * len(lengths) - 1 <= target <= hi + 0.01 * len(lengths) + 1
