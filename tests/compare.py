"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["search_keywords", "feed_captures", "http_captures", "corpus_pages", "tagged_pages",
          "docword_store", "lexicon"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, digits))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "asDict"):
        return (3, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return (3, tuple(_norm(x, digits) for x in v.values()))
    if isinstance(v, bool):
        return (4, v)
    if isinstance(v, int):
        return (1, round(float(v), digits))
    return (5, str(v))


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql):
    return con.execute(sql).fetchall()


def assert_same(spark_rows, duck_rows, digits=9, columns=None):
    a = sorted(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows\nonly spark: {only_a}\nonly sql: {only_b}")
