"""Sinks: page appends, term-table upserts and snapshot versions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pagemill import jobs
from pagemill.operators import weights as WT
from pagemill.plans.term_index import TermTable
from pagemill.schemas import DOCWORD


def folder():
    return tempfile.mkdtemp(prefix="pagemill-sink-")


def test_upsert_updates_only_tf_and_tfidf(spark):
    stored = spark.createDataFrame([(10, 1, "a", 2.0, 0.5, 0.1), (11, 1, "gone", 1.0, 0.2, 0.3)], DOCWORD)
    incoming = spark.createDataFrame([(1, "a", 3.0, 0.6, 0.2), (2, "", 2.0, 1.0, 0.4)],
                                     "pageid bigint, word string, cnt double, tf double, tfidf double")
    table = TermTable(spark, stored, folder())
    out = {(r.pageid, r.word): r for r in table.merge(incoming).collect()}
    assert (out[(1, "a")].id, out[(1, "a")].cnt, out[(1, "a")].tf, out[(1, "a")].tfidf) == (10, 2.0, 0.6, 0.2)
    assert (out[(1, "gone")].id, out[(1, "gone")].tf) == (11, 0.2)
    new = out[(2, "")]
    assert new.id not in (10, 11) and (new.cnt, new.tf, new.tfidf) == (2.0, 1.0, 0.4)
    # A second run with the same input changes nothing.
    again = {(r.pageid, r.word): tuple(r) for r in table.merge(incoming).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}
    assert table.snapshots.versions() == [1, 2]


def test_new_ids_are_distinct_and_above_stored(spark):
    stored = spark.createDataFrame([(100, 1, "x", 1.0, 1.0, 1.0)], DOCWORD)
    incoming = spark.range(500).select(F.col("id").alias("pageid"), F.lit("w").alias("word"),
                                       F.lit(2.0).alias("cnt"), F.lit(0.5).alias("tf"), F.lit(0.1).alias("tfidf"))
    merged = WT.upsert_terms(stored, incoming, WT.next_id(stored)).collect()
    ids = [r.id for r in merged]
    assert len(ids) == len(set(ids)) == 501
    assert min(i for i in ids if i != 100) > 100


def test_ingest_covers_every_candidate_once(spark, sf001):
    ingest = jobs._ingest(spark, sf001)
    accepted = {r.url for r in ingest.accepted().collect()}
    rejected = {r.item for r in ingest.rejections().collect()}
    stored = {r.url for r in ingest.pages.select("url").collect()}
    items = set()
    for r in ingest.resolved().collect():
        items.add(r.url if r.url is not None else r.link)
    assert accepted.isdisjoint(rejected)
    assert items == accepted | rejected | (items & stored)


def test_index_refresh_rerun_gives_same_table(spark, sf001):
    from pagemill.sources.tables import Tables
    t = Tables(spark, sf001)
    table = TermTable(spark, t.docword_store, folder())
    weights = jobs.corpus_weights(t.corpus_pages, t.tagged_pages)
    first = sorted(map(tuple, table.merge(weights).collect()))
    again = sorted(map(tuple, table.merge(weights).collect()))
    assert first == again
    stored = {(r.pageid, r.word): r.id for r in t.docword_store.collect()}
    merged = {(r[1], r[2]): r[0] for r in first}
    assert all(merged[k] == v for k, v in stored.items())
    assert len(set(merged.values())) == len(merged)
