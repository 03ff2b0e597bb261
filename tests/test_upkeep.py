"""Upkeep jobs against the laws that tie them to the ingest jobs."""

import os

import pytest
from pyspark.sql import functions as F

from pagemill import jobs
from pagemill.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_failed_and_kept_pages_are_all_pages(spark, root):
    failed = jobs.extraction_failures(spark, root).collect()
    kept = [r.url for r in jobs.failed_page_filter(spark, root).select("url").collect()]
    pages = jobs._news_parsed(spark, root).select("url").union(jobs._blog_resolved(spark, root).select("url"))
    assert sorted([r.url for r in failed] + kept) == sorted(r.url for r in pages.collect())
    assert all(r.reason and r.fetched_at for r in failed)


def test_backlog_counts_every_waiting_candidate_once(spark, root):
    got = {}
    for r in jobs.ingest_backlog_by_day(spark, root).collect():
        got[r.stage] = got.get(r.stage, 0) + r.candidates
    candidates = jobs.candidate_url_dedup(spark, root).select("url")
    waiting = jobs.pending_page_fetches(spark, root).where("stage = 'page'").join(candidates, "url", "left_semi").count()
    frames = jobs.frame_resolution(spark, root).where("error = 'frame_not_captured'").join(candidates, "url", "left_semi").count()
    assert (got.get("page", 0), got.get("frame", 0)) == (waiting, frames)


def test_repair_keeps_known_dates_and_other_bodies(spark, root):
    got = {r.id: r for r in jobs.page_table_repair(spark, root).collect()}
    want = {r.id: r for r in jobs.page_table_dedup(spark, root).collect()}
    assert got.keys() == want.keys()
    filled = 0
    for i, old in want.items():
        new = got[i]
        assert (new.url, new.title) == (old.url, old.title) and (not old.date or new.date == old.date)
        assert "news.portal.example" in (old.url or "") or new.body == old.body
        filled += bool(not old.date and new.date)
    known = Tables(spark, root).corpus_pages.where("date <> 0").select("url").distinct()
    unknown = jobs.page_table_dedup(spark, root).where("date = 0").join(known, "url", "left_semi").agg(F.count("*")).first()[0]
    assert filled >= unknown
