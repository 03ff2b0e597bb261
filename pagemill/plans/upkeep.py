"""Upkeep of the crawl: pages to look at again, the fetch backlog, repairs of the page table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import bracket_scrub, email_scrub, related_tail_scrub, route_kind
from pagemill.operators import crawl as CR
from pagemill.operators.corpus import page_table_dedup
from pagemill.plans.ingest import ntz_millis
from pagemill.profiles import PORTAL, SiteProfile


def extraction_failures(extracted: DataFrame, http: DataFrame) -> DataFrame:
    """Pages whose extraction failed, the first reason and when they were last captured."""
    failed = extracted.where(F.col("error").isNotNull()).select("url", "kind", F.col("error").alias("reason"))
    return failed.join(CR.latest_captures(http, []).select("url", "fetched_at"), "url")


def ingest_backlog_by_day(feeds: DataFrame, http: DataFrame, candidates: DataFrame, frames: DataFrame,
                          site: SiteProfile = PORTAL) -> DataFrame:
    """Candidates (``url``) that wait for a page or frame capture, by the UTC day on which
    any feed capture first showed them.  ``frames`` is the result of frame resolution."""
    seen = CR.search_feed_items(feeds, site).groupBy("link").agg(F.min("fetched_at").alias("seen"))
    hops = CR.latest_captures(http, ["location"]).select(F.col("url").alias("link"), F.col("location").alias("url"))
    found = seen.join(hops, "link").groupBy("url").agg(F.to_date(F.min("seen")).alias("day"))
    status = CR.latest_captures(http, ["status"]).select("url", "status")
    missing = frames.where(F.col("error") == "frame_not_captured").select("url", F.lit("frame").alias("_frame"))
    stage = F.when(F.col("status").isNull() | (F.col("status") != site.ok_status), F.lit("page")).otherwise(F.col("_frame"))
    waiting = (candidates.select("url").join(status, "url", "left").join(missing, "url", "left")
               .select("url", stage.alias("stage")).where(F.col("stage").isNotNull()))
    return waiting.join(found, "url").groupBy("day", "stage").agg(F.count(F.lit(1)).alias("candidates"))


def page_table_repair(pages: DataFrame, resolved: DataFrame, blog_dates: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """One row per URL with news bodies scrubbed as today's ingest does.  An unknown date (0)
    is taken from another row of the same URL, else from the feeds (``resolved``), else from
    the blog page itself (``blog_dates``)."""
    kept = page_table_dedup(pages)
    other = pages.where("date <> 0").groupBy("url").agg(F.min("date").alias("_other"))
    feed = resolved.where("url is not null and published is not null").groupBy("url").agg(F.min("published").alias("_published"))
    feed = feed.select("url", ntz_millis("_published").cast("long").alias("_feed"))
    blog = blog_dates.where("date <> 0").select("url", F.col("date").alias("_blog"))
    kind = route_kind(F.col("url"), site.news_marker, site.blog_marker)
    body = F.when(kind == "news", related_tail_scrub(bracket_scrub(email_scrub(F.col("body"))))).otherwise(F.col("body"))
    date = F.when(F.col("date") != 0, F.col("date")).otherwise(F.coalesce("_other", "_feed", "_blog", "date"))
    return kept.join(other, "url", "left").join(feed, "url", "left").join(blog, "url", "left").select(
        "id", "url", "title", body.alias("body"), date.alias("date"))
