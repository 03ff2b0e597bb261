"""The crawl ingest: search feeds to new, extracted, on-topic pages.

    feeds -> latest capture per request -> items -> candidates (news + blog hits)
          -> redirect hop -> skip stored URLs -> news/blog only -> one row per URL
          -> latest page capture -> HTML stage -> news or blog extraction
          -> drop failures (kept aside with their reason) -> topic and length filter
          -> new ids -> append to the page table

Cheap steps run first: the anti-join against stored URLs and the routing happen
before any page is parsed, and the HTML stage only sees the pages of new candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import route_kind
from pagemill.operators import crawl as CR
from pagemill.operators import extract as EX
from pagemill.profiles import KOREAN, PORTAL, LanguageProfile, SiteProfile
from pagemill.sources.workspace import materialize


class NoNewPages(RuntimeError):
    """Raised when an ingest batch is empty; nothing is written then."""

    def __init__(self):
        super().__init__("no new pages")


def topic_length_ok(body, lang: LanguageProfile = KOREAN):
    return body.contains(lang.topic) & (F.char_length(body) < lang.max_body_length)


def topic_length_filter(pages: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    return pages.where(topic_length_ok(F.col("body"), lang)).select("id", "url")


def ntz_millis(col):
    """Epoch milliseconds of a UTC wall-clock TIMESTAMP_NTZ, independent of the
    session time zone."""
    return F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


@dataclass
class Ingest:
    """Stages of one ingest run over the given tables.

    With ``reuse`` the redirect-resolved candidates, the candidate batch and the
    extracted pages are each computed once into a staged table, because several later
    stages (the batch, the rejection report, the resume lists) read them; without it
    every stage stays a lazy plan, which suits reading one stage alone.
    """

    feeds: DataFrame
    http: DataFrame
    pages: DataFrame
    site: SiteProfile = PORTAL
    lang: LanguageProfile = KOREAN
    reuse: bool = False

    def __post_init__(self):
        self._memo: dict = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = materialize(build()) if self.reuse else build()
        return self._memo[key]

    def candidates(self) -> DataFrame:
        return CR.candidate_union(self.feeds, self.site)

    def resolved(self) -> DataFrame:
        return self._once("resolved", lambda: CR.redirect_resolution(self.candidates(), self.http))

    def new(self) -> DataFrame:
        return CR.new_url_anti_join(self.resolved(), self.pages)

    def dedup(self) -> DataFrame:
        return self._once("dedup", lambda: CR.candidate_url_dedup(self.new(), self.site))

    def extracted(self) -> DataFrame:
        return self._once("extracted", self._extract)

    def to_extract(self) -> DataFrame:
        """The candidates (``url``, ``kind``) whose pages are parsed."""
        return self.dedup()

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Captures that include all those of ``urls``."""
        return self.http

    def _extract(self) -> DataFrame:
        d = self.to_extract()
        http = self.captures_of(d)
        news = EX.html_stage(EX.ok_page_captures(
            http, self.site, "news", d.where(F.col("kind") == "news")), self.site)
        outer = EX.html_stage(EX.ok_page_captures(
            http, self.site, "blog", d.where(F.col("kind") == "blog")), self.site)
        blogs = EX.frame_resolution(outer, self.captures_of, self.site)
        return EX.extracted_pages(news, blogs, self.site)

    def accepted(self) -> DataFrame:
        """New pages without ids: ``url, title, body, date``."""
        kept, _ = EX.failed_page_filter(self.extracted())
        kept = kept.where(topic_length_ok(F.col("body"), self.lang))
        d = self.dedup().select("url", "published")
        date = F.coalesce(ntz_millis("published"), F.col("blog_date"), F.lit(0)).cast("long")
        return kept.join(d, "url").select("url", "title", "body", date.alias("date"))

    def rejected_pages(self) -> DataFrame:
        """``url``, ``frame_url``, ``stage`` and ``reason`` of extracted pages that failed or
        are off topic or too long."""
        body = F.col("body")
        reason = (F.when(F.col("error").isNotNull(), F.col("error"))
                  .when(~body.contains(self.lang.topic), F.lit("off_topic"))
                  .when(F.char_length(body) >= self.lang.max_body_length, F.lit("too_long")))
        stage = F.when(F.col("error").isNotNull(), "extraction").otherwise("topic")
        return (self.extracted().select("url", "frame_url", stage.alias("stage"), reason.alias("reason"))
                .where(F.col("reason").isNotNull()))

    def rejections(self) -> DataFrame:
        """Every candidate that did not become a page, with the first reason."""
        return self.rejected_by_stage().select("item", "reason")

    def rejected_by_stage(self) -> DataFrame:
        """``stage`` (``redirect``, ``routing``, ``fetch``, ``extraction`` or ``topic``),
        ``item`` and ``reason`` of every candidate that did not become a page."""
        r = self.resolved()
        redirect = r.where(F.col("error").isNotNull()).select(
            F.lit("redirect").alias("stage"), F.col("link").alias("item"), F.col("error").alias("reason"))
        urls = r.where(F.col("url").isNotNull()).select("url").distinct()
        kind = route_kind(F.col("url"), self.site.news_marker, self.site.blog_marker)
        urls = urls.withColumn("kind", kind)
        unsupported = urls.where(F.col("kind") == "unsupported").select(
            F.lit("routing").alias("stage"), F.col("url").alias("item"), F.lit("unsupported_site").alias("reason"))
        stored = self.pages.select(F.col("url").alias("_s")).where(F.col("_s").isNotNull())
        todo = (urls.where(F.col("kind") != "unsupported")
                .join(stored, F.col("url") == F.col("_s"), "left_anti"))
        caps = CR.latest_captures(self.http.join(todo.select("url"), "url", "left_semi"), ["status"])
        fetched = todo.join(caps.select("url", "status"), "url", "left")
        fetch_reason = (F.when(F.col("status").isNull(), F.lit("not_fetched"))
                        .when(F.col("status").isin(*self.site.banned_statuses), F.lit("banned"))
                        .when(F.col("status") != self.site.ok_status, F.lit("unknown_status")))
        not_fetched = fetched.where(fetch_reason.isNotNull()).select(
            F.lit("fetch").alias("stage"), F.col("url").alias("item"), fetch_reason.alias("reason"))
        extraction = self.rejected_pages().select("stage", F.col("url").alias("item"), "reason")
        return redirect.unionByName(unsupported).unionByName(not_fetched).unionByName(extraction).distinct()


def with_new_ids(batch: DataFrame, id_base: DataFrame) -> DataFrame:
    """Give batch rows ids above every stored id.

    ``id_base`` is a one-row frame holding the first free id.  The ids are distinct but
    follow the partitions, so store the result before reading it twice.
    """
    return (batch.crossJoin(F.broadcast(id_base))
            .withColumn("id", F.col("base") + F.monotonically_increasing_id())
            .drop("base"))


def pending_page_fetches(ingest: Ingest, blog_frames: DataFrame) -> DataFrame:
    """URLs whose fetch must be (re)tried: feed links without a usable hop, candidate
    pages without an OK capture, and blog frames never captured."""
    cand_links = ingest.candidates().select(F.col("link").alias("url")).distinct()
    hops = CR.latest_captures(ingest.http.join(cand_links, "url", "left_semi"), ["location"]).select(
        F.col("url").alias("link"), "location")
    links = (cand_links.select(F.col("url").alias("link")).join(hops, "link", "left")
             .where(F.col("location").isNull() | (F.col("location") == ""))
             .select(F.col("link").alias("url"), F.lit(1).alias("rank")))
    page_urls = ingest.dedup().select("url")
    caps = CR.latest_captures(ingest.http.join(page_urls, "url", "left_semi"), ["status"]).select("url", "status")
    pages = (page_urls.join(caps, "url", "left")
             .where(F.col("status").isNull() | (F.col("status") != ingest.site.ok_status))
             .select("url", F.lit(2).alias("rank")))
    frames = (blog_frames.where(F.col("error") == "frame_not_captured")
              .select(F.col("frame_url").alias("url"), F.lit(3).alias("rank")))
    allp = links.unionByName(pages).unionByName(frames)
    stage = F.element_at(F.array(F.lit("link"), F.lit("page"), F.lit("frame")), F.min("rank"))
    return allp.groupBy("url").agg(stage.alias("stage"))


def crawl_yield_by_keyword(plan: DataFrame, ingest: Ingest, stored_urls: DataFrame) -> DataFrame:
    """Per planned keyword: hits, resolved URLs, new URLs and stored pages."""
    kws = plan.select("keyword").distinct()
    hits = ingest.candidates().groupBy("keyword").agg(F.count(F.lit(1)).alias("hits"))
    resolved = (ingest.resolved().where(F.col("url").isNotNull()).select("keyword", "url").distinct()
                .groupBy("keyword").agg(F.count(F.lit(1)).alias("resolved")))
    dk = ingest.dedup().select("url", F.explode("keywords").alias("keyword"))
    new_urls = dk.groupBy("keyword").agg(F.count(F.lit(1)).alias("new_urls"))
    stored = (dk.join(stored_urls.select("url").distinct(), "url", "left_semi")
              .groupBy("keyword").agg(F.count(F.lit(1)).alias("stored")))
    out = kws
    for part in (hits, resolved, new_urls, stored):
        out = out.join(part, "keyword", "left")
    return out.select("keyword", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("hits", "resolved", "new_urls", "stored")])
