"""Article and blog extraction from captured pages.

The only Python step is the HTML stage: one ``mapInPandas`` pass that decodes each
captured page, parses it once with :mod:`pagemill.functions.html` and returns one
column per selector the site profile names.  Every fallback and error rule on top of
those columns is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions.charset import decode_bytes
from pagemill.functions.html import Document, within
from pagemill.functions.text import (blog_date_millis, bracket_scrub, email_scrub,
                                     related_tail_scrub, remove_captions, route_kind)
from pagemill.operators.crawl import latest_per
from pagemill.profiles import PORTAL, SiteProfile
from pagemill.sources.workspace import materialize

from pagemill.functions.shipping import ship_worker_modules

HTML_FIELDS = T.StructType([
    T.StructField("news_title", T.StringType()),
    T.StructField("news_body", T.StringType()),
    T.StructField("captions", T.ArrayType(T.StringType())),
    T.StructField("has_frame", T.BooleanType()),
    T.StructField("frame_src", T.StringType()),
    T.StructField("has_post", T.BooleanType()),
    T.StructField("t1_exists", T.BooleanType()),
    T.StructField("t1_has_nodes", T.BooleanType()),
    T.StructField("t1_child1", T.StringType()),
    T.StructField("t1_child2", T.StringType()),
    T.StructField("se_title", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("post_view", T.StringType()),
    T.StructField("post_list", T.StringType()),
    T.StructField("date_old", T.StringType()),
    T.StructField("date_new", T.ArrayType(T.StringType())),
])


def _fields(markup: str | None, site: SiteProfile) -> dict:
    doc = Document(markup)
    out: dict = {}
    title = doc.id(site.news_title_id)
    body = doc.id(site.news_body_id)
    out["news_title"] = title.text() if title is not None else None
    out["news_body"] = body.text() if body is not None else None
    out["captions"] = ([e.text() for e in within(body, doc.cls(site.caption_class))]
                       if body is not None else [])
    frame = doc.id(site.frame_id)
    out["has_frame"] = frame is not None
    out["frame_src"] = frame.attrs.get("src") if frame is not None else None
    pv = doc.id(site.post_view_id)
    pl = doc.id(site.post_list_id)
    out["has_post"] = pv is not None or pl is not None
    t1 = doc.id(site.old_title_id)
    out["t1_exists"] = t1 is not None
    out["t1_has_nodes"] = bool(t1 is not None and t1.children)
    kids = t1.elements() if t1 is not None else []
    out["t1_child1"] = kids[0].text() if len(kids) > 0 else None
    out["t1_child2"] = kids[1].text() if len(kids) > 1 else None
    se = doc.cls(site.new_title_class, site.new_title_tag)
    out["se_title"] = se[0].text() if se else None
    pt = doc.first_tag("title")
    out["page_title"] = pt.text() if pt is not None else None
    out["post_view"] = pv.text() if pv is not None else None
    out["post_list"] = pl.text() if pl is not None else None
    d_old = doc.cls(site.old_date_class)
    out["date_old"] = d_old[0].text() if d_old else None
    out["date_new"] = [e.text() for e in doc.cls(site.new_date_class)]
    return out


def html_stage(pages: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Decode and parse each page once; ``pages`` has ``content`` and
    ``content_type``, all other columns pass through."""
    keep = [f for f in pages.schema.fields if f.name not in ("content", "content_type")]
    schema = T.StructType(keep + list(HTML_FIELDS.fields))
    names = [f.name for f in keep]
    field_names = [f.name for f in HTML_FIELDS.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [_fields(decode_bytes(c, t) if c is not None else None, site)
                    for c, t in zip(pdf["content"], pdf["content_type"])]
            out = pdf[names].reset_index(drop=True).copy()
            for f in field_names:
                out[f] = [r[f] for r in rows]
            yield out

    return pages.mapInPandas(run, schema)


def ok_page_captures(http: DataFrame, site: SiteProfile = PORTAL, kind: str | None = None,
                     urls: DataFrame | None = None) -> DataFrame:
    """Latest capture per URL, kept when its status is OK.  ``kind`` restricts to URLs
    routed news or blog; ``urls`` (a one-column ``url`` frame) restricts further, so
    the HTML stage only parses pages a job needs."""
    src = http
    if kind is not None:
        src = src.where(route_kind(F.col("url"), site.news_marker, site.blog_marker) == kind)
    if urls is not None:
        src = src.join(urls.select("url").distinct(), "url", "left_semi")
    latest = latest_per(src.select("url", "fetched_at", "response_id", "status", "content_type", "content")
                               .where(F.col("url").isNotNull()), ["url"], ["fetched_at", "response_id"])
    return latest.where(F.col("status") == site.ok_status).select("url", "content_type", "content")


# ------------------------------------------------------------------ news

def news_article_extract(parsed: DataFrame) -> DataFrame:
    """Title and scrubbed body of parsed news pages: captions, e-mails, brackets and
    related-story tails are removed from the body, in that order."""
    body = related_tail_scrub(bracket_scrub(email_scrub(
        remove_captions(F.col("news_body"), F.col("captions")))))
    error = (F.when(F.col("news_title").isNull(), F.lit("no_title"))
             .when(F.col("news_body").isNull(), F.lit("no_body")))
    return parsed.select(
        "url",
        F.when(error.isNull(), F.col("news_title")).alias("title"),
        F.when(error.isNull(), body).alias("body"),
        error.alias("error"))


def caption_removal(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("news_body").isNotNull())
            .select("url", "captions", remove_captions(F.col("news_body"), F.col("captions")).alias("body")))


# ------------------------------------------------------------------ blogs

def frame_resolution(outer: DataFrame, http: DataFrame | Callable[[DataFrame], DataFrame],
                     site: SiteProfile = PORTAL) -> DataFrame:
    """Resolve each parsed blog page to its post document.  ``http`` holds the captures, or
    gives those of the frames (``url``) that it is called with.

    Returns the outer url, ``frame_url``, ``has_document``, ``error`` and the parsed
    fields of the post document (from the frame capture or the page itself).
    """
    fields = [f.name for f in HTML_FIELDS.fields]
    # The parsed outer pages feed both the frame lookup and the final join.
    outer = materialize(outer)
    o = outer.withColumn("frame_url", F.when(
        F.col("has_frame"), F.concat(F.lit(site.blog_base_url), F.coalesce(F.col("frame_src"), F.lit("")))))
    wanted = o.where(F.col("frame_url").isNotNull()).select(F.col("frame_url").alias("url"))
    http = http(wanted) if callable(http) else http
    frame_caps = ok_page_captures(http.where(F.col("status") == site.ok_status), site, urls=wanted)
    frames = html_stage(frame_caps, site).select(
        F.col("url").alias("_f_url"), *[F.col(c).alias(f"_f_{c}") for c in fields])
    j = o.join(frames, o.frame_url == frames._f_url, "left")
    has_doc = F.when(F.col("has_frame"), F.col("_f_url").isNotNull()).otherwise(F.col("has_post"))
    error = (F.when(F.col("has_frame") & F.col("_f_url").isNull(), F.lit("frame_not_captured"))
             .when(~F.col("has_frame") & ~F.col("has_post"), F.lit("no_post")))
    post = [F.when(F.col("has_frame"), F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in fields]
    return j.select("url", "frame_url", has_doc.alias("has_document"), error.alias("error"), *post)


def _title_exprs():
    """(title, error) of a post document: the old editor's ``#title_1`` (first child
    element, else the second when the first is blank, ``<title>`` when it is empty),
    else the new editor's heading, else ``<title>``."""
    c1 = F.col("t1_child1")
    c1_blank = F.trim(c1) == ""
    t1_title = (F.when(~F.col("t1_has_nodes"), F.coalesce(F.col("page_title"), F.lit("")))
                .when(c1.isNull(), F.lit(None))
                .when(~c1_blank, c1)
                .otherwise(F.col("t1_child2")))
    t1_error = F.when(F.col("t1_has_nodes") & (c1.isNull() | (c1_blank & F.col("t1_child2").isNull())),
                      F.lit("no_title"))
    other = F.coalesce(F.col("se_title"), F.col("page_title"), F.lit(""))
    error = F.when(F.col("t1_exists"), t1_error)
    title = F.when(error.isNull(), F.when(F.col("t1_exists"), t1_title).otherwise(other))
    return title, error


def _body_exprs(site: SiteProfile):
    """(body, error): ``#postViewArea`` when present, else ``#postListBody``; a body of
    ``min_blog_body`` characters or fewer is an error."""
    text = F.coalesce(F.col("post_view"), F.col("post_list"))
    error = (F.when(text.isNull(), F.lit("no_body"))
             .when(F.char_length(text) <= site.min_blog_body, F.lit("short_body")))
    return F.when(error.isNull(), text), error


def _date_exprs(site: SiteProfile):
    """(date_text, date): first ``._postAddDate``, else all ``.se_publishDate`` joined."""
    text = F.coalesce(F.col("date_old"),
                      F.when(F.size("date_new") > 0, F.array_join("date_new", " ")))
    return text, blog_date_millis(text, site.utc_offset_hours)


def blog_title(post: DataFrame) -> DataFrame:
    title, error = _title_exprs()
    return post.select("url", title.alias("title"), error.alias("error"))


def blog_body(post: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    body, error = _body_exprs(site)
    return post.select("url", body.alias("body"), error.alias("error"))


def blog_date(post: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    text, date = _date_exprs(site)
    return post.select("url", text.alias("date_text"), date.alias("date"))


def extracted_pages(news_parsed: DataFrame | None, blog_resolved: DataFrame | None,
                    site: SiteProfile = PORTAL) -> DataFrame:
    """All extracted pages: ``url, kind, title, body, blog_date, error, frame_url`` where
    ``error`` is the first failure among news extraction, frame resolution, blog
    title and blog body."""
    parts = []
    if news_parsed is not None:
        n = news_article_extract(news_parsed)
        parts.append(n.select("url", F.lit("news").alias("kind"), "title", "body",
                              F.lit(None).cast("long").alias("blog_date"), "error",
                              F.lit(None).cast("string").alias("frame_url")))
    if blog_resolved is not None:
        title, t_err = _title_exprs()
        body, b_err = _body_exprs(site)
        _, date = _date_exprs(site)
        doc = F.col("has_document")
        error = F.coalesce(F.col("error"), F.when(doc, t_err), F.when(doc, b_err))
        parts.append(blog_resolved.select(
            "url", F.lit("blog").alias("kind"),
            F.when(error.isNull(), title).alias("title"),
            F.when(error.isNull(), body).alias("body"),
            F.when(doc, date).alias("blog_date"), error.alias("error"), "frame_url"))
    out = parts[0]
    for other in parts[1:]:
        out = out.unionByName(other)
    return out


def failed_page_filter(extracted: DataFrame):
    """Split extracted pages into (kept, rejected); rejected rows keep the reason."""
    kept = extracted.where(F.col("error").isNull()).select("url", "kind", "title", "body", "blog_date")
    rejected = extracted.where(F.col("error").isNotNull()).select("url", "kind", F.col("error").alias("reason"))
    return kept, rejected


ship_worker_modules()
