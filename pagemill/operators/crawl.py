"""Crawl bookkeeping: keywords, search requests, feeds, redirects and candidates.

Captured data replaces live HTTP: a search request or page fetch is looked up in a
capture table instead of being sent.  Wherever several captures exist for one request
or URL, the latest one counts (greatest ``fetched_at``, ties to the greatest id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.text import parse_rfc822, percent_encode, route_kind, strip_ws
from pagemill.profiles import PORTAL, SiteProfile

FEED_SCHEMA = "channel struct<item: array<struct<link: string, pubDate: string>>>"


def latest_per(df: DataFrame, keys, order) -> DataFrame:
    """Keep the greatest row per key by ``order`` (list of descending columns).

    ``row_number() = 1`` is planned with a map-side group limit, so a key captured
    very many times ships one row per map partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


# ------------------------------------------------------------------ keywords

def trimmed_keywords(keywords: DataFrame) -> DataFrame:
    return (keywords.withColumn("keyword", strip_ws(F.col("keyword")))
            .where(F.col("keyword").isNotNull() & (F.col("keyword") != "")))


def keyword_dedup(keywords: DataFrame) -> DataFrame:
    return (trimmed_keywords(keywords).groupBy("keyword")
            .agg(F.sort_array(F.collect_list("keyword_id")).alias("ids"),
                 F.min("added_at").alias("first_added")))


def search_request_plan(keywords: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Every distinct trimmed keyword x vertical x result page.

    The verticals x pages grid is a literal array of ``len(verticals) * result_pages``
    entries exploded per keyword, so no join is needed."""
    grid = F.array(*[F.struct(F.lit(v).alias("vertical"), F.lit(1 + i * site.page_size).alias("start"))
                     for v in site.verticals for i in range(site.result_pages)])
    kw = trimmed_keywords(keywords).select("keyword").distinct()
    return (kw.select("keyword", F.inline(grid))
            .select("keyword", "vertical", F.col("start").cast("int").alias("start"),
                    F.concat(F.lit(site.search_endpoint), F.col("vertical"), F.lit(".xml?query="),
                             percent_encode(F.col("keyword")),
                             F.lit(f"&display={site.page_size}&start="),
                             F.col("start").cast("string")).alias("request_url")))


# ------------------------------------------------------------------ feeds

def successful_feeds(feeds: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    return (feeds.where((F.col("status") == site.ok_status) & F.col("xml").isNotNull())
            .withColumn("keyword", strip_ws(F.col("keyword"))))


def feed_capture_latest(feeds: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    ok = successful_feeds(feeds, site).select("keyword", "vertical", "start", "capture_id", "fetched_at")
    return latest_per(ok, ["keyword", "vertical", "start"], ["fetched_at", "capture_id"])


def search_feed_items(feeds: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """One row per RSS item with a non-empty link, numbered in document order.

    ``from_xml`` parses each response with a declared schema; a response that is not
    well-formed XML parses to NULL and yields no item, while an item without a link
    is dropped without affecting its siblings.  The parser stops at the end of the root
    element, so what follows it is checked here: only white space, comments and
    processing instructions may.
    """
    rest = F.substring_index("xml", "</rss", -1)
    closed = ~F.contains("xml", F.lit("</rss")) | rest.rlike(r"^\s*+>(?:\s++|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)*+$")
    parsed = (successful_feeds(feeds, site).where(closed)
              .select("capture_id", "keyword", "vertical", "fetched_at",
                      F.from_xml("xml", FEED_SCHEMA, {"mode": "PERMISSIVE"}).alias("rss")))
    items = parsed.select("capture_id", "keyword", "vertical", "fetched_at",
                          F.posexplode("rss.channel.item").alias("pos0", "item"))
    return (items
            .select("capture_id", "keyword", "vertical", "fetched_at",
                    (F.col("pos0") + 1).cast("int").alias("item_no"),
                    strip_ws(F.col("item.link")).alias("link"),
                    strip_ws(F.col("item.pubDate")).alias("pub_date_text"))
            .where(F.col("link").isNotNull() & (F.col("link") != "")))


def feed_date_parse(items: DataFrame) -> DataFrame:
    return items.withColumn("published", parse_rfc822(F.col("pub_date_text")))


def candidate_union(feeds: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """News and blog hits of the latest capture of every search request, duplicates
    kept.  Blog items carry no date."""
    latest = feed_capture_latest(feeds, site).select("capture_id")
    items = feed_date_parse(search_feed_items(feeds, site))
    return (items.join(latest, "capture_id", "left_semi")
            .select("keyword", "vertical", "link", "published"))


# ------------------------------------------------------------------ captures

def latest_captures(http: DataFrame, cols) -> DataFrame:
    """The latest capture of every URL with the requested columns."""
    keep = ["url", "fetched_at", "response_id", *[c for c in cols if c not in ("url", "fetched_at", "response_id")]]
    return latest_per(http.select(*keep).where(F.col("url").isNotNull()), ["url"],
                      ["fetched_at", "response_id"])


def redirect_resolution(candidates: DataFrame, http: DataFrame) -> DataFrame:
    """Follow each hit's redirector link one hop through its latest capture's
    ``Location`` header; errors 'not_captured' and 'no_location'.

    Captures are first cut down to the candidates' links with a semi-join on ``url``;
    the latest-capture window then reuses that hash partitioning."""
    links = candidates.select(F.col("link").alias("url")).where(F.col("url").isNotNull()).distinct()
    hops = latest_captures(http.join(links, "url", "left_semi"), ["location"]).select(
        F.col("url").alias("_hop"), F.lit(True).alias("_captured"), "location")
    j = candidates.join(hops, candidates.link == hops._hop, "left")
    usable = F.col("location").isNotNull() & (F.col("location") != "")
    return j.select(
        "keyword", "vertical", "link", "published",
        F.when(usable, F.col("location")).alias("url"),
        F.when(F.col("_captured").isNull(), F.lit("not_captured"))
        .when(~usable, F.lit("no_location")).alias("error"))


def url_source_routing(http: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    urls = (http.select(F.col("location").alias("url"))
            .where(F.col("url").isNotNull() & (F.col("url") != "")).distinct())
    return urls.select("url", route_kind(F.col("url"), site.news_marker, site.blog_marker).alias("kind"))


def new_url_anti_join(resolved: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolved candidates whose URL is not stored yet; batch duplicates stay."""
    stored = pages.select(F.col("url").alias("_stored")).where(F.col("_stored").isNotNull())
    return (resolved.where(F.col("url").isNotNull())
            .join(stored, F.col("url") == F.col("_stored"), "left_anti")
            .select("keyword", "vertical", "link", "published", "url"))


def candidate_url_dedup(new: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """One row per unseen news or blog URL: earliest feed date, the sorted distinct
    keywords that found it, and its number of hits."""
    kind = route_kind(F.col("url"), site.news_marker, site.blog_marker)
    return (new.withColumn("kind", kind).where(F.col("kind").isin("news", "blog"))
            .groupBy("url")
            .agg(F.first("kind").alias("kind"), F.min("published").alias("published"),
                 F.array_sort(F.collect_set("keyword")).alias("keywords"),
                 F.count(F.lit(1)).alias("hits")))


def status_outcome(status, site: SiteProfile = PORTAL):
    return (F.when(status == site.ok_status, F.lit("ok"))
            .when(status.isin(*site.banned_statuses), F.lit("banned"))
            .otherwise(F.lit("unknown")))


def response_status_triage(http: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    return http.select("response_id", "url", "status",
                       status_outcome(F.col("status"), site).alias("outcome"))


def capture_outcomes_by_day(http: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Page-fetch outcomes per UTC day; redirect hops are left out."""
    return (http.where(~F.col("url").startswith(site.redirector_prefix))
            .select(F.to_date("fetched_at").alias("day"),
                    status_outcome(F.col("status"), site).alias("outcome"))
            .groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("captures")))


def pending_search_requests(plan: DataFrame, feeds: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    done = successful_feeds(feeds, site).select("keyword", "vertical", "start")
    return plan.join(done, ["keyword", "vertical", "start"], "left_anti")


# ------------------------------------------------------------------ SQL statements of the
# same results, for cross-checking with another engine over the same tables.

TRIMMED_KEYWORDS_SQL = r"""
SELECT keyword_id, regexp_replace(keyword, '^\s+|\s+$', '', 'g') AS keyword, added_at
FROM search_keywords
"""

KEYWORD_DEDUP_SQL = f"""
SELECT keyword, list_sort(list(keyword_id)) AS ids, min(added_at) AS first_added
FROM ({TRIMMED_KEYWORDS_SQL}) k WHERE keyword <> '' GROUP BY keyword
"""

SEARCH_REQUEST_PLAN_SQL = f"""
SELECT keyword, vertical, start,
       'https://openapi.portal.example/v1/search/' || vertical || '.xml?query=' || url_encode(keyword)
       || '&display=100&start=' || CAST(start AS VARCHAR) AS request_url
FROM (SELECT DISTINCT keyword FROM ({TRIMMED_KEYWORDS_SQL}) k WHERE keyword <> '') k,
     (VALUES ('news'), ('blog')) v(vertical),
     (SELECT CAST(1 + 100 * i AS INTEGER) AS start FROM range(10) t(i)) s
"""

PENDING_SEARCH_REQUESTS_SQL = f"""
SELECT p.* FROM ({SEARCH_REQUEST_PLAN_SQL}) p
WHERE NOT EXISTS (
  SELECT 1 FROM feed_captures f
  WHERE f.status = 200 AND f.xml IS NOT NULL
    AND regexp_replace(f.keyword, '^\\s+|\\s+$', '', 'g') = p.keyword
    AND f.vertical = p.vertical AND f.start = p.start)
"""

FEED_CAPTURE_LATEST_SQL = r"""
SELECT keyword, vertical, start, capture_id, fetched_at FROM (
  SELECT regexp_replace(keyword, '^\s+|\s+$', '', 'g') AS keyword, vertical, start, capture_id, fetched_at
  FROM feed_captures WHERE status = 200 AND xml IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY keyword, vertical, start ORDER BY fetched_at DESC, capture_id DESC) = 1
"""

RESPONSE_STATUS_TRIAGE_SQL = """
SELECT response_id, url, status,
       CASE WHEN status = 200 THEN 'ok' WHEN status IN (302, 503) THEN 'banned' ELSE 'unknown' END AS outcome
FROM http_captures
"""

URL_SOURCE_ROUTING_SQL = """
SELECT url, CASE WHEN contains(url, 'news.portal.example') THEN 'news'
                 WHEN contains(url, 'blog.portal.example') THEN 'blog' ELSE 'unsupported' END AS kind
FROM (SELECT DISTINCT location AS url FROM http_captures WHERE location IS NOT NULL AND location <> '')
"""

CAPTURE_OUTCOMES_BY_DAY_SQL = """
SELECT CAST(fetched_at AS DATE) AS day,
       CASE WHEN status = 200 THEN 'ok' WHEN status IN (302, 503) THEN 'banned' ELSE 'unknown' END AS outcome,
       count(*) AS captures
FROM http_captures WHERE NOT starts_with(url, 'https://link.portal.example/')
GROUP BY ALL
"""
