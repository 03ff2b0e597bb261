"""Jobs over the stored page table: cleaning passes, sentences, profiles and
integrity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import route_kind, split_sentences
from pagemill.profiles import KOREAN, PORTAL, LanguageProfile, SiteProfile


def scrub(pages: DataFrame, fn) -> DataFrame:
    return pages.select("id", fn(F.col("body")).alias("body"))


def sentence_split(pages: DataFrame) -> DataFrame:
    """``(pageid, sent_no, line)``: line feeds dropped, cut at '. ', '? ', '! '."""
    return pages.select(F.col("id").alias("pageid"),
                        F.posexplode(split_sentences(F.col("body"))).alias("p", "line")).select(
        "pageid", (F.col("p") + 1).cast("int").alias("sent_no"), "line")


def news_only_corpus(pages: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Pages whose URL does not contain the blog marker (other sites stay)."""
    return pages.where(~F.col("url").contains(site.blog_marker)).select("id", "body")


def duplicate_page_urls(pages: DataFrame) -> DataFrame:
    return (pages.groupBy("url")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def page_table_dedup(pages: DataFrame) -> DataFrame:
    """One row per URL: the full row with the smallest id.  ``min`` over a struct led
    by the id aggregates map-side, so a URL stored many times ships one row per map
    partition."""
    best = pages.groupBy("url").agg(F.min(F.struct("id", "title", "body", "date")).alias("r"))
    return best.select(F.col("r.id").alias("id"), "url", F.col("r.title").alias("title"),
                       F.col("r.body").alias("body"), F.col("r.date").alias("date"))


def orphan_term_rows(terms: DataFrame, pages: DataFrame) -> DataFrame:
    ids = pages.select(F.col("id").alias("_pid"))
    return (terms.join(ids, terms.pageid == ids._pid, "left_anti")
            .select("id", "pageid", "word"))


def corpus_profile_by_kind(pages: DataFrame, site: SiteProfile = PORTAL,
                           lang: LanguageProfile = KOREAN) -> DataFrame:
    n = F.char_length("body")
    return (pages.withColumn("kind", route_kind(F.col("url"), site.news_marker, site.blog_marker))
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("pages"), F.avg(n).alias("mean_length"),
                 F.max(n).cast("long").alias("max_length"),
                 F.count(F.when(F.col("body") == "", 1)).alias("empty_bodies"),
                 F.count(F.when(F.col("date") == 0, 1)).alias("unknown_dates"),
                 F.count(F.when(~F.col("body").contains(lang.topic), 1)).alias("without_topic")))


def approx_body_length_quantiles(pages: DataFrame, site: SiteProfile = PORTAL,
                                 accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 of body length per kind with a mergeable quantile sketch; rank
    error is at most 1/accuracy of the kind's rows."""
    q = F.percentile_approx(F.char_length("body"), [0.5, 0.9, 0.99], accuracy)
    return (pages.withColumn("kind", route_kind(F.col("url"), site.news_marker, site.blog_marker))
            .groupBy("kind").agg(q.alias("q"))
            .select("kind", *[F.col("q")[i].cast("long").alias(c)
                              for i, c in enumerate(("p50", "p90", "p99"))]))


# ------------------------------------------------------------------ SQL statements of the
# same results, for cross-checking with another engine over the same tables.

ROUTED_PAGES_SQL = """
SELECT *, CASE WHEN contains(url, 'news.portal.example') THEN 'news'
               WHEN contains(url, 'blog.portal.example') THEN 'blog' ELSE 'unsupported' END AS kind
FROM corpus_pages
"""

EMAIL_SCRUB_SQL = r"""
SELECT id, regexp_replace(regexp_replace(regexp_replace(body,
  '(\w+\.)*\w+@(\w+\.)+[A-Za-z]+\S', '', 'g'),
  '(\w+\.)*\w+@', '', 'g'),
  '@(\w+\.)+[A-Za-z]+\S', '', 'g') AS body
FROM corpus_pages
"""

BRACKET_SCRUB_SQL = r"""
SELECT id, regexp_replace(regexp_replace(regexp_replace(body,
  '\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]', '', 'g'),
  '\([^\n\r\x{85}\x{2028}\x{2029}]*?\)', '', 'g'),
  '【[^\n\r\x{85}\x{2028}\x{2029}]*?】', '', 'g') AS body
FROM corpus_pages
"""

RELATED_TAIL_SCRUB_SQL = r"""
SELECT id, regexp_replace(regexp_replace(body,
  '☞[^\n\r\x{85}\x{2028}\x{2029}]+', '', 'g'),
  '▶[^\n\r\x{85}\x{2028}\x{2029}]+', '', 'g') AS body
FROM corpus_pages
"""

SENTENCE_SPLIT_SQL = r"""
WITH parts AS (
  SELECT id, string_split_regex(replace(body, chr(10), ''), '[.?!] ') AS p FROM corpus_pages),
trimmed AS (
  SELECT id, CASE WHEN len(p) <= 1 THEN p
                  ELSE p[1:coalesce(list_max(list_transform(p, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
             END AS p
  FROM parts)
SELECT id AS pageid, CAST(generate_subscripts(p, 1) AS INTEGER) AS sent_no, unnest(p) AS line FROM trimmed
"""

NEWS_ONLY_CORPUS_SQL = """
SELECT id, body FROM corpus_pages WHERE NOT contains(url, 'blog.portal.example')
"""

TOPIC_LENGTH_FILTER_SQL = """
SELECT id, url FROM corpus_pages WHERE contains(body, '다이어트') AND length(body) < 50000
"""

DUPLICATE_PAGE_URLS_SQL = """
SELECT url, list_sort(list(id)) AS ids, count(*) AS n FROM corpus_pages GROUP BY url HAVING count(*) >= 2
"""

PAGE_TABLE_DEDUP_SQL = """
SELECT id, url, title, body, date FROM corpus_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1
"""

ORPHAN_TERM_ROWS_SQL = """
SELECT id, pageid, word FROM docword_store d
WHERE NOT EXISTS (SELECT 1 FROM corpus_pages p WHERE p.id = d.pageid)
"""

CORPUS_PROFILE_BY_KIND_SQL = f"""
SELECT kind, count(*) AS pages, avg(length(body)) AS mean_length, max(length(body)) AS max_length,
       count(*) FILTER (WHERE body = '') AS empty_bodies, count(*) FILTER (WHERE date = 0) AS unknown_dates,
       count(*) FILTER (WHERE NOT contains(body, '다이어트')) AS without_topic
FROM ({ROUTED_PAGES_SQL}) GROUP BY kind
"""
