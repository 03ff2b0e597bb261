"""Hand cases for search requests, feeds, redirects and candidates."""

import datetime as dt

from pyspark.sql import functions as F

from pagemill.operators import crawl as CR
from pagemill.schemas import FEED_CAPTURES, HTTP_CAPTURES, PAGE, SEARCH_KEYWORDS

T0 = dt.datetime(2026, 1, 1)


def keywords(spark, words):
    return spark.createDataFrame([(i, w, T0) for i, w in enumerate(words)], SEARCH_KEYWORDS)


def test_plan_has_twenty_requests_per_keyword(spark):
    plan = CR.search_request_plan(keywords(spark, [" 다이어트 ", "다이어트", "   "]))
    rows = plan.collect()
    assert len(rows) == 20
    assert {r.start for r in rows} == set(range(1, 902, 100))
    assert rows[0].request_url.startswith("https://openapi.portal.example/v1/search/")


def feed(spark, rows):
    full = [(i, kw, v, st, "u", T0 + dt.timedelta(hours=i), status, xml)
            for i, (kw, v, st, status, xml) in enumerate(rows)]
    return spark.createDataFrame(full, FEED_CAPTURES)


# Made-up feed responses; TRUNCATED is deliberately cut off mid-document.
GOOD = ("<rss><channel><title>t</title><link>https://search.example</link>"
        "<item><link>https://link.portal.example/r/1</link><pubDate>Tue, 04 Oct 2016 19:07:42 +0900</pubDate></item>"
        "<item><title>no link</title></item>"
        "<item><link> https://link.portal.example/r/3?a=1&amp;b=2 </link></item>"
        "</channel></rss>")
TRUNCATED = "<rss><channel><item><link>https://link.portal.example/r/9</link></item><item><li"


def test_feed_items_skip_linkless_and_malformed(spark):
    items = CR.search_feed_items(feed(spark, [("kw", "news", 1, 200, GOOD), ("kw", "news", 101, 200, TRUNCATED),
                                              ("kw", "news", 201, 503, None)])).orderBy("item_no").collect()
    assert [(r.item_no, r.link) for r in items] == [
        (1, "https://link.portal.example/r/1"), (3, "https://link.portal.example/r/3?a=1&b=2")]
    assert items[0].pub_date_text == "Tue, 04 Oct 2016 19:07:42 +0900"


def test_latest_feed_capture_ignores_failures(spark):
    f = feed(spark, [("kw ", "news", 1, 200, GOOD), ("kw", "news", 1, 200, GOOD), ("kw", "news", 1, 503, None)])
    rows = CR.feed_capture_latest(f).collect()
    assert [(r.keyword, r.capture_id) for r in rows] == [("kw", 1)]


def captures(spark, rows):
    full = [(i + 1, url, "kw", T0 + dt.timedelta(minutes=i), status, ct, loc, body)
            for i, (url, status, ct, loc, body) in enumerate(rows)]
    return spark.createDataFrame(full, HTTP_CAPTURES)


def test_redirect_errors(spark):
    cands = spark.createDataFrame([("kw", "news", "L1", None), ("kw", "news", "L2", None),
                                   ("kw", "news", "L3", None), ("kw", "news", "L1", None)],
                                  "keyword string, vertical string, link string, published timestamp_ntz")
    http = captures(spark, [("L1", 302, None, "https://news.portal.example/a", None),
                            ("L2", 200, None, "", None)])
    got = sorted((r.link, r.url, r.error) for r in CR.redirect_resolution(cands, http).collect())
    assert got == [("L1", "https://news.portal.example/a", None), ("L1", "https://news.portal.example/a", None),
                   ("L2", None, "no_location"), ("L3", None, "not_captured")]


def test_anti_join_keeps_batch_duplicates(spark):
    resolved = spark.createDataFrame([("k", "news", "l1", None, "a"), ("k", "news", "l2", None, "a"),
                                      ("k", "news", "l3", None, "b"), ("k", "news", "l4", None, "b")],
                                     "keyword string, vertical string, link string, published timestamp_ntz, url string")
    pages = spark.createDataFrame([(1, "b", "t", "x", 5), (2, "b", "t", "x", 6)], PAGE)
    assert sorted(r.url for r in CR.new_url_anti_join(resolved, pages).collect()) == ["a", "a"]


def test_status_triage(spark):
    http = captures(spark, [(u, s, None, None, None) for u, s in
                            [("a", 200), ("b", 302), ("c", 503), ("d", 404)]])
    assert [r.outcome for r in CR.response_status_triage(http).orderBy("response_id").collect()] == [
        "ok", "banned", "banned", "unknown"]


def test_candidate_dedup_earliest_date_sorted_keywords(spark):
    new = spark.createDataFrame([
        ("나", "news", "l1", T0, "https://news.portal.example/1"),
        ("가", "news", "l2", None, "https://news.portal.example/1"),
        ("가", "news", "l3", T0 - dt.timedelta(days=1), "https://news.portal.example/1"),
        ("가", "blog", "l4", None, "https://elsewhere.example/2"),
    ], "keyword string, vertical string, link string, published timestamp_ntz, url string")
    rows = CR.candidate_url_dedup(new).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.kind, r.published, r.keywords, r.hits) == ("news", T0 - dt.timedelta(days=1), ["가", "나"], 3)


def test_capture_outcomes_skip_redirect_hops(spark):
    http = captures(spark, [("https://link.portal.example/r/1", 302, None, "x", None),
                            ("https://news.portal.example/a", 503, None, None, None),
                            ("https://news.portal.example/a", 200, None, None, None)])
    got = sorted((r.outcome, r.captures) for r in CR.capture_outcomes_by_day(http).collect())
    assert got == [("banned", 1), ("ok", 1)]


def test_text_after_the_feed_root_spoils_the_document(spark, sf001):
    from pyspark.sql import functions as F

    from pagemill.operators import crawl
    from pagemill.sources.tables import Tables
    feeds = Tables(spark, sf001).feed_captures
    whole = crawl.search_feed_items(feeds).count()
    followed = lambda tail: crawl.search_feed_items(feeds.withColumn("xml", F.concat("xml", F.lit(tail)))).count()
    assert whole > 0
    assert followed(" made-up text") == 0
    assert followed("\n<!-- made up --> ") == whole
