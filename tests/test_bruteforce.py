"""The crawl jobs agree with plain-Python versions of the same rules."""

import os

import pandas as pd
import pytest

from pagemill import jobs
from tests import bruteforce as BF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    read = lambda t: pd.read_parquet(os.path.join(root, f"{t}.parquet"))
    feeds, http, pages = read("feed_captures"), read("http_captures"), read("corpus_pages")
    http = http.astype(object).where(http.notna(), None)
    feeds = feeds.astype(object).where(feeds.notna(), None)
    return root, feeds, http, pages


def test_redirect_resolution(spark, case):
    root, feeds, http, pages = case
    want = sorted(map(tuple, BF.resolve(BF.candidates(feeds), http)[["keyword", "vertical", "link", "url", "error"]]
                      .astype(object).where(lambda d: d.notna(), None).values.tolist()))
    got = sorted((r.keyword, r.vertical, r.link, r.url, r.error) for r in jobs.redirect_resolution(spark, root).collect())
    assert got == want


def test_candidate_dedup(spark, case):
    root, feeds, http, pages = case
    want = BF.dedup(BF.resolve(BF.candidates(feeds), http), pages)
    got = {r.url: r for r in jobs.candidate_url_dedup(spark, root).collect()}
    assert got.keys() == want.keys()
    for u, w in want.items():
        g = got[u]
        assert (g.kind, g.keywords, g.hits) == (w["kind"], sorted(w["keywords"]), w["hits"])
        assert g.published == w["published"]


def test_extraction(spark, case):
    root, feeds, http, pages = case
    urls = [u for u in http.url.unique() if BF.kind(u) != "unsupported"]
    want = BF.extract(http, urls)
    news = {r.url: (r.title, r.body, r.error) for r in jobs.news_article_extract(spark, root).collect()}
    assert news == {u: (t, b, e) for u, (k, t, b, d, e) in want.items() if k == "news"}
    frames = {r.url: r.error for r in jobs.frame_resolution(spark, root).collect()}
    blog_want = {u: v for u, v in want.items() if v[0] == "blog"}
    assert frames.keys() == blog_want.keys()
    kept = {r.url: (r.kind, r.title, r.body, r.blog_date) for r in jobs.failed_page_filter(spark, root).collect()}
    assert kept == {u: (k, t, b, d) for u, (k, t, b, d, e) in want.items() if e is None}


def test_ingest_and_rejections(spark, case):
    root, feeds, http, pages = case
    _, _, _, accepted = BF.ingest(feeds, http, pages)
    got = {r.url: (r.title, r.body, r.date) for r in jobs._ingest(spark, root).accepted().collect()}
    assert got == accepted
    rej = {r.item: r.reason for r in jobs.ingest_rejections(spark, root).collect()}
    assert rej == BF.rejections(feeds, http, pages)


def test_pending_fetches_and_yield(spark, case, data_dir):
    root, feeds, http, pages = case
    cands = BF.candidates(feeds)
    res = BF.resolve(cands, http)
    dedup = BF.dedup(res, pages)
    last = BF.latest(http, "url")
    want = {}
    for link in cands.link.unique():
        loc = last.loc[link, "location"] if link in last.index else None
        if loc is None or loc == "":
            want.setdefault(link, "link")
    for u in dedup:
        if u not in last.index or last.loc[u, "status"] != 200:
            want.setdefault(u, "page")
    urls = [u for u in http.url.unique() if BF.kind(u) == "blog"]
    for u in urls:
        if u in last.index and last.loc[u, "status"] == 200:
            doc = BF.parse_capture(last.loc[u])
            frame = doc.id("mainFrame")
            if frame is not None:
                furl = "https://blog.portal.example" + (frame.attrs.get("src") or "")
                ok = http[(http.url == furl) & (http.status == 200)]
                if ok.empty:
                    want.setdefault(furl, "frame")
    got = {r.url: r.stage for r in jobs.pending_page_fetches(spark, root).collect()}
    assert got == want

    _, _, _, accepted = BF.ingest(feeds, http, pages)
    kws = sorted({k.strip() for k in pd.read_parquet(os.path.join(root, "search_keywords.parquet")).keyword
                  if k.strip()})
    expected = {}
    for k in kws:
        hits = int((cands.keyword == k).sum())
        resolved = res[(res.keyword == k) & res.url.notna()].url.nunique()
        new_urls = sum(1 for d in dedup.values() if k in d["keywords"])
        stored = sum(1 for u, d in dedup.items() if k in d["keywords"] and u in accepted)
        expected[k] = (hits, resolved, new_urls, stored)
    got = {r.keyword: (r.hits, r.resolved, r.new_urls, r.stored) for r in jobs.crawl_yield_by_keyword(spark, root).collect()}
    assert got == expected


def test_feed_items_dates_and_candidates(spark, case):
    root, feeds, http, pages = case
    items = BF.feed_items(feeds)
    want = sorted((r.capture_id, r.item_no, r.pub_date_text, None if pd.isna(r.published) else r.published)
                  for r in items.itertuples())
    got = sorted((r.capture_id, r.item_no, r.pub_date_text, r.published)
                 for r in jobs.feed_date_parse(spark, root).collect())
    assert got == want
    cands = BF.candidates(feeds)
    want_c = sorted((r.keyword, r.vertical, r.link, None if pd.isna(r.published) else r.published)
                    for r in cands.itertuples())
    got_c = sorted((r.keyword, r.vertical, r.link, r.published) for r in jobs.candidate_union(spark, root).collect())
    assert got_c == want_c
    stored = set(pages.url)
    res = BF.resolve(cands, http)
    want_n = sorted((r.keyword, r.link, r.url) for r in res.itertuples() if r.url is not None and r.url not in stored)
    got_n = sorted((r.keyword, r.link, r.url) for r in jobs.new_url_anti_join(spark, root).collect())
    assert got_n == want_n


def test_keyword_term_profile(spark, case):
    root, feeds, http, pages = case
    res = BF.resolve(BF.candidates(feeds), http)
    hits = res[res.url.notna()][["keyword", "url"]].drop_duplicates()
    kp = hits.merge(pages[["id", "url"]], on="url")[["keyword", "id"]].drop_duplicates()
    w = jobs.term_weights(spark, root).toPandas()
    m = kp.merge(w, left_on="id", right_on="pageid")
    agg = m.groupby(["keyword", "word"]).agg(weight=("tfidf", "sum"), pages=("pageid", "size")).reset_index()
    agg = agg.sort_values(["keyword", "weight", "word"], ascending=[True, False, True])
    agg["rank"] = agg.groupby("keyword").cumcount() + 1
    want = sorted((r.keyword, r.rank, r.word, round(r.weight, 9), r.pages)
                  for r in agg[agg["rank"] <= 20].itertuples())
    got = sorted((r.keyword, r.rank, r.word, round(r.weight, 9), r.pages)
                 for r in jobs.keyword_term_profile(spark, root).collect())
    assert got == want
