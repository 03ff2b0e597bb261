"""Hand cases for decoding and for news and blog extraction."""

import datetime as dt

from pagemill.functions.charset import decode_bytes
from pagemill.functions.html import Document
from pagemill.operators import extract as EX
from pagemill.plans.ingest import Ingest
from pagemill.schemas import FEED_CAPTURES, HTTP_CAPTURES, PAGE

T0 = dt.datetime(2026, 1, 1)
UTF8 = "text/html; charset=UTF-8"


def test_decode_rules():
    # b"\xff\xfe" is deliberately invalid UTF-8.
    assert decode_bytes(bytes.fromhex("C7D1B1DB"), "text/html") == "한글"
    assert decode_bytes("한글".encode(), "text/html;charset=utf-8") == "한글"
    assert decode_bytes("한글".encode(), "TEXT/HTML; CHARSET=UTF-8") == "한글"
    assert decode_bytes(b"\xff\xfeok", "text/html; charset=UTF-8") == "��ok"
    assert decode_bytes(b"abc", None) == ""
    assert decode_bytes(None, UTF8) is None


def test_forgiving_tree():
    d = Document('<div id="a"><p>one<b>two</div><script>var x="</p>";</script>'
                 '<div id="b">three &amp; <i>four</i>\n five</div>')
    assert d.id("a").text() == "onetwo"
    assert d.id("b").text() == "three & four five"


def http(spark, rows):
    full = [(i + 1, url, "kw", T0 + dt.timedelta(minutes=i), status, UTF8, None,
             html.encode() if html is not None else None)
            for i, (url, status, html) in enumerate(rows)]
    return spark.createDataFrame(full, HTTP_CAPTURES)


NEWS = "https://news.portal.example/main/read?aid=1"


def news_rows(spark, html):
    parsed = EX.html_stage(EX.ok_page_captures(http(spark, [(NEWS, 200, html)]), kind="news"))
    return EX.news_article_extract(parsed).collect()[0], EX.caption_removal(parsed).collect()


def test_news_without_title_is_an_error(spark):
    row, _ = news_rows(spark, '<div id="articleBodyContents">body</div>')
    assert (row.title, row.body, row.error) == (None, None, "no_title")


def test_news_captions_and_scrubs(spark):
    # Made-up page; the address in it is invented for the test.
    html = ('<h3 id="articleTitle"> T </h3><div id="articleBodyContents">'
            '<span class="end_photo_org"><em>cap</em></span>cap x cap [note] mail a@b.com ok ▶ more</div>')
    row, cap = news_rows(spark, html)
    assert row.title == "T"
    assert row.body == " x   mail  ok "
    assert cap[0].captions == ["cap"] and cap[0].body == " x  [note] mail a@b.com ok ▶ more"


BLOG = "https://blog.portal.example/user1/1"


def blog_rows(spark, pages):
    h = http(spark, pages)
    outer = EX.html_stage(EX.ok_page_captures(h, kind="blog"))
    res = EX.frame_resolution(outer, h)
    return {r.url: r for r in res.collect()}, res


def test_frame_is_followed_one_hop(spark):
    rows, res = blog_rows(spark, [
        (BLOG, 200, '<iframe id="mainFrame" src="/PostView?a=1&amp;b=2"></iframe>'),
        ("https://blog.portal.example/PostView?a=1&b=2", 200,
         '<div id="title_1"><span>제목</span></div><div id="postViewArea">본문이 충분히 길다</div>'
         '<p class="_postAddDate">2016.10.04. 19:07</p>'),
        ("https://blog.portal.example/user2/2", 200, '<iframe id="mainFrame" src="/missing"></iframe>'),
        ("https://blog.portal.example/user3/3", 200, '<div>nothing</div>'),
    ])
    outer = rows[BLOG]
    assert outer.frame_url == "https://blog.portal.example/PostView?a=1&b=2" and outer.has_document
    assert rows["https://blog.portal.example/user2/2"].error == "frame_not_captured"
    assert rows["https://blog.portal.example/user3/3"].error == "no_post"
    posts = res.where("has_document")
    title = {r.url: (r.title, r.error) for r in EX.blog_title(posts).collect()}
    assert title[BLOG] == ("제목", None)
    date = {r.url: r.date for r in EX.blog_date(posts).collect()}
    assert date[BLOG] == 1475506800000


def post(spark, html):
    rows, res = blog_rows(spark, [(BLOG, 200, html)])
    posts = res.where("has_document")
    t = EX.blog_title(posts).collect()[0]
    b = EX.blog_body(posts).collect()[0]
    return t, b


def test_title_1_with_bare_text_is_an_error(spark):
    t, _ = post(spark, '<div id="title_1">bare</div><div id="postViewArea">long enough</div>')
    assert (t.title, t.error) == (None, "no_title")


def test_title_fallbacks(spark):
    t, _ = post(spark, '<title>page</title><div id="title_1"><span> </span><span>second</span></div>'
                       '<div id="postViewArea">long enough</div>')
    assert t.title == "second"
    t, _ = post(spark, '<title>page</title><div id="title_1"></div><div id="postViewArea">long enough</div>')
    assert t.title == "page"
    t, _ = post(spark, '<title>page</title><h3 class="se_textarea">new</h3><div id="postListBody">long enough</div>')
    assert t.title == "new"


def test_empty_post_view_is_an_error_even_with_list_body(spark):
    _, b = post(spark, '<div id="postViewArea"></div><div id="postListBody">full body here</div>')
    assert (b.body, b.error) == (None, "short_body")


def test_body_length_boundary(spark):
    _, b = post(spark, '<div id="postViewArea">12345</div>')
    assert b.error == "short_body"
    _, b = post(spark, '<div id="postViewArea">123456</div>')
    assert (b.body, b.error) == ("123456", None)


def test_ingest_keeps_topic_and_rejects_the_rest(spark):
    rss = ("<rss><channel>" + "".join(f"<item><link>L{i}</link><pubDate>Tue, 04 Oct 2016 19:07:42 +0900</pubDate></item>"
                                      for i in range(5)) + "</channel></rss>")
    feeds = spark.createDataFrame([(1, "다이어트", "news", 1, "u", T0, 200, rss)], FEED_CAPTURES)
    body_ok = "다이어트 기사"
    caps = http(spark, [
        ("L0", 302, None), ("L1", 302, None), ("L2", 302, None), ("L3", 302, None),
        (NEWS, 200, f'<h3 id="articleTitle">T</h3><div id="articleBodyContents">{body_ok}</div>'),
        ("https://news.portal.example/off", 200, '<h3 id="articleTitle">T</h3><div id="articleBodyContents">other</div>'),
        ("https://news.portal.example/stored", 200, '<h3 id="articleTitle">T</h3><div id="articleBodyContents">다이어트</div>'),
    ])
    loc = {"L0": NEWS, "L1": "https://news.portal.example/off", "L2": "https://news.portal.example/stored",
           "L3": "https://elsewhere.example/x"}
    caps = caps.withColumn("location", caps.url).replace(loc, subset=["location"])
    from pyspark.sql import functions as F
    caps = caps.withColumn("location", F.when(F.col("url").isin(*loc), F.col("location")))
    pages = spark.createDataFrame([(1, "https://news.portal.example/stored", "t", "b", 0)], PAGE)
    ing = Ingest(feeds, caps, pages)
    acc = ing.accepted().collect()
    assert [(r.url, r.body, r.date) for r in acc] == [(NEWS, body_ok, 1475575662000)]
    rej = {r.item: r.reason for r in ing.rejections().collect()}
    assert rej == {"https://news.portal.example/off": "off_topic",
                   "https://elsewhere.example/x": "unsupported_site", "L4": "not_captured"}


def test_a_comment_is_a_child_node_without_text():
    from pagemill.functions.html import Document
    title = Document('<div id="title_1"><!-- made up for the test --></div>').id("title_1")
    assert title.children and title.text() == ""
