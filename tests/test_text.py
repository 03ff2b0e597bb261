"""Hand cases for the text, URL and date expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagemill.functions import text as TX


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def scrubbed(spark, s):
    return one(spark, lambda c: TX.related_tail_scrub(TX.bracket_scrub(TX.email_scrub(c))), s)


# The e-mail addresses below are made up for the test.
@pytest.mark.parametrize("text,expected", [
    ("a.b@x.com end", " end"),
    ("see (a@x.com) now", "see ( now"),
    ("user@ hi @x.org ok", " hi  ok"),
    ("a[b]c(d)e【f】g", "aceg"),
    ("a(b(c)d)e", "ad)e"),
    ("text ▶ more. links", "text "),
    ("text ☞", "text ☞"),
    ("한글@도메인 stays", "한글@도메인 stays"),
    ("keep [open\nclose] brackets", "keep [open\nclose] brackets"),
    ("line ▶ tail\nnext line", "line \nnext line"),
])
def test_scrub_chain(spark, text, expected):
    assert scrubbed(spark, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("One. Two? Three! Four.", ["One", "Two", "Three", "Four."]),
    ("One.\nTwo", ["One.Two"]),
    ("a. . b. ", ["a", "", "b"]),
    (". ", []),
    ("", [""]),
    ("no delimiter", ["no delimiter"]),
    ("keeps\rreturns. x", ["keeps\rreturns", "x"]),
])
def test_sentence_split(spark, text, expected):
    assert one(spark, TX.split_sentences, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("Tue, 04 Oct 2016 19:07:42 +0900", dt.datetime(2016, 10, 4, 10, 7, 42)),
    ("  4 Oct 2016 19:07:42 -0130 ", dt.datetime(2016, 10, 4, 20, 37, 42)),
    ("Tue, 31 Feb 2016 19:07:42 +0900", None),
    ("junk", None),
    (None, None),
])
def test_rfc822(spark, text, expected):
    assert one(spark, TX.parse_rfc822, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2016.10.04. 19:07", 1475506800000),
    ("2016.13.32. 10:00", int(dt.datetime(2017, 2, 1, tzinfo=dt.timezone(dt.timedelta(hours=9))).timestamp() * 1000)),
    ("2016.10.04.", 0),
    ("2016. 10. 4. 19:07", 0),
    ("2016/10/04", 0),
    ("5시간 전", 0),
    (None, 0),
])
def test_blog_date(spark, text, expected):
    assert one(spark, TX.blog_date_millis, text) == expected


def test_percent_encoding(spark):
    assert one(spark, TX.percent_encode, "다이어트 a~b*+") == "%EB%8B%A4%EC%9D%B4%EC%96%B4%ED%8A%B8%20a~b%2A%2B"


def test_routing(spark):
    df = spark.createDataFrame([("https://news.portal.example/a",), ("https://blog.portal.example/b",),
                                ("https://x.example/news.portal.example.blog.portal.example",),
                                ("https://other.example/",)], "v string")
    got = [r[0] for r in df.select(TX.route_kind(F.col("v"), "news.portal.example", "blog.portal.example")).collect()]
    assert got == ["news", "blog", "news", "unsupported"]


def test_email_scrub_equals_the_plain_patterns_on_random_text(spark):
    """Random strings made up from the characters that matter to the rules."""
    import random
    import re

    from pagemill.functions.text import email_scrub
    plain = (r"(\w+\.)*\w+@(\w+\.)+[A-Za-z]+\S", r"(\w+\.)*\w+@", r"@(\w+\.)+[A-Za-z]+\S")
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab1_..@@ 가!") for _ in range(rng.randint(0, 24))) for _ in range(6000)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(email_scrub(F.col("t"))).collect()
    for text, (scrubbed,) in zip(texts, got):
        want = text
        for pattern in plain:
            want = re.sub(pattern, "", want, flags=re.ASCII)
        assert scrubbed == want, text


def test_email_scrub_survives_long_runs(spark):
    """Made-up bodies that are one long run of words and dots."""
    import time

    from pagemill.functions.text import email_scrub
    texts = ["a." * 25000, "a" * 50000, "a." * 25000 + "@", "@" + "a." * 25000, "x@" + "1." * 2000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    start = time.time()
    got = [r[0] for r in df.select(email_scrub(F.col("t"))).collect()]
    assert time.time() - start < 20
    assert got[:3] == ["a." * 25000, "a" * 50000, "a." * 25000 + "@"]
