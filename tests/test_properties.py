"""Property tests: expressions against plain-Python statements of the same rules, and
results that must not depend on partitioning."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagemill import jobs
from pagemill.functions import text as TX

# Random made-up texts built from the characters the scrub and split rules act on.
ALPHABET = st.sampled_from(list("ab .?!\n\r@x.com[]()【】▶☞가나다1_"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)

# The scrub rules as plain patterns.
PLAIN_EMAIL_PATTERNS = (r"(\w+\.)*\w+@(\w+\.)+[A-Za-z]+\S", r"(\w+\.)*\w+@", r"@(\w+\.)+[A-Za-z]+\S")


def java_split(s):
    """Java's String.split: no match gives the whole string, else trailing empties go."""
    parts = re.split(r"[.?!] ", s)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_scrub(s):
    for p in PLAIN_EMAIL_PATTERNS:
        s = re.sub(p, "", s, flags=re.ASCII)
    for p in TX.BRACKET_PATTERNS + TX.TAIL_PATTERNS:
        s = re.sub(p.replace(".", "[^\\n\\r\\x85\\u2028\\u2029]"), "", s)
    return s


@settings(max_examples=40, deadline=None)
@given(TEXTS)
def test_split_and_scrub_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    body = F.col("t")
    scrub = TX.related_tail_scrub(TX.bracket_scrub(TX.email_scrub(body)))
    rows = df.select("t", TX.split_sentences(body).alias("s"), scrub.alias("c")).collect()
    for r in rows:
        assert r.s == java_split(r.t.replace("\n", ""))
        assert r.c == py_scrub(r.t)


def test_weights_do_not_depend_on_partitioning(spark, sf001):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return sorted((r.pageid, r.word, r.cnt, round(r.tf, 12), round(r.tfidf, 12))
                          for r in jobs.term_weights(spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run(3) == run(17)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
                min_size=1, max_size=20))
def test_percent_encoding_matches_rfc3986_unreserved(spark, words):
    from urllib.parse import quote
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for r in df.select("w", TX.percent_encode(F.col("w")).alias("e")).collect():
        assert r.e == quote(r.w, safe="")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
                          st.integers(min_value=-14 * 60, max_value=14 * 60),
                          st.booleans()), min_size=1, max_size=20))
def test_rfc822_matches_strptime(spark, cases):
    texts = []
    for local, offset_min, weekday in cases:
        local = local.replace(microsecond=0)
        sign = "+" if offset_min >= 0 else "-"
        off = f"{sign}{abs(offset_min) // 60:02d}{abs(offset_min) % 60:02d}"
        body = local.strftime("%d %b %Y %H:%M:%S ") + off
        texts.append(local.strftime("%a, ") + body if weekday else body)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", TX.parse_rfc822(F.col("t")).alias("p")).collect():
        fmt = "%a, %d %b %Y %H:%M:%S %z" if "," in r.t else "%d %b %Y %H:%M:%S %z"
        want = dt.datetime.strptime(r.t, fmt).astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r.p == want
