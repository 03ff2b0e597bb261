"""Declared schemas of the stored tables.

Reads always pass these schemas so a job never depends on schema inference.  Capture
and tagging times are UTC wall-clock values, stored as ``TIMESTAMP_NTZ``.
"""

from pyspark.sql import types as T

SEARCH_KEYWORDS = T.StructType([
    T.StructField("keyword_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

FEED_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("xml", T.StringType()),
])

HTTP_CAPTURES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

PAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("date", T.LongType()),
])

TOKEN = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("space_before", T.BooleanType()),
])

TAGGED_PAGES = T.StructType([
    T.StructField("pageid", T.LongType()),
    T.StructField("tagged_at", T.TimestampNTZType()),
    T.StructField("tokens", T.ArrayType(TOKEN)),
    T.StructField("phrases", T.ArrayType(T.StringType())),
])

DOCWORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pageid", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.DoubleType()),
    T.StructField("tf", T.DoubleType()),
    T.StructField("tfidf", T.DoubleType()),
])

LEXICON = T.StructType([
    T.StructField("surface", T.StringType()),
    T.StructField("stem", T.StringType()),
    T.StructField("pos", T.StringType()),
])

TABLES = {
    "search_keywords": SEARCH_KEYWORDS,
    "feed_captures": FEED_CAPTURES,
    "http_captures": HTTP_CAPTURES,
    "corpus_pages": PAGE,
    "tagged_pages": TAGGED_PAGES,
    "docword_store": DOCWORD,
    "lexicon": LEXICON,
}
