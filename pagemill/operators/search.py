"""Questions to the term index: which pages answer a phrase, which terms go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.sources.workspace import materialize


def page_search(phrases: DataFrame, terms: DataFrame, pages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stored pages that weigh most for each phrase (``keyword``): the sum of the
    stored weights of its distinct words, compared exactly.  A page need not hold them all.

    Page texts join last, when only ``k`` pages a phrase are left."""
    words = phrases.select("keyword", F.explode(F.array_distinct(F.split("keyword", r"(?U)\s+"))).alias("word"))
    stored = terms.join(pages.select(F.col("id").alias("pageid")), "pageid", "left_semi").select("pageid", "word", "tfidf")
    scored = stored.join(words, "word").groupBy("keyword", "pageid").agg(F.round(F.sum("tfidf"), 9).alias("score"))
    best = Window.partitionBy("keyword").orderBy(F.desc("score"), "pageid")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(pages.select(F.col("id").alias("pageid"), "url", "title"), "pageid").select(
        "keyword", "rank", "pageid", "url", "title", "score")


def term_cooccurrence(sentences: DataFrame) -> DataFrame:
    """How many sentences (``text``, an array of terms) hold both of two terms, and their
    pointwise mutual information.  Blank terms don't count and repeats count once."""
    terms = F.array_sort(F.array_distinct(F.filter("text", lambda w: w != "")))
    rows = materialize(sentences.select(terms.alias("terms")).where(F.size("terms") > 0))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    held = materialize(rows.select(F.explode("terms").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("held")))
    firsts = rows.select("terms", F.posexplode("terms").alias("at", "word_a"))
    pairs = (firsts.select("word_a", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("word_b"))
             .groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("sentences")))
    return (pairs.join(held.select(F.col("word").alias("word_a"), F.col("held").alias("a")), "word_a")
            .join(held.select(F.col("word").alias("word_b"), F.col("held").alias("b")), "word_b")
            .crossJoin(F.broadcast(total))
            .select("word_a", "word_b", "sentences",
                    F.log(F.col("sentences").cast("double") * F.col("n") / (F.col("a").cast("double") * F.col("b"))).alias("pmi")))


# ------------------------------------------------------------------ SQL statements of the
# same results, for cross-checking with another engine over the same tables.

def _cooccurrence_sql() -> str:
    from pagemill.operators.embeddings import SENTENCE_SQL_PREFIX
    return SENTENCE_SQL_PREFIX + """,
numbered AS (SELECT pageid, sent_no, unnest(list_distinct(list_filter(text, lambda w: w <> ''))) AS word FROM sta),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT pageid, sent_no FROM numbered)),
held AS (SELECT word, count(*) AS held FROM numbered GROUP BY word),
pairs AS (
  SELECT a.word AS word_a, b.word AS word_b, count(*) AS sentences
  FROM numbered a JOIN numbered b ON a.pageid = b.pageid AND a.sent_no = b.sent_no AND a.word < b.word
  GROUP BY a.word, b.word)
SELECT word_a, word_b, sentences, ln(CAST(sentences AS DOUBLE) * n / (CAST(a.held AS DOUBLE) * b.held)) AS pmi
FROM pairs JOIN held a ON a.word = word_a JOIN held b ON b.word = word_b, total
"""


TERM_COOCCURRENCE_SQL = _cooccurrence_sql()
PAGE_SEARCH_SQL = r"""
WITH phrases AS (SELECT DISTINCT trim(keyword) AS keyword FROM search_keywords WHERE trim(keyword) <> ''),
words AS (SELECT DISTINCT keyword, unnest(regexp_split_to_array(keyword, '\s+')) AS word FROM phrases),
scored AS (
  SELECT w.keyword, d.pageid, round(sum(d.tfidf), 9) AS score
  FROM docword_store d JOIN words w ON w.word = d.word
  WHERE d.pageid IN (SELECT id FROM corpus_pages) GROUP BY w.keyword, d.pageid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY score DESC, pageid) AS rank FROM scored)
SELECT keyword, CAST(rank AS INTEGER) AS rank, pageid, url, title, score
FROM ranked JOIN corpus_pages p ON p.id = pageid WHERE rank <= 10
"""
