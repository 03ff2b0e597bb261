"""Per-page term statistics and the project's TF-IDF variant.

``tf = cnt / all term occurrences of the page`` (blank and once-seen terms included).
Only terms seen at least twice in their page are weighted.  ``N`` is the number of
pages that keep such a term, and the weight is::

    tfidf = ln(1 + tf) * log10(N / cnt)

The second factor divides by the term's count *inside the page*, not by a document
frequency; it is 0 when ``cnt = N`` and negative when ``cnt > N``.  This is the
documented behaviour of the term index and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.operators.terms import final_term_counts
from pagemill.profiles import KOREAN, LanguageProfile
from pagemill.sources.workspace import materialize


def term_stats(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    """``(pageid, word, cnt, tf)`` for every final term of every page."""
    return final_term_counts(latest, lang).select(
        "pageid", "word", "cnt", (F.col("cnt") / F.col("page_terms")).alias("tf"))


def term_counts(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    return final_term_counts(latest, lang).select("pageid", "word", "cnt")


def repeated_terms(stats: DataFrame) -> DataFrame:
    """Terms seen at least twice in their page; ``tf`` keeps its full denominator."""
    return stats.where(F.col("cnt") > 1)


def corpus_size(repeated: DataFrame) -> DataFrame:
    """One row ``n``: pages that keep a repeated term."""
    return repeated.agg(F.countDistinct("pageid").alias("n"))


def weigh(repeated: DataFrame, n: DataFrame) -> DataFrame:
    """Attach ``tfidf``.  ``n`` is a one-row global aggregate, so broadcasting it is
    bounded by construction."""
    return (repeated.crossJoin(F.broadcast(n))
            .select("pageid", "word", "cnt", "tf",
                    (F.log1p("tf") * F.log10(F.col("n") / F.col("cnt"))).alias("tfidf")))


def term_weights(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    # Read twice, for the rows and for the corpus size, so extracted once and stored.
    rep = materialize(repeated_terms(term_stats(latest, lang)))
    return weigh(rep, corpus_size(rep))


def term_document_frequency(counts: DataFrame) -> DataFrame:
    """Pages and total occurrences per word.  Rows of ``counts`` are unique per
    ``(pageid, word)``, so a plain count is the number of distinct pages and both
    aggregates combine map-side even for a word held by a third of all rows."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("pages"),
                                      F.sum("cnt").cast("long").alias("occurrences"))


def top_terms_per_page(weights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest terms of each page, ties by word in code-point order."""
    w = Window.partitionBy("pageid").orderBy(F.col("tfidf").desc(), F.col("word").asc())
    return (weights.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("pageid", F.col("rank").cast("int").alias("rank"), "word", "tfidf"))


def upsert_terms(stored: DataFrame, incoming: DataFrame, id_base: DataFrame,
                 updated=("tf", "tfidf")) -> DataFrame:
    """Merge incoming page terms into the stored term table.

    Matches keep the stored id and every column not in ``updated``; only-stored rows
    stay as they are; only-incoming rows get new ids.  ``id_base`` is a one-row frame
    with the first free id.  New ids are ``base + monotonically_increasing_id()``: distinct,
    but they follow the partitions, so store the result before reading it twice.
    """
    s = stored.alias("s")
    i = incoming.withColumn("pageid_present", F.lit(True)).alias("i")
    cols = {}
    for c in ("cnt", "tf", "tfidf"):
        if c in updated:
            cols[c] = F.when(F.col("i.pageid_present").isNotNull(), F.col(f"i.{c}")).otherwise(F.col(f"s.{c}"))
        else:
            cols[c] = F.coalesce(F.col(f"s.{c}"), F.col(f"i.{c}"))
    new_id = F.col("base") + F.monotonically_increasing_id()
    return (s.join(i, ["pageid", "word"], "full").crossJoin(F.broadcast(id_base))
            .select(F.coalesce("s.id", new_id).alias("id"), "pageid", "word",
                    *[cols[c].alias(c) for c in ("cnt", "tf", "tfidf")]))


def next_id(*frames: DataFrame) -> DataFrame:
    """One row ``base``: one more than the greatest id over ``frames`` (1 if empty)."""
    maxes = None
    for f in frames:
        m = f.agg(F.max("id").alias("m"))
        maxes = m if maxes is None else maxes.unionByName(m)
    return maxes.agg((F.coalesce(F.max("m"), F.lit(0)) + 1).alias("base"))


def term_weight_drift(stored: DataFrame, weights: DataFrame) -> DataFrame:
    s = stored.select("pageid", "word", F.col("cnt").alias("stored_cnt"),
                      F.col("tfidf").alias("stored_tfidf"))
    w = weights.select("pageid", "word", F.col("cnt").alias("new_cnt"),
                       F.col("tfidf").alias("new_tfidf"))
    return (s.join(w, ["pageid", "word"], "inner")
            .select("pageid", "word", "stored_cnt", "new_cnt", "stored_tfidf", "new_tfidf",
                    (F.col("new_tfidf") - F.col("stored_tfidf")).alias("delta")))


def publication_months(pages: DataFrame, utc_offset_hours: int = 9) -> DataFrame:
    """(``pageid``, ``month``) of the pages with a known date, by the local calendar at the
    portal's offset.

    ``date`` is epoch milliseconds, so the local day is plain integer arithmetic and
    does not depend on the session time zone."""
    shift = utc_offset_hours * 3_600_000
    day = F.date_from_unix_date(F.floor((F.col("date") + shift) / 86_400_000).cast("int"))
    return pages.where(F.col("date") != 0).select(F.col("id").alias("pageid"), F.trunc(day, "month").alias("month"))


def monthly_term_trend(weights: DataFrame, pages: DataFrame, utc_offset_hours: int = 9) -> DataFrame:
    """Terms per publication month."""
    return (weights.join(publication_months(pages, utc_offset_hours), "pageid")
            .groupBy("month", "word")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("cnt").alias("total_cnt"),
                 F.avg("tfidf").alias("mean_tfidf")))


# ------------------------------------------------------------------ SQL statements of the
# same results, for cross-checking with another engine over the same tables.

def _term_sql_prefix() -> str:
    from pagemill.profiles import KOREAN_PARTICLES, KOREAN_TIME_UNITS
    units = "[" + "".join(KOREAN_TIME_UNITS) + "]"
    particles = "|".join(KOREAN_PARTICLES)
    return f"""
WITH latest AS (
  SELECT pageid, tokens, phrases FROM tagged_pages
  QUALIFY row_number() OVER (PARTITION BY pageid ORDER BY tagged_at DESC) = 1),
toks AS (
  SELECT pageid, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS tok_no, unnest(tokens) AS t FROM latest),
tk AS (
  SELECT pageid, tok_no, t.text AS text, t.pos AS pos, t.space_before AS sb,
         lag(t.text) OVER w AS ptext, lag(t.pos) OVER w AS ppos
  FROM toks WINDOW w AS (PARTITION BY pageid ORDER BY tok_no)),
sel AS (
  SELECT pageid, tok_no, CASE
    WHEN pos IN ('Noun', 'ProperNoun') AND ppos = 'Number' AND NOT regexp_matches(ptext, '{units}') THEN ptext || text
    WHEN pos IN ('Noun', 'ProperNoun') AND length(text) >= 2 THEN text
    WHEN pos IN ('Noun', 'ProperNoun') AND length(text) = 1 AND ppos = 'Number'
         AND regexp_matches(ptext, '{units}') THEN text
    WHEN pos = 'Number' AND length(text) >= 2 AND regexp_matches(text, '{units}') THEN text
  END AS word FROM tk),
terms AS (SELECT pageid, tok_no, word FROM sel WHERE word IS NOT NULL AND word <> ''),
names AS (
  SELECT pageid, CAST(generate_subscripts(n, 1) AS INTEGER) AS idx, unnest(n) AS name
  FROM (SELECT pageid, list_filter(phrases, lambda p: length(p) = 3 AND NOT contains(p, ' ')
                                   AND NOT contains(p, ',')) AS n FROM latest)),
matches AS (
  SELECT t.pageid, t.tok_no, arg_min(n.name, n.idx) AS name
  FROM terms t JOIN names n ON n.pageid = t.pageid AND contains(n.name, t.word)
  GROUP BY t.pageid, t.tok_no),
canon AS (
  SELECT t.pageid, t.tok_no, t.word AS original, coalesce(m.name, t.word) AS word
  FROM terms t LEFT JOIN matches m USING (pageid, tok_no)),
blank AS (
  SELECT pageid, tok_no, CASE WHEN regexp_matches(word, '{particles}') THEN '' ELSE word END AS word
  FROM canon),
counts AS (SELECT pageid, word, CAST(count(*) AS DOUBLE) AS cnt FROM blank GROUP BY pageid, word),
tf AS (SELECT pageid, word, cnt, cnt / sum(cnt) OVER (PARTITION BY pageid) AS tf FROM counts),
rep AS (SELECT * FROM tf WHERE cnt > 1),
nn AS (SELECT count(DISTINCT pageid) AS n FROM rep),
weights AS (SELECT pageid, word, cnt, tf, ln(1 + tf) * log10(n / cnt) AS tfidf FROM rep, nn)
"""


TERM_SQL_PREFIX = _term_sql_prefix()

PHRASE_CANDIDATES_SQL = TERM_SQL_PREFIX + """
SELECT pageid, list_filter(phrases, lambda p: length(p) = 3 AND NOT contains(p, ' ')
                           AND NOT contains(p, ',')) AS names FROM latest
"""
TIME_TERM_TAGGING_SQL = TERM_SQL_PREFIX + """
SELECT pageid, tok_no, text, coalesce(regexp_matches(text, '[년월일시분초]'), false) AS is_time
FROM tk WHERE pos = 'Number'
"""
TERM_SELECTION_SQL = TERM_SQL_PREFIX + "SELECT pageid, tok_no, word FROM terms"
PHRASE_CANONICALIZATION_SQL = TERM_SQL_PREFIX + "SELECT pageid, tok_no, original, word FROM canon"
PARTICLE_BLANKING_SQL = TERM_SQL_PREFIX + "SELECT pageid, tok_no, word FROM blank"
TERM_COUNTS_SQL = TERM_SQL_PREFIX + "SELECT pageid, word, cnt FROM counts"
TERM_FREQUENCY_SQL = TERM_SQL_PREFIX + "SELECT pageid, word, cnt, tf FROM tf"
REPEATED_TERM_FILTER_SQL = TERM_SQL_PREFIX + "SELECT pageid, word, cnt, tf FROM rep"
CORPUS_SIZE_SQL = TERM_SQL_PREFIX + "SELECT n FROM nn"
TERM_WEIGHTS_SQL = TERM_SQL_PREFIX + "SELECT pageid, word, cnt, tf, tfidf FROM weights"
TERM_DOCUMENT_FREQUENCY_SQL = TERM_SQL_PREFIX + """
SELECT word, count(*) AS pages, CAST(sum(cnt) AS BIGINT) AS occurrences FROM counts GROUP BY word
"""
TOP_TERMS_PER_PAGE_SQL = TERM_SQL_PREFIX + """
SELECT pageid, CAST(rank AS INTEGER) AS rank, word, tfidf FROM (
  SELECT pageid, word, tfidf,
         row_number() OVER (PARTITION BY pageid ORDER BY tfidf DESC, word ASC) AS rank FROM weights)
WHERE rank <= 10
"""
MONTHLY_TERM_TREND_SQL = TERM_SQL_PREFIX + """
SELECT CAST(date_trunc('month', CAST(to_timestamp((p.date + 9 * 3600000) / 1000.0) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       w.word, count(*) AS pages, sum(w.cnt) AS total_cnt, avg(w.tfidf) AS mean_tfidf
FROM weights w JOIN corpus_pages p ON p.id = w.pageid
WHERE p.date <> 0 GROUP BY ALL
"""
TERM_WEIGHT_DRIFT_SQL = TERM_SQL_PREFIX + """
SELECT d.pageid, d.word, d.cnt AS stored_cnt, w.cnt AS new_cnt, d.tfidf AS stored_tfidf,
       w.tfidf AS new_tfidf, w.tfidf - d.tfidf AS delta
FROM docword_store d JOIN weights w ON w.pageid = d.pageid AND w.word = d.word
"""
APPROX_TOP_TERMS_SQL = TERM_SQL_PREFIX + """
SELECT word, sum(cnt) AS total_estimate FROM counts GROUP BY word
ORDER BY total_estimate DESC, word ASC LIMIT 100
"""
