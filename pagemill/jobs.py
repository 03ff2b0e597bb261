"""Runnable jobs: each function takes a session and the folder holding the tables
and returns the job's result as a DataFrame.

Jobs that write (page appends, term table snapshots, models, streaming sinks) put
their output under a fresh folder in the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import text as TX
from pagemill.functions.charset import decode_response
from pagemill.operators import bursts as BU
from pagemill.operators import corpus as CP
from pagemill.operators import crawl as CR
from pagemill.operators import embeddings as EM
from pagemill.operators import extract as EX
from pagemill.operators import names as NA
from pagemill.operators import search as SE
from pagemill.operators import similar as SI
from pagemill.operators import sketches as SK
from pagemill.operators import terms as TM
from pagemill.operators import weights as WT
from pagemill.operators.weights import next_id
from pagemill.plans import ingest as IN
from pagemill.plans import upkeep as UP
from pagemill.plans.cycle import CrawlCycle
from pagemill.plans.term_index import TermTable, corpus_weights
from pagemill.profiles import KOREAN, PORTAL
from pagemill.schemas import LEXICON, PAGE
from pagemill.sources.snapshots import AppendTable, SnapshotTable
from pagemill.sources.tables import Tables
from pagemill.sources.workspace import materialize, new_run_folder


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return TM.latest_tagging(Tables(spark, root).tagged_pages)


# ------------------------------------------------------------------ term index

def phrase_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Likely proper nouns per page: the analyser's 3-character phrases without space or comma, in order."""
    return TM.phrase_candidates(_latest(spark, root), KOREAN)


def time_term_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Number tokens of each page's latest tagging, flagged when they hold a time unit."""
    return TM.time_term_tagging(_latest(spark, root), KOREAN)


def term_selection(spark: SparkSession, root: str) -> DataFrame:
    """Noun and time terms picked from tagged tokens, a plain number glued to the noun after it."""
    return TM.term_selection(_latest(spark, root), KOREAN)


def phrase_canonicalization(spark: SparkSession, root: str) -> DataFrame:
    """Each selected term replaced by the first likely proper noun of its page that contains it."""
    return TM.phrase_canonicalization(_latest(spark, root), KOREAN)


def particle_blanking(spark: SparkSession, root: str) -> DataFrame:
    """Canonical terms, blanked whole when they contain a listed particle or ending."""
    return TM.particle_blanking(_latest(spark, root), KOREAN)


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every final term per page, blank terms included."""
    return WT.term_counts(_latest(spark, root), KOREAN)


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each page term's share of all term occurrences of its page."""
    return WT.term_stats(_latest(spark, root), KOREAN)


def repeated_term_filter(spark: SparkSession, root: str) -> DataFrame:
    """Page terms seen at least twice in their page, with their full-denominator tf."""
    return WT.repeated_terms(WT.term_stats(_latest(spark, root), KOREAN))


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    """N: pages that keep at least one repeated term."""
    return WT.corpus_size(WT.repeated_terms(WT.term_stats(_latest(spark, root), KOREAN)))


def term_weights(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + tf) * log10(N / cnt) for every repeated page term (the project's TF-IDF variant)."""
    return WT.term_weights(_latest(spark, root), KOREAN)


def top_terms_per_page(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest terms of each page."""
    return WT.top_terms_per_page(WT.term_weights(_latest(spark, root), KOREAN))


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Pages and total occurrences per term across the corpus."""
    return WT.term_document_frequency(WT.term_counts(_latest(spark, root), KOREAN))


def term_weight_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored against fresh term weights, to preview what an index refresh changes."""
    t = Tables(spark, root)
    return WT.term_weight_drift(t.docword_store, WT.term_weights(TM.latest_tagging(t.tagged_pages)))


def monthly_term_trend(spark: SparkSession, root: str) -> DataFrame:
    """Pages, occurrences and mean weight per term and local publication month."""
    t = Tables(spark, root)
    return WT.monthly_term_trend(WT.term_weights(TM.latest_tagging(t.tagged_pages)), t.corpus_pages)


def sentence_term_arrays(spark: SparkSession, root: str) -> DataFrame:
    """One ordered array of final terms per token sentence, trailing blanks dropped."""
    return TM.sentence_term_arrays(_latest(spark, root), KOREAN)


# ------------------------------------------------------------------ crawl



def _ingest(spark: SparkSession, root: str, reuse: bool = False) -> IN.Ingest:
    t = Tables(spark, root)
    return IN.Ingest(t.feed_captures, t.http_captures, t.corpus_pages, PORTAL, KOREAN, reuse)


def keyword_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Keyword entries collapsed by trimmed phrase, with all their ids."""
    return CR.keyword_dedup(Tables(spark, root).search_keywords)


def search_request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every search-API request the crawl must issue: keyword x vertical x result page."""
    return CR.search_request_plan(Tables(spark, root).search_keywords, PORTAL)


def pending_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Planned search requests still lacking a successful captured response."""
    t = Tables(spark, root)
    return CR.pending_search_requests(CR.search_request_plan(t.search_keywords), t.feed_captures)


def feed_capture_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest successful feed capture of each search request."""
    return CR.feed_capture_latest(Tables(spark, root).feed_captures)


def search_feed_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per RSS item with a link, from every successful feed capture."""
    return CR.search_feed_items(Tables(spark, root).feed_captures).drop("fetched_at")


def feed_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Feed items with their RFC 822 publication date parsed (NULL when unreadable)."""
    items = CR.feed_date_parse(CR.search_feed_items(Tables(spark, root).feed_captures))
    return items.select("capture_id", "item_no", "pub_date_text", "published")


def candidate_union(spark: SparkSession, root: str) -> DataFrame:
    """News and blog hits of the latest feed captures, duplicates kept."""
    return _ingest(spark, root).candidates()


def redirect_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Search hits with their redirector link resolved one hop via the captured Location."""
    return _ingest(spark, root).resolved()


def url_source_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every redirect target labelled news, blog or unsupported by its site markers."""
    return CR.url_source_routing(Tables(spark, root).http_captures, PORTAL)


def new_url_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Resolved hits whose URL is not yet in the page table."""
    return _ingest(spark, root).new()


def candidate_url_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per unseen news/blog URL: earliest date, keywords and hit count."""
    return _ingest(spark, root).dedup()


def response_status_triage(spark: SparkSession, root: str) -> DataFrame:
    """Every captured response labelled ok, banned or unknown by its status."""
    return CR.response_status_triage(Tables(spark, root).http_captures, PORTAL)


def response_decode(spark: SparkSession, root: str) -> DataFrame:
    """Captured response bytes decoded to text by the charset rule."""
    http = Tables(spark, root).http_captures.where(F.col("content").isNotNull())
    return http.select("response_id", decode_response("content", "content_type").alias("text"))


def capture_outcomes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Page-fetch outcomes per UTC day, to watch for blocking."""
    return CR.capture_outcomes_by_day(Tables(spark, root).http_captures, PORTAL)


def _news_parsed(spark: SparkSession, root: str) -> DataFrame:
    http = Tables(spark, root).http_captures
    return EX.html_stage(EX.ok_page_captures(http, PORTAL, "news"), PORTAL)


def _blog_resolved(spark: SparkSession, root: str) -> DataFrame:
    http = Tables(spark, root).http_captures
    outer = EX.html_stage(EX.ok_page_captures(http, PORTAL, "blog"), PORTAL)
    return EX.frame_resolution(outer, http, PORTAL)


def news_article_extract(spark: SparkSession, root: str) -> DataFrame:
    """Title and scrubbed body of every captured news page, or the extraction error."""
    return EX.news_article_extract(_news_parsed(spark, root))


def caption_removal(spark: SparkSession, root: str) -> DataFrame:
    """News bodies with every photo-caption occurrence removed."""
    return EX.caption_removal(_news_parsed(spark, root))


def frame_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each blog page resolved to its post document (frame followed one hop)."""
    return _blog_resolved(spark, root).select("url", "frame_url", "has_document", "error")


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return _blog_resolved(spark, root).where(F.col("has_document"))


def blog_title_extract(spark: SparkSession, root: str) -> DataFrame:
    """Blog post titles with the old-editor, new-editor and page-title fallbacks."""
    return EX.blog_title(_posts(spark, root))


def blog_body_extract(spark: SparkSession, root: str) -> DataFrame:
    """Blog post bodies from the first body container; missing or tiny bodies are errors."""
    return EX.blog_body(_posts(spark, root), PORTAL)


def blog_date_extract(spark: SparkSession, root: str) -> DataFrame:
    """Blog publication dates as epoch ms of local midnight, 0 when unreadable."""
    return EX.blog_date(_posts(spark, root), PORTAL)


def failed_page_filter(spark: SparkSession, root: str) -> DataFrame:
    """Extracted news and blog pages that passed every extraction step; the failed ones are
    stored with their url and first error reason in a ``failed_pages`` run folder."""
    extracted = materialize(EX.extracted_pages(_news_parsed(spark, root), _blog_resolved(spark, root), PORTAL))
    kept, failed = EX.failed_page_filter(extracted)
    failed.write.parquet(new_run_folder(spark, "failed_pages"))
    return kept


def topic_length_filter(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages that contain the topic word and are under the length limit."""
    return IN.topic_length_filter(Tables(spark, root).corpus_pages, KOREAN)


def ingest_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate that did not become a page, with the first stage that stopped it."""
    return _ingest(spark, root, reuse=True).rejections()


def run_ingest(spark: SparkSession, ingest: IN.Ingest, table: AppendTable,
               rejections_folder: str | None = None) -> DataFrame:
    """Compute the batch, give it fresh ids and append it to ``table``.

    The batch is staged once in the shared work folder, so the emptiness check and the
    append read the same rows without recomputing the crawl.  Raises
    :class:`NoNewPages` and writes nothing to the table when the batch is empty.
    """
    batch = ingest.accepted()
    staged = materialize(IN.with_new_ids(batch, next_id(table.read()))
                         .select("id", "url", "title", "body", "date"))
    if rejections_folder is not None:
        ingest.rejected_by_stage().write.mode("errorifexists").parquet(rejections_folder)
    if staged.isEmpty():
        raise IN.NoNewPages()
    table.append(staged)
    return staged


def ingest_new_pages(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest and append its batch to the page table.  Beside the table are kept the
    rejected candidates with their reasons in ``rejections`` and the search requests of the
    keywords that still lack a response, for the next crawl, in ``pending_requests``."""
    ingest = _ingest(spark, root, reuse=True)
    run = new_run_folder(spark, "page_table")
    pending_search_requests(spark, root).write.parquet(run + "/pending_requests")
    table = AppendTable(spark, ingest.pages, run + "/appended", PAGE)
    run_ingest(spark, ingest, table, rejections_folder=run + "/rejections")
    return table.appended()


def page_table_append(spark: SparkSession, root: str) -> DataFrame:
    """The page table after appending this run's ingest batch."""
    ingest = _ingest(spark, root, reuse=True)
    table = AppendTable(spark, ingest.pages, new_run_folder(spark, "page_table") + "/appended", PAGE)
    run_ingest(spark, ingest, table)
    return table.read()


def pending_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Links, pages and blog frames whose fetch must be retried."""
    return IN.pending_page_fetches(_ingest(spark, root, reuse=True),
                                   _blog_resolved(spark, root).select("frame_url", "error"))


def crawl_yield_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword: hits found, URLs resolved, new URLs and pages stored."""
    ingest = _ingest(spark, root, reuse=True)
    plan = CR.search_request_plan(Tables(spark, root).search_keywords)
    stored = ingest.accepted().select("url")
    return IN.crawl_yield_by_keyword(plan, ingest, stored)


def extraction_failures(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages whose extraction failed, with the reason, to notice changed layouts."""
    extracted = EX.extracted_pages(_news_parsed(spark, root), _blog_resolved(spark, root), PORTAL)
    return UP.extraction_failures(extracted, Tables(spark, root).http_captures)


def ingest_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Candidates that still wait for a page or frame capture, per day of their first sighting."""
    t = Tables(spark, root)
    return UP.ingest_backlog_by_day(t.feed_captures, t.http_captures, _ingest(spark, root).dedup(), _blog_resolved(spark, root))


def page_table_repair(spark: SparkSession, root: str) -> DataFrame:
    """The page table under today's ingest rules, written as a new snapshot: one row per URL,
    news bodies scrubbed, unknown dates filled in where a source knows them."""
    repaired = UP.page_table_repair(Tables(spark, root).corpus_pages, _ingest(spark, root).resolved(), blog_date_extract(spark, root))
    table = SnapshotTable(spark, new_run_folder(spark, "page_table_repair"), PAGE)
    return table.read(table.commit(repaired))


# ------------------------------------------------------------------ corpus reports



def email_scrub(spark: SparkSession, root: str) -> DataFrame:
    """Page bodies with e-mail addresses and their fragments removed."""
    return CP.scrub(Tables(spark, root).corpus_pages, TX.email_scrub)


def bracket_scrub(spark: SparkSession, root: str) -> DataFrame:
    """Page bodies with bracketed asides removed."""
    return CP.scrub(Tables(spark, root).corpus_pages, TX.bracket_scrub)


def related_tail_scrub(spark: SparkSession, root: str) -> DataFrame:
    """Page bodies with related-story link tails cut."""
    return CP.scrub(Tables(spark, root).corpus_pages, TX.related_tail_scrub)


def sentence_split(spark: SparkSession, root: str) -> DataFrame:
    """Page bodies split into sentences."""
    return CP.sentence_split(Tables(spark, root).corpus_pages)


def news_only_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages that are not blog posts: the embedding corpus."""
    return CP.news_only_corpus(Tables(spark, root).corpus_pages, PORTAL)


def duplicate_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs stored more than once in the page table."""
    return CP.duplicate_page_urls(Tables(spark, root).corpus_pages)


def page_table_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The page table with one row per URL (smallest id), written as a new snapshot."""
    table = SnapshotTable(spark, new_run_folder(spark, "page_table_dedup"), PAGE)
    version = table.commit(CP.page_table_dedup(Tables(spark, root).corpus_pages))
    return table.read(version)


def orphan_term_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored term rows whose page is gone."""
    t = Tables(spark, root)
    return CP.orphan_term_rows(t.docword_store, t.corpus_pages)


def corpus_profile_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Pages, body lengths, unknown dates and off-topic bodies per source kind."""
    return CP.corpus_profile_by_kind(Tables(spark, root).corpus_pages, PORTAL, KOREAN)


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 body length per source kind."""
    return CP.approx_body_length_quantiles(Tables(spark, root).corpus_pages, PORTAL)


def approx_distinct_urls_per_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct resolved URLs per keyword (exact below 100)."""
    rows = _ingest(spark, root, reuse=True).resolved().where(F.col("url").isNotNull())
    return SK.approx_distinct_per_key(rows, "keyword", "url", "urls_estimate")


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent terms of the corpus with their totals."""
    return SK.top_terms(WT.term_counts(_latest(spark, root), KOREAN), 100)


def page_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored pages that weigh most for the words of each search phrase."""
    t = Tables(spark, root)
    return SE.page_search(CR.keyword_dedup(t.search_keywords).select("keyword"), t.docword_store, t.corpus_pages)


def related_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten other stored pages whose weighted terms are most like each page's."""
    t = Tables(spark, root)
    pages = CP.page_table_dedup(t.corpus_pages).select(F.col("id").alias("pageid"))
    return SI.related_pages(t.docword_store.join(pages, "pageid", "left_semi"))


def page_topic_groups(spark: SparkSession, root: str) -> DataFrame:
    """Pages sorted into up to 20 topic groups, each with its ten heaviest terms."""
    return SI.page_topic_groups(WT.term_weights(_latest(spark, root), KOREAN))


def term_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Terms that share sentences, and how much more often than by chance."""
    return SE.term_cooccurrence(sentence_term_arrays(spark, root))


# ------------------------------------------------------------------ term table

def term_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Fresh term weights merged into the stored term table as a new snapshot."""
    t = Tables(spark, root)
    table = TermTable(spark, t.docword_store, new_run_folder(spark, "term_table"))
    return table.merge(WT.term_weights(TM.latest_tagging(t.tagged_pages), KOREAN))


def term_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The term index recomputed over all stored, tagged pages and merged into the term table."""
    t = Tables(spark, root)
    table = TermTable(spark, t.docword_store, new_run_folder(spark, "term_table"))
    return table.merge(corpus_weights(t.corpus_pages, t.tagged_pages, KOREAN))


# ------------------------------------------------------------------ embeddings

def _news_latest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return EM.news_taggings(TM.latest_tagging(t.tagged_pages),
                            CP.news_only_corpus(t.corpus_pages, PORTAL))


def training_sentence_filter(spark: SparkSession, root: str) -> DataFrame:
    """News token sentences long enough to train on."""
    return EM.training_sentence_filter(_news_latest(spark, root), KOREAN)


def training_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Term arrays of training sentences that hold at least two terms."""
    return EM.training_sentences(_news_latest(spark, root), KOREAN)


def training_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms seen at least 40 times across training sentences."""
    return EM.training_vocabulary(EM.training_sentences(_news_latest(spark, root), KOREAN))


def word2vec_train(spark: SparkSession, root: str) -> DataFrame:
    """Skip-gram vectors of the training vocabulary."""
    sentences = EM.training_sentences(_news_latest(spark, root), KOREAN)
    return EM.trained_vectors(sentences)


def embedding_training(spark: SparkSession, root: str) -> DataFrame:
    """Train Word2Vec end to end, save the model to a fresh folder and read its vectors back."""
    sentences = EM.training_sentences(_news_latest(spark, root), KOREAN)
    return EM.trained_vectors(sentences, new_run_folder(spark, "word2vec") + "/model")


def embedding_model_store(spark: SparkSession, root: str) -> DataFrame:
    """The saved-and-reloaded vectors of a freshly trained model."""
    return embedding_training(spark, root)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest terms by cosine for each term of a freshly trained model."""
    return EM.embedding_neighbours(word2vec_train(spark, root))


def term_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a term suddenly stands on far more pages than usual."""
    return BU.term_bursts(term_weights(spark, root), Tables(spark, root).corpus_pages)


def compound_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of four or more characters that the analyser cuts into pieces; the lexicon with
    them added is written as a new snapshot."""
    lexicon = Tables(spark, root).lexicon
    names = materialize(NA.compound_names(materialize(_latest(spark, root)), lexicon, KOREAN))
    added = names.select(F.col("name").alias("surface"), F.col("name").alias("stem"), F.lit("ProperNoun").alias("pos"))
    SnapshotTable(spark, new_run_folder(spark, "lexicon"), LEXICON).commit(lexicon.unionByName(added))
    return names


def crawl_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One whole crawl cycle in a fresh folder: new pages, their tagging, the term table over
    the grown corpus and new embeddings.  One row for each step with what it wrote."""
    return CrawlCycle(spark, Tables(spark, root), new_run_folder(spark, "crawl_cycle")).run()


def token_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Raw page text tokenised and tagged with the lexicon."""
    from pagemill.operators.tagging import token_tagging as tag
    t = Tables(spark, root)
    return tag(t.corpus_pages, t.lexicon, KOREAN)


def tagging_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per page: how many of the analyser's tokens the lexicon tagger reproduces."""
    from pagemill.operators.tagging import tagging_agreement as agree
    from pagemill.operators.tagging import token_tagging as tag
    t = Tables(spark, root)
    latest = TM.latest_tagging(t.tagged_pages).join(
        t.corpus_pages.select(F.col("id").alias("pageid")), "pageid", "left_semi")
    return agree(tag(t.corpus_pages, t.lexicon, KOREAN), latest)


def own_tagging_term_weights(spark: SparkSession, root: str) -> DataFrame:
    """The term index computed from the lexicon tagger's output instead of the
    analyser's tagging, for comparison with term_weights."""
    from pagemill.operators.tagging import token_tagging as tag
    t = Tables(spark, root)
    # The term index reads the tagging from several branches; tag once.
    return WT.term_weights(materialize(tag(t.corpus_pages, t.lexicon, KOREAN)), KOREAN)


def keyword_term_profile(spark: SparkSession, root: str) -> DataFrame:
    """The 20 heaviest terms per search keyword: summed term weight over the stored
    pages that the keyword's hits resolve to (each page once per keyword)."""
    from pyspark.sql import Window
    t = Tables(spark, root)
    hits = (_ingest(spark, root).resolved().where(F.col("url").isNotNull())
            .select("keyword", "url").distinct())
    pages = hits.join(t.corpus_pages.select(F.col("id").alias("pageid"), "url"), "url").select(
        "keyword", "pageid").distinct()
    weights = WT.term_weights(TM.latest_tagging(t.tagged_pages), KOREAN)
    scored = (pages.join(weights, "pageid")
              .groupBy("keyword", "word")
              .agg(F.sum("tfidf").alias("weight"), F.count(F.lit(1)).alias("pages")))
    w = Window.partitionBy("keyword").orderBy(F.col("weight").desc(), F.col("word").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20)
            .select("keyword", F.col("rank").cast("int").alias("rank"), "word", "weight", "pages"))
