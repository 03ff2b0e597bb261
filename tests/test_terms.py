"""Hand cases for term selection, canonicalisation, blanking and weights."""

import math

from pyspark.sql import functions as F

from pagemill.operators import terms as TM
from pagemill.operators import weights as WT

SCHEMA = ("pageid bigint, tokens array<struct<text: string, pos: string, space_before: boolean>>,"
          " phrases array<string>")


def tagged(spark, pages):
    rows = [(pid, [(t, p, sb) for t, p, sb in toks], names) for pid, toks, names in pages]
    return spark.createDataFrame(rows, SCHEMA)


def terms_of(spark, toks, names=()):
    df = tagged(spark, [(1, [(t, p, True) for t, p in toks], list(names))])
    out = TM.particle_blanking(df).orderBy("tok_no").collect()
    return [r.word for r in out]


def test_number_glued_to_noun(spark):
    assert terms_of(spark, [("30", "Number"), ("바퀴", "Noun")]) == ["30바퀴"]
    assert terms_of(spark, [("2", "Number"), ("컵", "Noun")]) == ["2컵"]


def test_time_numbers(spark):
    assert terms_of(spark, [("2020년", "Number"), ("운동", "Noun")]) == ["2020년", "운동"]
    assert terms_of(spark, [("7시", "Number"), ("밥", "Noun")]) == ["7시", "밥"]


def test_one_character_noun_alone_is_dropped(spark):
    assert terms_of(spark, [("밥", "Noun"), ("100", "Number")]) == []
    assert terms_of(spark, [("밥", "ProperNoun")]) == []


def test_first_matching_phrase_wins(spark):
    assert terms_of(spark, [("고구", "Noun")], ["고구마", "고구려"]) == ["고구마"]
    # Names with a space or comma, or of another length, are not proper nouns.
    assert terms_of(spark, [("고구", "Noun")], ["고구 마", "고구마요", "고,구"]) == ["고구"]


def test_particle_blanks_whole_term(spark):
    assert terms_of(spark, [("집에서", "Noun"), ("운동", "Noun")]) == ["", "운동"]


def test_weights_example(spark):
    pages = ["aa aa aa aa bb bb bb cc", "aa aa dd ee", "ee ee", "ff gg", ""]
    rows = [(i + 1, [(w, "Noun", True) for w in p.split()], []) for i, p in enumerate(pages)]
    w = WT.term_weights(tagged(spark, rows)).orderBy("pageid", "word").collect()
    got = [(r.pageid, r.word, r.cnt, round(r.tf, 6), round(r.tfidf, 6)) for r in w]
    assert got == [(1, "aa", 4.0, 0.5, -0.050658), (1, "bb", 3.0, 0.375, 0.0),
                   (2, "aa", 2.0, 0.5, 0.071399), (3, "ee", 2.0, 1.0, 0.122057)]
    n = WT.corpus_size(WT.repeated_terms(WT.term_stats(tagged(spark, rows)))).first().n
    assert n == 3


def test_tf_sums_to_one_per_page(spark, sf001):
    from pagemill import jobs
    sums = (jobs.term_frequency(spark, sf001).groupBy("pageid").agg(F.sum("tf").alias("s"))
            .collect())
    assert sums and all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)


def test_latest_tagging_wins(spark):
    df = spark.createDataFrame([
        (1, "2026-01-01 00:00:00", [("오래된", "Noun", True)], []),
        (1, "2026-02-01 00:00:00", [("새로운", "Noun", True)], []),
    ], "pageid bigint, tagged_at string, tokens array<struct<text: string, pos: string, space_before: boolean>>,"
       " phrases array<string>").withColumn("tagged_at", F.to_timestamp_ntz("tagged_at"))
    assert [r.word for r in WT.term_counts(TM.latest_tagging(df)).collect()] == ["새로운"]


def test_sentence_arrays_keep_inner_blanks_drop_trailing(spark):
    toks = [("집에서", "Noun", False), ("운동", "Noun", True), (".", "Punctuation", False),
            ("운동", "Noun", True), ("집에서", "Noun", True), ("!", "Punctuation", False),
            ("밥", "Noun", True)]
    df = tagged(spark, [(7, toks, [])])
    got = [(r.sent_no, r.text) for r in TM.sentence_term_arrays(df).orderBy("sent_no").collect()]
    assert got == [(1, ["", "운동"]), (2, ["운동"]), (3, [])]
    lines = [r.line for r in TM.token_sentences(df).orderBy("sent_no").collect()]
    assert lines == ["집에서 운동.", "운동 집에서!", "밥"]


def test_terms_of_a_page_need_no_shuffle(spark):
    df = tagged(spark, [(1, [("고구", "Noun", False), ("고구", "Noun", True)], ["고구마"])])
    for found in (TM.final_term_counts(df), TM.sentence_term_arrays(df), TM.phrase_canonicalization(df)):
        assert "고구마" in str(found.collect())
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_cut_without_following_space(spark):
    toks = [("가나", "Noun", False), (".", "Punctuation", False), ("다라", "Noun", False)]
    got = TM.token_sentences(tagged(spark, [(1, toks, [])])).collect()
    assert [r.line for r in got] == ["가나.다라"]


def test_empty_token_list_has_no_terms(spark):
    df = tagged(spark, [(1, [], [])])
    assert WT.term_counts(df).count() == 0
    assert TM.token_sentences(df).count() == 0


def test_page_search_splits_phrases_at_any_white_space(spark):
    from pagemill.operators.search import page_search
    phrases = spark.createDataFrame([("b\u3000a a",), ("a b",), ("none",)], "keyword string")
    terms = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.25), (2, "b", 1.0), (3, "B", 9.0), (4, "a", 2.0)], "pageid long, word string, tfidf double")
    pages = spark.createDataFrame([(i, f"u{i}", f"t{i}") for i in (1, 2, 3)], "id long, url string, title string")
    got = sorted(map(tuple, page_search(phrases, terms, pages).collect()))
    assert got == sorted((k, *row) for k in ("a b", "b\u3000a a") for row in [(1, 2, "u2", "t2", 1.0), (2, 1, "u1", "t1", 0.75)])
