"""Term extraction from tagged pages.

A page's tagging is an ordered array of ``(text, pos, space_before)`` tokens plus the
analyser's phrase candidates.  All per-token rules work on the array inside the page
row with higher-order functions (``transform`` / ``filter`` / ``slice``), so choosing
terms and cutting sentences costs no shuffle; the "previous token" rule is an index
lookup ``tokens[i - 1]`` rather than a window.

Rule order is fixed: term selection, then phrase canonicalisation, then particle
blanking.  Canonicalisation looks each term up among the substrings of the page's likely
proper nouns (phrases of exactly ``phrase_length`` characters).  All of it happens inside
the page row, a batch of pages at a time, so the latest tagging needs no further shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.patterns import alternation, sql_list, sql_string
from pagemill.profiles import KOREAN, LanguageProfile


def latest_tagging(tagged: DataFrame) -> DataFrame:
    """One tagging per page: the one with the greatest ``tagged_at``.

    Ties on ``tagged_at`` go to the greatest content hash, so the choice is repeatable.
    ``row_number() = 1`` is planned with a map-side group limit, so a page tagged very
    many times ships one row per map partition; the one hash shuffle on ``pageid``
    leaves the result partitioned by page for everything downstream.
    """
    w = Window.partitionBy("pageid").orderBy(
        F.col("tagged_at").desc(), F.xxhash64("tokens", "phrases").desc())
    return (tagged.where(F.col("pageid").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select("pageid", "tokens", "phrases"))


def names_expr(lang: LanguageProfile = KOREAN, phrases: str = "phrases") -> Column:
    """Likely proper nouns: phrases of exactly ``phrase_length`` code points with no
    space or comma, in the given order, repeats kept."""
    return F.expr(
        f"filter(coalesce({phrases}, array()), p -> char_length(p) = {lang.phrase_length}"
        f" AND NOT contains(p, ' ') AND NOT contains(p, ','))")


def phrase_candidates(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    return latest.select("pageid", names_expr(lang).alias("names"))


def _time_regex(lang: LanguageProfile) -> str:
    return sql_string(alternation(lang.time_units))


def time_term_tagging(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    """Number tokens with ``is_time``: true when the text holds a time unit."""
    return (latest
            .select("pageid", F.posexplode("tokens").alias("pos0", "t"))
            .where(F.col("t.pos") == lang.number_tag)
            .select("pageid", (F.col("pos0") + 1).cast("int").alias("tok_no"),
                    F.col("t.text").alias("text"),
                    F.coalesce(F.col("t.text").rlike(alternation(lang.time_units)), F.lit(False))
                    .alias("is_time")))


def selection_expr(lang: LanguageProfile = KOREAN, tokens: str = "tokens") -> Column:
    """Array aligned with ``tokens``: ``struct(tok_no, word)``, word NULL when the token
    emits nothing.

    A noun after a plain number emits number + noun; otherwise a noun of 2+ characters
    emits itself, a 1-character noun only after a time number; a time number of 2+
    characters emits itself.  "Previous" is the preceding token of the full array.
    """
    nouns = sql_list(lang.noun_tags)
    num = sql_string(lang.number_tag)
    time_re = _time_regex(lang)
    prev = f"{tokens}[i - 1]"
    prev_number = f"(i > 0 AND {prev}.pos = {num})"
    prev_time = f"({prev_number} AND coalesce({prev}.text RLIKE {time_re}, false))"
    prev_plain = f"({prev_number} AND NOT coalesce({prev}.text RLIKE {time_re}, false))"
    word = (
        "CASE"
        f" WHEN t.pos IN ({nouns}) AND {prev_plain} THEN concat({prev}.text, t.text)"
        f" WHEN t.pos IN ({nouns}) AND char_length(t.text) >= 2 THEN t.text"
        f" WHEN t.pos IN ({nouns}) AND char_length(t.text) = 1 AND {prev_time} THEN t.text"
        f" WHEN t.pos = {num} AND char_length(t.text) >= 2"
        f" AND coalesce(t.text RLIKE {time_re}, false) THEN t.text"
        " END")
    return F.expr(
        f"transform(coalesce({tokens}, array()), (t, i) -> named_struct("
        f"'tok_no', i + 1, 'word', {word}))")


def _emitted(arr: str) -> str:
    return f"filter({arr}, x -> x.word IS NOT NULL AND x.word != '')"


def term_selection(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    return (latest
            .select("pageid", selection_expr(lang).alias("sel"))
            .select("pageid", F.explode(F.expr(_emitted("sel"))).alias("x"))
            .select("pageid", F.col("x.tok_no").cast("int").alias("tok_no"),
                    F.col("x.word").alias("word")))


def first_names(length: int):
    """A function of the columns of a page's words and names: each word becomes the first name
    that holds it, if any does.  All names have ``length`` characters.

    A name can only hold a word that is one of its substrings, so these are looked up instead
    of comparing every word with every name."""
    spans = [(start, end) for start in range(length) for end in range(start + 1, length + 1)]

    def find(words: pa.Array, names: pa.Array) -> pa.Array:
        word, name = (x.flatten().cast(pa.string()).dictionary_encode() for x in (words, names))
        size = max(1, len(word.dictionary))
        substrings = [pc.index_in(pc.utf8_slice_codeunits(name.dictionary, *span), value_set=word.dictionary) for span in spans]
        held = np.stack([x.fill_null(-1).to_numpy() for x in substrings], axis=1)[name.indices.to_numpy()]
        key = pc.list_parent_indices(names).to_numpy()[:, None] * size + held
        holder = np.broadcast_to(name.indices.to_numpy()[:, None], held.shape)
        key, first = np.unique(key[held >= 0], return_index=True)
        code = word.indices.fill_null(-1).to_numpy()
        wanted = pc.list_parent_indices(words).to_numpy() * size + code
        at = np.searchsorted(key, wanted)
        code = np.where(np.append(key, -1)[at] == wanted, np.append(len(word.dictionary) + holder[held >= 0][first], -1)[at], code)
        found = pa.concat_arrays([word.dictionary, name.dictionary]).take(pa.array(code, mask=word.indices.is_null().to_numpy(zero_copy_only=False)))
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), found)

    return F.arrow_udf(find, "array<string>")


def with_words(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    """Add ``original`` and ``words``, arrays in line with the tokens: the selected term and
    the name of the page that stands for it, or else the term.  Both are NULL at tokens that
    emit nothing."""
    chosen = F.transform(selection_expr(lang)["word"], lambda w: F.nullif(w, F.lit("")))
    return (latest.withColumn("original", chosen)
            .withColumn("words", first_names(lang.phrase_length)("original", names_expr(lang))))


def phrase_canonicalization(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    return (with_words(latest, lang)
            .select("pageid", F.posexplode(F.arrays_zip("original", "words")).alias("place", "t"))
            .where("t.original IS NOT NULL")
            .select("pageid", (F.col("place") + 1).cast("int").alias("tok_no"), "t.original", F.col("t.words").alias("word")))


def blank_expr(word: Column, lang: LanguageProfile = KOREAN) -> Column:
    """The whole term becomes '' when it contains any listed particle or ending."""
    return F.when(word.rlike(alternation(lang.particles)), F.lit("")).otherwise(word)


def particle_blanking(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    return phrase_canonicalization(latest, lang).select(
        "pageid", "tok_no", blank_expr(F.col("word"), lang).alias("word"))


def word_counts():
    """A function of a column of word lists to each list's different words, with how often it
    holds them."""
    def count(words: pa.Array) -> pa.Array:
        word, row = words.flatten().cast(pa.string()).dictionary_encode(), pc.list_parent_indices(words).to_numpy()
        size = max(1, len(word.dictionary))
        key, n = np.unique(row * size + word.indices.to_numpy(), return_counts=True)
        ends = np.searchsorted(key // size, np.arange(len(words) + 1)).astype(np.int32)
        counts = pa.StructArray.from_arrays([word.dictionary.take(pa.array(key % size)), pa.array(n.astype(float))], ["word", "cnt"])
        return pa.ListArray.from_arrays(ends, counts)

    return F.arrow_udf(count, "array<struct<word: string, cnt: double>>")


def final_term_counts(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    """``(pageid, word, cnt, page_terms)`` after selection, canonicalisation and
    blanking; ``page_terms`` counts all emitted terms of the page.

    A page's terms are counted inside its row, so this needs no shuffle and no more memory
    for more pages."""
    pages = with_words(latest, lang).select("pageid", F.filter("words", lambda w: w.isNotNull()).alias("words"))
    counts = word_counts()(F.transform("words", lambda w: blank_expr(w, lang)))
    return (pages.select("pageid", F.size("words").alias("page_terms"), counts.alias("counts"))
            .select("pageid", "page_terms", F.inline("counts")).select("pageid", "word", "cnt", "page_terms"))


# ---------------------------------------------------------------- sentences

def with_sentences(df: DataFrame, lang: LanguageProfile = KOREAN, tokens: str = "tokens") -> DataFrame:
    """Add ``sents``: the token sentences of each page as ``struct(sent_no, start, len)``
    with a 0-based start.

    The array is cut after every sentence-mark punctuation token whose next token has
    ``space_before``.  Cut positions come from one ``filter`` over the indices and the
    spans follow from neighbouring cuts, so the step is linear in the page.
    """
    punct = sql_string(lang.punctuation_tag)
    marks = sql_list(lang.sentence_marks)
    cuts = F.expr(
        f"IF(size({tokens}) < 2, CAST(array() AS array<int>), filter(sequence(0, size({tokens}) - 2),"
        f" j -> {tokens}[j].pos = {punct} AND {tokens}[j].text IN ({marks})"
        f" AND coalesce({tokens}[j + 1].space_before, false)))")
    sents = F.expr(
        f"IF(size({tokens}) = 0, array(), transform(zip_with("
        f"concat(array(0), transform(_cuts, c -> c + 1)), concat(_cuts, array(size({tokens}) - 1)),"
        f" (st, en) -> named_struct('start', st, 'len', en - st + 1)),"
        f" (x, k) -> named_struct('sent_no', k + 1, 'start', x.start, 'len', x.len)))")
    return df.withColumn("_cuts", cuts).withColumn("sents", sents).drop("_cuts")


def sentence_line_expr(tokens: str = "tokens", span: str = "s") -> str:
    """SQL for a sentence's text: token texts, a space before each later token that
    has ``space_before``."""
    return (f"concat_ws('', transform(slice({tokens}, {span}.start + 1, {span}.len), (t, i) ->"
            f" IF(i > 0 AND coalesce(t.space_before, false), concat(' ', t.text), t.text)))")


def token_sentences(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    """``(pageid, sent_no, line)`` for every token sentence."""
    return (with_sentences(latest.select("pageid", "tokens"), lang)
            .select("pageid", F.expr(
                f"inline(transform(sents, s -> named_struct('sent_no', s.sent_no,"
                f" 'line', {sentence_line_expr()})))")))


def sentence_term_arrays(latest: DataFrame, lang: LanguageProfile = KOREAN,
                         min_chars: int | None = None) -> DataFrame:
    """One ordered term array per token sentence, repeats kept, trailing blanks
    dropped; sentences without terms get an empty array.  With ``min_chars`` only
    sentences whose line has at least that many characters are kept.

    Selection within a sentence equals selection over the page, because a sentence
    always starts right after a punctuation token, which is never a number.  So each
    sentence takes its part of the page's words, and the row is all it needs.
    """
    line = "" if min_chars is None else f", 'line', {sentence_line_expr()}"
    rows = (with_sentences(with_words(latest, lang), lang)
            .select("pageid", F.expr(f"inline(transform(sents, s -> named_struct('sent_no', s.sent_no, 'words',"
                                     f" filter(slice(words, s.start + 1, s.len), w -> w IS NOT NULL){line})))")))
    if min_chars is not None:
        rows = rows.where(F.char_length("line") >= min_chars)
    last_kept = F.expr(
        "coalesce(array_max(filter(transform(text, (w, i) -> IF(w != '', i + 1, NULL)),"
        " x -> x IS NOT NULL)), 0)")
    return (rows.select("pageid", F.col("sent_no").cast("int").alias("sent_no"), F.transform("words", lambda w: blank_expr(w, lang)).alias("text"))
            .select("pageid", "sent_no", F.slice("text", F.lit(1), last_kept).alias("text")))
