"""Names and compounds that an analyser cuts into pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.operators.tagging import with_noun_runs
from pagemill.profiles import KOREAN, LanguageProfile
from pagemill.sources.workspace import materialize


def noun_runs(latest: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    """Every run of nouns without a space inside, parts of runs included: (``pageid``,
    ``name``, ``parts``, ``before``, ``after``), the last two being the texts of the tokens
    around it, null at a page's start or end."""
    longest = with_noun_runs(latest, lang).select("pageid", F.explode(F.expr(
        "zip_with(_s, _e, (s, e) -> named_struct('texts', transform(slice(tokens, s + 1, e - s + 1), t -> t.text),"
        " 'before', get(tokens, s - 1).text, 'after', get(tokens, e + 1).text))")).alias("r"))
    return (longest.select("pageid", "r.*", F.posexplode("r.texts").alias("i", "first"))
            .withColumn("j", F.explode(F.sequence(F.col("i") + 1, F.size("texts"))))
            .select("pageid", F.slice("texts", F.col("i") + 1, F.col("j") - F.col("i")).alias("parts"),
                    F.when(F.col("i") > 0, F.get("texts", F.col("i") - 1)).otherwise(F.col("before")).alias("before"),
                    F.when(F.col("j") < F.size("texts"), F.get("texts", "j")).otherwise(F.col("after")).alias("after"))
            .withColumn("name", F.array_join("parts", "")))


def compound_names(latest: DataFrame, lexicon: DataFrame, lang: LanguageProfile = KOREAN, least_chars: int = 4, least_around: int = 3) -> DataFrame:
    """(``name``, ``occurrences``, ``pages``): texts that stand together like one word.

    A name has ``least_chars`` characters or more, is not in the ``lexicon``, and was cut
    somewhere.  What stands before it and after it varies (``least_around`` different tokens
    on each side), while its own parts meet more often than chance would have it, wherever it
    is cut.  Noun runs are short, as a space ends them; their parts are listed in full."""
    runs = materialize(noun_runs(latest, lang))
    tokens = latest.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("decimal(38,0)").alias("all"))
    counts = materialize(runs.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("parts")).alias("most")))
    known = lexicon.select(F.col("surface").alias("name"))
    likely = counts.where((F.char_length("name") >= least_chars) & (F.col("most") > 1) & (F.col("n") >= least_around)).join(known, "name", "left_anti")
    found = materialize(runs.join(likely.select("name"), "name", "left_semi"))

    def varied(side: str) -> DataFrame:
        return found.select("name", side).distinct().groupBy("name").count().where(F.col("count") >= least_around).select("name")

    cuts = (found.where(F.size("parts") > 1).select("name", "parts").distinct()
            .select("name", "parts", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("at"))
            .select("name", F.array_join(F.slice("parts", F.lit(1), F.col("at")), "").alias("a"),
                    F.array_join(F.slice("parts", F.col("at") + 1, F.size("parts")), "").alias("b")).distinct())
    of = lambda side: counts.select(F.col("name").alias(side), F.col("n").cast("decimal(19,0)").alias(f"n_{side}"))
    by_chance = cuts.join(of("a"), "a").join(of("b"), "b").groupBy("name").agg(F.max(F.col("n_a") * F.col("n_b")).alias("apart"))
    together = (likely.join(by_chance, "name").crossJoin(F.broadcast(tokens)).where(F.col("n") * F.col("all") > F.col("apart")).select("name", "n"))
    pages = found.select("name", "pageid").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("pages"))
    return (together.join(varied("before"), "name", "left_semi").join(varied("after"), "name", "left_semi")
            .join(pages, "name").select("name", F.col("n").alias("occurrences"), "pages"))
