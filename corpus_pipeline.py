"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame; :func:`run` stores what a
stage returns and hands it to the next.  All but the last return the columns of
``documents`` and keep every row that they don't reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import mixing, packing, quality, queries, simhash, toxicity
from pagemill.llm.workers import share_package
from pagemill.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = queries.toxicity_model(spark, root)
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that fail the quality rules and those of failing sources."""
    share_package(spark)
    measured = quality.measured(docs)
    verdicts = materialize(quality.host_verdicts(measured, "host", "base_failed")).where("host_kept").select(F.struct("host").alias("_kept"))
    found = quality.measures(F.col("text"))
    passing = docs.withColumn("_found", found).where(~quality.fails(F.col("_found.n_words"), F.col("_found.n_repeat_words")))
    return passing.join(verdicts, F.col("source").eqNullSafe(F.col("_kept.host"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat an id count as one document.  Documents without an id stay."""
    groups = materialize(simhash.near_duplicates(docs, shingle=3, max_bits=3))
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.groupBy("doc_id").count().where("doc_id is not null and count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and draw documents so that sources meet their target weights."""
    text = F.col("text")
    sizes = materialize(docs.select("doc_id", "source", mixing.word_count(text).alias("size"), mixing.letter_share(text).alias("quality")))
    taken = mixing.with_copies(docs, materialize(mixing.plan_mix(sizes)), mixing.letter_share(text), text.rlike(mixing.WORD), "_copies")
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return taken.where("_copies > 0").select(*docs.columns, copies.alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and pack into sequences of 1,024 tokens; each piece comes with its token ids,
    little-endian unsigned 32-bit integers."""
    return packing.pack_texts(docs, queries.tokenizer_file("byte_bpe_50k.json"), 1024, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = queries.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
