"""The training-data operators applied to stored tables.

Each function takes a session and the folder that holds the tables and returns a result to
inspect or store.  Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import chat, filter_audit, language, mixing, nearest, negatives, packing, quality, sentence_pieces, simhash, token_blocks, toxicity
from pagemill.llm.workers import share_package
from pagemill.sources.tables import table_path
from pagemill.sources.workspace import materialize, new_run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the documents that a model must not learn from: one of ``parts`` equal
    parts by the CRC-32 of their id.  Documents without an id are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(True))


def token_id_table(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids and read them back: place, length and checksum."""
    path = new_run_folder(spark, "token-ids")
    token_blocks.write_token_blocks(read(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_blocks.digests(token_blocks.read_token_blocks(spark, path))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in three bits or less."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, max_bits=3)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents outside the held-out fifth."""
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    return toxicity.train(read(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    model = toxicity_model(spark, root)
    return (read(spark, root, "documents")
            .select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations, each once and in full, rendered for training."""
    return chat.training_chats(read(spark, root, "conversations"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document by a model of the labelled ones outside the held-out
    quarter."""
    docs = read(spark, root, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = language.train(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return docs.select("doc_id", "held_out", language.language(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether it and its source pass the quality rules."""
    judged = quality.judge(materialize(quality.measured(read(spark, root, "documents"))), "host", "base_failed")
    return judged.select("doc_id", *quality.MEASURE_NAMES, "base_failed", "kept", "host_rate")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_texts(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = read(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    text = F.col("text")
    rows = materialize(read(spark, root, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", mixing.word_count(text).alias("size"), mixing.letter_share(text).alias("quality")))
    plan = materialize(mixing.plan_mix(rows))
    taken = mixing.with_copies(rows, plan, F.col("quality"), F.col("size") > 0)
    sources = plan.select(F.struct("source", "source_size", "target").alias("_source"))
    return (taken.join(sources, F.col("source").eqNullSafe(F.col("_source.source")))
            .select("doc_id", "size", "_source.source_size", "_source.target", (F.col("copies") * F.col("size")).alias("taken"), "source"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding its nearest of the same label and, for each of them,
    somewhat less near ones of other labels.  Every seventh label is shifted by one, so that
    near vectors of different labels occur."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    x = F.col("embedding").cast("array<double>")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, root, "embeddings").where(F.forall(x, finite)).select(
        "vec_id", shifted.alias("label"), F.transform(x, lambda c: F.floor(c * 256)).alias("v"))
    return negatives.hard_negatives(rows, lambda vec_id: vec_id % 100 == 0)


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """All documents as SentencePiece ids and back: checksums of the ids and of their text."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(read(spark, root, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each language, for every order of them."""
    return filter_audit.audit_filters(read(spark, root, "documents"), read(spark, root, "labels"), F.col("lang"))
