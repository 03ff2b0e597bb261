"""Embedding training input, vocabulary, model storage and vector quality."""

import itertools
import os
import random
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pagemill.profiles import EmbeddingSettings

SMALL = EmbeddingSettings(vector_size=16, max_iter=5, min_count=40, num_partitions=1)


def sentences(spark, rows):
    return spark.createDataFrame([(1, i + 1, r) for i, r in enumerate(rows)],
                                 "pageid bigint, sent_no int, text array<string>")


def test_training_sentences_need_two_terms(spark, sf001):
    from pagemill import jobs
    rows = jobs.training_sentences(spark, sf001)
    assert rows.count() > 0
    assert rows.where(F.size("text") < 2).count() == 0


def test_end_to_end_vocabulary_and_vectors(spark, sf001):
    import math

    from pagemill import jobs
    vectors = {r.word: r.vector for r in jobs.embedding_training(spark, sf001).collect()}
    vocab = {r.word for r in jobs.training_vocabulary(spark, sf001).collect()}
    assert vectors.keys() == vocab and vocab
    assert all(len(v) == 200 and all(math.isfinite(x) for x in v) for v in vectors.values())
