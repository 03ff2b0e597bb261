"""The filter audit against a brute-force version on small made-up documents."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from pagemill.llm.filter_audit import audit_filters, repeated_texts

DOCS, LABELS = "doc_id long, text string, lang string, hash string, failed int", "doc_id long, quality int, toxic int, text string"


def failed_filters(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)),
             "E": row[0] is not None and any(o[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in rows)}
    return {name for name, fails in tests.items() if fails}


def brute_force(rows, labels):
    found, shapley = {}, Counter()
    failed = [failed_filters(r, rows) for r in rows]
    good, toxic = ({r[0] for r in labels if r[column] == 1 and r[0] is not None} for column in (1, 2))
    for part in {r[2] or "" for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            gone = set()
            for step, name in enumerate(order, 1):
                fails = {i for i, f in enumerate(failed) if name in f and (rows[i][2] or "") == part}
                removed = fails - gone
                gone |= fails
                shapley[part, name] += len(removed)
                ids = [rows[i][0] for i in removed]
                found[part, order, step] = [sum((r[2] or "") == part for r in rows) - len(gone), len(removed), len(fails) - len(removed),
                                            sum(failed[i] == {name} for i in fails), sum(i in good for i in ids), sum(i in toxic for i in ids)]
    return {(*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_audit_equals_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "é" * 40 + " A", "one word", "a\x1cb " * 300] + [
        " ".join(rng.choice(words[:rng.choice([20, 400])]) for _ in range(rng.choice([150, 250]))) + rng.choice(["", "", " #", " SHOUTED " * 30]) for _ in range(60)]
    texts += [texts[i] for i in (0, 1, 10, 10, 11, 12, 12, 12)]
    rows = [(i, t, rng.choice(["en", "de", "", None]), "x", i) for i, t in enumerate(texts)]
    rows += [rows[20], rows[-1], (None, texts[10], "en", "x", 1), (None, texts[10], "en", "x", 1)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "x") for i in range(0, 70, 2)] + [(None, 1, 1, "x"), (4, 1, 1, "x")]
    frame = spark.createDataFrame(rows, DOCS).repartition(4)
    got = audit_filters(frame, spark.createDataFrame(labels, LABELS), F.col("lang")).collect()
    assert len(got) == 3 * 600 and set(map(tuple, got)) == brute_force(rows, labels)
    assert audit_filters(frame.limit(0), spark.createDataFrame([], LABELS), F.col("lang")).count() == 0


def test_copies_of_a_hot_text_are_found_in_slices(spark):
    rows = spark.range(100).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 90, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    rows = rows.withColumn("hash", F.when(F.col("doc_id") < 95, 7).otherwise(F.col("doc_id")))  # some texts share a hash
    got = repeated_texts(rows, rows.select("hash"), slice_rows=10)
    assert sorted(r.doc_id for r in got.collect()) == list(range(1, 90))
