"""Language of a text by prediction by partial matching (PPM).

For each language a tree of byte contexts up to three bytes long says how likely each next
byte is.  A context that has not been followed by a byte before passes the question on to
its shorter context with an escape probability, leaving out the bytes it has answered for.
The statistics are frozen after training, so a text's exact code length under a language
is a sum of table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.workers import share_package

ORDER = 3
MOST_CONTEXTS = 12_000
CHUNK = 1_000_000

# Bytes as symbols: 0 for all that is not part of a letter, then a-z, then 0x80 to 0xF4,
# the bytes of letters beyond ASCII.
SYMBOL = np.zeros(256, np.uint8)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[0x80:0xF5] = np.arange(27, 27 + 0xF5 - 0x80)
SYMBOLS = 27 + 0xF5 - 0x80
TABLE = SYMBOL.tobytes()


def symbols(text: str) -> np.ndarray:
    """The text in lower case as symbols, starting with ``ORDER`` gaps."""
    return np.frombuffer(bytes(ORDER) + text.lower().encode("utf-8", "replace").translate(TABLE), np.uint8)


@dataclass
class LanguageModel:
    """``context`` gives the tree node for the last three symbols, the longest known
    context; ``cost`` the nats of each next symbol at a node under each language."""

    languages: list[str]
    context: np.ndarray
    cost: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Nats that the whole text takes under each language."""
        total = np.zeros(len(self.languages))
        coded = symbols(text)
        for i in range(0, len(coded) - ORDER, CHUNK):
            s = coded[i:i + CHUNK + ORDER].astype(np.int32)
            node = self.context[(s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]]
            total += self.cost[node.astype(np.int64) * SYMBOLS + s[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure the model is: the posterior over languages for a text
        of at most 50 symbols with this text's mean costs.  ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        scale = min(1.0, 50 / max(1, len(text)))
        return self.languages[best], float(1 / np.exp((lengths[best] - lengths) * scale).sum())


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(``lang``, ``gram``, ``n``): how often four symbols follow each other, as one number
    in base ``SYMBOLS``.  Every task adds up its own rows first."""

    def counted(lang: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                          ["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = symbols(text.as_py())
                for i in range(0, len(coded) - ORDER, CHUNK):
                    s = coded[i:i + CHUNK + ORDER].astype(np.int64)
                    parts = held.setdefault(lang, [])
                    parts.append(((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:])
                    if sum(map(len, parts)) >= CHUNK:
                        yield counted(lang, held.pop(lang))
        for lang, parts in held.items():
            yield counted(lang, parts)

    rows = labelled.select(F.col("lang").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, most_texts: int = 2000, most_grams: int = 400_000) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Up to ``most_texts`` texts of each language are read whole: ids are dealt by a hash into
    as many buckets and one of each bucket is taken, which needs no ranking of a whole
    language.  The ``most_grams`` most frequent sequences of four symbols of each language
    reach the driver.  The contexts kept are the ``MOST_CONTEXTS`` most frequent.
    """
    share_package(labelled.sparkSession)
    known = labelled.where("lang is not null")
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(most_texts)).alias("bucket")
    ids = known.groupBy("lang", bucket).agg(F.min("doc_id").alias("doc_id")).select("doc_id", "lang")
    sample = known.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (gram_counts(sample).withColumn("_n", F.row_number().over(by_count))
            .where(F.col("_n") <= most_grams).drop("_n").toPandas())
    languages = sorted(rows["lang"].unique())
    counts = [rows.loc[rows["lang"] == lang, ["gram", "n"]].to_numpy(np.int64) for lang in languages]
    return build_tree(languages, counts)


def build_tree(languages: list[str], counts: list[np.ndarray]) -> LanguageModel:
    """Freeze counted sequences into next-symbol costs for every kept context, by PPM's
    method C with exclusion."""
    if not languages:
        return LanguageModel([], np.zeros(SYMBOLS ** 3, np.uint16), np.zeros((SYMBOLS, 0), np.float32))
    # Nodes: the empty context, then contexts of one, two and three symbols.
    every = np.concatenate(counts)
    contexts = [np.zeros(1, np.int64)]
    for length in range(1, ORDER + 1):
        key, place = np.unique(every[:, 0] // SYMBOLS % SYMBOLS ** length, return_inverse=True)
        total = np.bincount(place, every[:, 1])
        keep = np.argsort(-total, kind="stable")[:MOST_CONTEXTS if length == ORDER else None]
        contexts.append(np.sort(key[keep[total[keep] > 1]]))
    first = np.cumsum([0] + [len(c) for c in contexts])
    cost = np.zeros((first[-1], SYMBOLS, len(languages)), np.float32)
    for k, rows in enumerate(counts):
        shorter = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for length, keys in enumerate(contexts):
            seen = np.zeros((len(keys), SYMBOLS), np.float32)
            context = rows[:, 0] // SYMBOLS % SYMBOLS ** length
            place = np.searchsorted(keys, context).clip(max=max(0, len(keys) - 1))
            if len(keys):
                hit = keys[place] == context
                np.add.at(seen, (place[hit], rows[hit, 0] % SYMBOLS), rows[hit, 1])
            if length:
                suffix = np.searchsorted(contexts[length - 1], keys % SYMBOLS ** (length - 1))
                below = shorter[suffix.clip(max=len(contexts[length - 1]) - 1)]
            else:
                below = shorter
            kinds = (seen > 0).sum(axis=1, keepdims=True)
            total = seen.sum(axis=1, keepdims=True)
            unseen = np.where(seen > 0, 0, below)
            left = unseen.sum(axis=1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            escape = np.where(left > 0, escape, 0.0)
            p = (1 - escape) * seen / np.maximum(total, 1) + escape * unseen / np.maximum(left, 1e-30)
            shorter = p.astype(np.float32)
            cost[first[length]:first[length + 1], :, k] = -np.log(np.maximum(shorter, 1e-12))
    node = np.zeros(SYMBOLS ** 3, np.uint16)
    last = np.arange(SYMBOLS ** 3)
    for length in range(1, ORDER + 1):
        keys = contexts[length]
        if len(keys):
            key = last % SYMBOLS ** length
            place = np.searchsorted(keys, key).clip(max=len(keys) - 1)
            node = np.where(keys[place] == key, first[length] + place, node).astype(np.uint16)
    return LanguageModel(languages, node, cost.reshape(-1, len(languages)))


def language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shared.value
        for texts in batches:
            found = [held.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text.cast("string"))
