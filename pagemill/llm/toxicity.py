"""Toxicity scores from a subsequence string kernel.

Two words are alike if they share subsequences of four letters; letters in between weaken
a match instead of breaking it, so ``idxiot`` and ``i.d.i.o.t`` still resemble ``idiot``.
A support vector machine over that kernel learns which words insult.  It is trained on
labelled texts, read as bags of words: a toxic text holds an insult somewhere, a clean one
holds none.  The kernel is approximated with landmark words (the Nyström method), and the
trained machine is folded back into one weight for each subsequence, which makes scoring
a word a few table lookups.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.workers import share_package, text_runs

LETTERS = 32
START, END, OTHER = 27, 28, 29
SPAN = 6  # furthest distance between the first and the last letter of a subsequence
DECAY = 0.6  # weight lost for each letter skipped
OFFSETS = np.array(list(itertools.combinations(range(1, SPAN + 1), 3)))
GAP_WEIGHTS = DECAY ** (OFFSETS[:, 2] - 3.0)
SPELLED_OUT = re.compile(r"\b\w(?:[ .\-*_]\w){3,}\b")
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 60


def letters(word: str) -> bytes:
    """a to z as codes 1 to 26, other letters as 29 to 31; the rest is left out."""
    return bytes([ord(c) - 96 if "a" <= c <= "z" else OTHER + ord(c) % 3 for c in word if c.isalpha()])


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all four-letter subsequences of ``words``: the word's place, the code of the
    letters and the weight, scaled so that a word's squared weights sum to one.  A word
    has a start and an end mark; words of fewer than two letters have no subsequences."""
    coded = [letters(w) for w in words]
    text = np.frombuffer(b"".join(bytes([START]) + c + bytes([END]) if len(c) > 1 else b"" for c in coded), np.uint8)
    lengths = np.array([len(c) + 2 if len(c) > 1 else 0 for c in coded])
    owner = np.repeat(np.arange(len(words)), lengths)
    padded = np.concatenate([text, np.zeros(SPAN, np.uint8)]).astype(np.int64)
    last = np.concatenate([owner, np.full(SPAN, -1)])
    n = len(text)
    who, code, weight = [], [], []
    for (a, b, c), w in zip(OFFSETS, GAP_WEIGHTS):
        inside = np.flatnonzero(last[c:c + n] == owner)
        who.append(owner[inside])
        code.append(((padded[inside] * LETTERS + padded[inside + a]) * LETTERS + padded[inside + b]) * LETTERS
                    + padded[inside + c])
        weight.append(np.full(len(inside), w))
    who, code, weight = map(np.concatenate, (who, code, weight))
    norm = np.sqrt(np.bincount(who, weight ** 2, len(words)))
    return who, code, weight / norm[who] if len(who) else weight


@dataclass
class ToxicityModel:
    """One weight for each subsequence, an offset, and the slope and offset that turn the
    score of a text's worst word into a probability."""

    weights: np.ndarray
    offset: float
    slope: float = 4.0
    shift: float = 0.0
    known: dict = field(default_factory=dict, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Positive for words on the insulting side of the machine's boundary."""
        who, code, weight = subsequences(words)
        return np.bincount(who, weight * self.weights[code], len(words)) + self.offset

    def worst_words(self, texts: list[str | None]) -> list[float]:
        """For each whole text the highest score of any of its words; letters spelled out
        one by one are read as a word too.  The offset alone if there is no word."""
        bags = []
        for text in texts:
            lowered = (text or "").lower()
            bags.append({*lowered.split(), *SPELLED_OUT.findall(lowered)})
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list(set().union(*bags).difference(known))
        for i in range(0, len(new), 5000):
            known.update(zip(new[i:i + 5000], self.word_scores(new[i:i + 5000]).tolist()))
        worst = [max(map(known.__getitem__, bag), default=self.offset) for bag in bags]
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del known[word]
        return worst

    def probabilities(self, worst: list[float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array(worst, float) + self.shift, -50, 50)))


def fit_machine(words: list[str], insulting: np.ndarray, importance: np.ndarray, landmarks: int = 300,
                penalty: float = 1e-6) -> tuple[np.ndarray, float]:
    """Train a squared-hinge support vector machine on kernel values to ``landmarks``
    words, half of them insulting where there are enough, and fold it into a weight for
    each subsequence."""
    chosen = np.concatenate([np.flatnonzero(insulting)[:landmarks // 2], np.flatnonzero(~insulting)[:landmarks // 2]])
    who, code, weight = subsequences([words[i] for i in chosen])
    codes, column = np.unique(code, return_inverse=True)
    marks = np.zeros((len(codes), len(chosen)))
    np.add.at(marks, (column, who), weight)
    values, vectors = np.linalg.eigh(marks.T @ marks)
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    inputs = []
    for i in range(0, len(words), 500):
        who, code, weight = subsequences(words[i:i + 500])
        place = np.searchsorted(codes, code).clip(max=len(codes) - 1)
        hit = codes[place] == code
        who, place, weight = who[hit], place[hit], weight[hit]
        order = np.argsort(who, kind="stable")
        found, first = np.unique(who[order], return_index=True)
        near = np.zeros((min(500, len(words) - i), len(chosen)))
        if len(found):
            near[found] = np.add.reduceat(weight[order, None] * marks[place[order]], first, axis=0)
        inputs.append(near @ root)
    x = np.column_stack([np.concatenate(inputs), np.ones(len(words))])
    y = np.where(insulting, 1.0, -1.0)
    beta = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(beta)) * importance.sum()
    ridge[-1, -1] *= 1e-3
    for _ in range(30):
        active = y * (x @ beta) < 1
        held = x[active] * importance[active, None]
        new = np.linalg.solve(held.T @ x[active] + ridge, held.T @ y[active])
        if np.allclose(new, beta, atol=1e-7):
            break
        beta = new
    weights = np.zeros(LETTERS ** 4, np.float32)
    weights[codes] = marks @ (root @ beta[:-1])
    return weights, float(beta[-1])


def word_table(sample: DataFrame) -> DataFrame:
    """(``word``, ``toxic``, ``clean``): in how many different toxic and clean texts of
    ``sample`` (``text``, ``toxic``) each word stands.  Texts that share their longest word
    count once, so near copies of one text don't add up."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    mark = F.array_max(F.transform(words, lambda w: F.struct(F.length(w), w)))
    # The mark is made in a step of its own, once a text and not once a word.
    marked = sample.select("toxic", mark.alias("mark"), words.alias("words"))
    return (marked.select("toxic", "mark", F.explode("words").alias("word"))
            .where(F.length("word").between(2, 40)).distinct()
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))


def evidence(share: float) -> Column:
    """How surely a word of the word table leans towards toxic texts: if toxic texts, which
    are ``share`` of all, held it no more often than others, a count like its own or a
    higher one would have a probability of at most exp(-evidence) (Chernoff's bound for
    the binomial tail).  Zero for words that don't lean that way."""
    toxic, clean = F.col("toxic"), F.col("clean")
    part = lambda count, rate: F.when(count > 0, count * F.log(count / ((toxic + clean) * rate))).otherwise(0.0)
    return F.when(toxic > (toxic + clean) * share, part(toxic, share) + part(clean, 1 - share)).otherwise(0.0)


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 4000, most_words: int = 6000,
          rounds: int = 3, least_ratio: float = 10.0) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1;
    a document labelled both is toxic).

    Up to ``most_texts`` texts of either label, chosen by a hash of their id, are looked
    at, and up to ``most_words`` words of either kind train the machine; both bound what
    reaches the driver.  A word counts as insulting if toxic texts hold it at least
    ``least_ratio`` times as often as clean ones and more often than chance explains, so a
    few clean texts that quote it or are labelled wrongly don't hide it.  Words of that
    ratio that are too rare to tell are taught neither way.  Without any insulting word the
    model gives every text the share of toxic texts as its probability.
    """
    share_package(docs.sparkSession)
    order = F.xxhash64("doc_id", F.lit(7))
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = [known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most_texts) for label in (0, 1)]
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(["doc_id"]))
    sample = sample.select("text", "toxic").persist()
    total = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = (total.toxic + 1) / (total.n + 2)
    table = word_table(sample).persist()
    least = float(np.log(max(2, table.where("toxic + clean >= 3").count())))
    leaning = F.col("toxic") * (1 - share) >= least_ratio * F.col("clean") * share
    insults = table.where(leaning & (F.col("toxic") >= 3) & (evidence(share) >= least)
                          ).orderBy(F.desc("toxic"), "word").limit(most_words).collect()
    plain = table.where(~leaning)
    common = plain.orderBy(F.desc("clean"), "word").limit(most_words // 3).collect()
    others = plain.orderBy(F.xxhash64("word"), "word").limit(most_words).collect()
    if not insults:
        return ToxicityModel(np.zeros(LETTERS ** 4, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    insults = [r.word for r in insults]
    # Each insult is also shown once with a letter slipped in.
    insults += [w[:len(w) // 2] + "xkqz"[i % 4] + w[len(w) // 2:] for i, w in enumerate(insults) if len(w) > 4]
    harmless = [r.word for r in [*others, *common]]
    for _ in range(rounds):
        words = insults + list(dict.fromkeys(harmless))
        insulting = np.arange(len(words)) < len(insults)
        importance = np.where(insulting, (len(words) / len(insults) - 1) / 4, 1.0)
        model = ToxicityModel(*fit_machine(words, insulting, importance))
        # Next time, also learn from the harmless words that look most like insults.
        close = plain.select("word", worst_word(model, F.col("word")).alias("score")).orderBy(F.desc("score"), "word")
        harmless = [r.word for r in close.limit(most_words // 3).collect()] + harmless
    table.unpersist()
    pairs = np.array([(r.worst, r.toxic) for r in sample.select(worst_word(model, F.col("text")).alias("worst"), "toxic").collect()])
    sample.unpersist()
    model.shift = -model.slope * calibrate(pairs[:, 0], pairs[:, 1])
    return model


def calibrate(worst: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic from clean texts with the fewest errors; of equally good
    ones the middle of the widest gap."""
    order = np.argsort(worst, kind="stable")
    score, label = worst[order], toxic[order]
    # Errors if the cut lies above the first i texts: toxic below it and clean above it.
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    edges = np.concatenate([[score[0] - 1], score, [score[-1] + 1]])
    gap = np.diff(edges)
    best = max(range(len(errors)), key=lambda i: (gap[i] > 0, -errors[i], gap[i]))
    return float((edges[best] + edges[best + 1]) / 2)


def worst_word(model: ToxicityModel, text: Column) -> Column:
    """The score of the worst word of each whole text."""
    return _scores(model, text, lambda held, texts: held.worst_words(texts))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability that each whole text is toxic; null and empty texts have one too."""
    return _scores(model, text, lambda held, texts: held.probabilities(held.worst_words(texts)))


def _scores(model: ToxicityModel, text: Column, score: Callable[[ToxicityModel, list], Iterable[float]]) -> Column:
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([s for run in text_runs(texts) for s in score(shared.value, run)], pa.float64())

    return compute(text.cast("string"))
