"""Term bursts and compound names against brute force on small made-up tables, and on the
stored ones."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from itertools import groupby, product

import pytest

from pagemill import jobs
from pagemill.operators.bursts import term_bursts
from pagemill.operators.names import compound_names
from pagemill.sources.tables import Tables

NOUNS = ("Noun", "ProperNoun")


def brute_force_bursts(counts, months):
    """``counts``: pages of each word by month; ``months``: all pages by month."""
    order, found = sorted(months), set()
    for word, held in counts.items():
        p = sum(held.values()) / sum(months.values())
        if p >= 0.5:
            continue
        cost = lambda m, q: -held.get(m, 0) * math.log(q) - (months[m] - held.get(m, 0)) * math.log(1 - q)
        ways = []
        for way in product([0, 1], repeat=len(order)):
            entered = sum(b and not a for a, b in zip((0, *way), way))
            ways.append((round(sum(cost(m, p * (1 + b)) for m, b in zip(order, way)) + entered * math.log(len(order)), 8), sum(way), way))
        for burst, series in groupby(zip(order, min(ways)[2]), key=lambda x: x[1]):
            series = [m for m, _ in series]
            if burst:
                found.add((word, series[0], series[-1], sum(held.get(m, 0) for m in series), round(sum(cost(m, p) - cost(m, 2 * p) for m in series), 6)))
    return found


def test_bursts_equal_brute_force(spark):
    rng = random.Random(5)
    pages, weights, counts, months = [], [], defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for i in range(700):
        month = dt.date(2025, rng.randint(1, 9), 1)
        pages.append((i, int(dt.datetime(2025, month.month, 15, tzinfo=dt.timezone.utc).timestamp()) * 1000 if i % 10 else 0))
        share = {"steady": 0.2, "rare": 0.02, "fad": 0.5 if month.month in (4, 5) else 0.05, "twice": 0.4 if month.month in (1, 9) else 0.1, "every": 0.9}
        words = [w for w, s in share.items() if rng.random() < s]
        weights += [(i, w) for w in words for _ in range(1 + (i % 50 == 1))]
        if i % 10 and words:
            months[month] += 1
            for w in words:
                counts[w][month] += 1
    got = term_bursts(spark.createDataFrame(weights, "pageid long, word string"), spark.createDataFrame(pages, "id long, date long"))
    found = {(r.word, r.start_month, r.end_month, r.pages, round(r.strength, 6)) for r in got.collect()}
    assert found == brute_force_bursts(counts, months)
    assert {("fad", 4, 5), ("twice", 1, 1), ("twice", 9, 9)} <= {(w, a.month, b.month) for w, a, b, *_ in found} and "steady" not in {f[0] for f in found}
    assert term_bursts(spark.createDataFrame([], "pageid long, word string"), spark.createDataFrame(pages, "id long, date long")).count() == 0


def brute_force_names(taggings, lexicon):
    runs, tokens = defaultdict(list), 0
    for page, ts in taggings:
        tokens += len(ts)
        for i in range(len(ts)):
            for j in range(i, len(ts)):
                if ts[j][1] not in NOUNS or j > i and ts[j][2]:
                    break
                texts = [t[0] for t in ts[i:j + 1]]
                runs["".join(texts)].append((page, texts, ts[i - 1][0] if i else None, ts[j + 1][0] if j + 1 < len(ts) else None))
    found = set()
    for name, all_runs in runs.items():
        cuts = {("".join(t[:k]), "".join(t[k:])) for _, t, *_ in all_runs for k in range(1, len(t))}
        if (len(name) >= 4 and name not in lexicon and cuts and min(len({r[side] for r in all_runs}) for side in (2, 3)) >= 3
                and all(len(all_runs) * tokens > len(runs[a]) * len(runs[b]) for a, b in cuts)):
            found.add((name, len(all_runs), len({r[0] for r in all_runs})))
    return found


def test_names_equal_brute_force(spark):
    rng = random.Random(6)
    pieces = ["ab", "cd", "e", "fgh", "abcd", "xy"]
    taggings = []
    for page in range(60):
        tokens = []
        for _ in range(rng.randint(0, 12)):
            tokens += rng.choice([[("na", "Noun", True), ("mes", "ProperNoun", False)], [("gh", "Noun", True), ("ij", "Noun", False), ("klm", "Noun", False)][:rng.choice([2, 3])], [(rng.choice(pieces), "Noun", rng.random() < 0.5)], [("is", "Verb", True)], [(".", "Punctuation", False)]])
        taggings.append((page, tokens))
    lexicon = ["abcd", "cdxy"]
    frame = spark.createDataFrame(taggings, "pageid long, tokens array<struct<text string, pos string, space_before boolean>>")
    words = spark.createDataFrame([(w,) for w in lexicon], "surface string")
    want = brute_force_names(taggings, lexicon)
    assert "names" in {name for name, *_ in want} and len(want) >= 3
    assert set(map(tuple, compound_names(frame, words).collect())) == want
    assert compound_names(frame.limit(0), words).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    lexicon = {r.surface for r in Tables(spark, root).lexicon.collect()}
    taggings = [(r.pageid, [tuple(t) for t in r.tokens]) for r in jobs._latest(spark, root).collect()]
    assert set(map(tuple, jobs.compound_names(spark, root).collect())) == brute_force_names(taggings, lexicon)
    trend = jobs.monthly_term_trend(spark, root).collect()
    usual = defaultdict(int)
    for r in trend:
        usual[r.word, r.month] = r.pages
    for r in jobs.term_bursts(spark, root).collect():
        assert r.strength > 0 and r.pages == sum(n for (word, month), n in usual.items() if word == r.word and r.start_month <= month <= r.end_month)
