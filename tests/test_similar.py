"""Related pages and topic groups against brute force over the stored tables and over
small made-up weights."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pagemill import jobs
from pagemill.operators import corpus, similar
from pagemill.sources.tables import Tables

SCHEMA = "pageid long, word string, tfidf double"


def matrix(rows):
    """The page ids and their unit vectors, one column for each word."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2]]
    pages, words = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    found = np.zeros((len(pages), len(words)))
    for page, word, weight in rows:
        found[pages.index(page), words.index(word)] = weight
    return pages, words, found / np.linalg.norm(found, axis=1, keepdims=True).clip(1e-300)


def check_related(got, rows, k=10):
    pages, _, unit = matrix(rows)
    place, alike = {p: i for i, p in enumerate(pages)}, unit @ unit.T
    np.fill_diagonal(alike, -1)
    ranked = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.pageid, r.rank)):
        assert r.similarity == pytest.approx(alike[place[r.pageid], place[r.related_id]], abs=1e-6)
        ranked[r.pageid].append((round(-r.similarity, 9), r.related_id))
    for page in pages:
        best = -np.sort(-alike[place[page]])[:k]
        assert [-s for s, _ in ranked[page]] == pytest.approx(best[best > 1e-12].tolist(), abs=1e-6)
        assert len({i for _, i in ranked[page]}) == len(ranked[page]) and all(a[0] <= b[0] for a, b in zip(ranked[page], ranked[page][1:]))


def check_groups(got, rows, least_groups=10):
    pages, words, unit = matrix(rows)
    group = {r.pageid: r.group_no for r in got}
    terms = {r.group_no: r.terms for r in got}
    assert sorted(group) == pages and all(terms[r.group_no] == r.terms for r in got)
    distinct = {tuple(v) for v in unit.round(12)}
    numbers = sorted(set(group.values()))
    assert min(least_groups, len(distinct)) <= len(numbers) <= 20
    of = np.array([numbers.index(group[p]) for p in pages], int)
    means = np.array([unit[of == g].mean(axis=0) for g in range(len(numbers))])
    distance = ((unit[:, None] - means[None]) ** 2).sum(axis=2)
    astray = (distance[np.arange(len(pages)), of] > distance.min(axis=1) + 1e-9).sum()
    assert astray <= max(1, 0.02 * len(pages))
    assert len({(tuple(v), g) for v, g in zip(unit.round(12), of)}) == len(distinct)
    for number, mean in zip(numbers, means):
        value = dict(zip(words, mean))
        assert len(terms[number]) == min(10, (mean > 1e-12).sum())
        assert all(value[a] >= value[b] - 1e-12 for a, b in zip(terms[number], terms[number][1:]))
        assert math.isclose(value[terms[number][-1]], sorted(mean, reverse=True)[len(terms[number]) - 1], abs_tol=1e-9)


@pytest.fixture(scope="module")
def made_up():
    """Weights with a word on every page, negative and zero weights, equal pages and nulls."""
    rng = random.Random(4)
    rows = [(p, w, rng.uniform(-0.2, 1)) for p in range(150) for w in {"all", *(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.choice([1, 2]) for _ in range(6))}]
    rows += [(p, w, x) for p in range(200, 230) for w, x in (("all", 0.5), ("same", 0.5))]
    return rows + [(300, "all", 0.0), (301, "alone", 1.0), (302, "", 0.3), (303, "", 0.2), (None, "all", 1.0), (304, None, 1.0)]


def test_small_tables(spark, made_up, monkeypatch):
    monkeypatch.setattr(similar, "PAGES_A_SLICE", 50)
    frame = spark.createDataFrame(made_up, SCHEMA).repartition(5)
    check_related(similar.related_pages(frame, strongest=5).collect(), made_up)
    check_groups(similar.page_topic_groups(frame).collect(), made_up)
    few = [r for r in made_up if r[0] and 200 <= r[0] < 302 or r[0] in (1, 2)]
    check_groups(similar.page_topic_groups(spark.createDataFrame(few, SCHEMA)).collect(), few)
    for job in (similar.related_pages, similar.page_topic_groups):
        assert job(frame.limit(0)).count() == 0


@pytest.mark.parametrize("strongest", [1, 8, 1000])
def test_slices_are_compared_as_matrices(strongest):
    """Frequent and rare words add up to the whole product, whichever way they are taken."""
    rng = np.random.default_rng(1)
    ours, theirs = (np.where(rng.random((size, 40)) < rng.random(40), rng.normal(size=(size, 40)), 0) for size in (30, 20))
    ours[:, 0] = theirs[:, 0] = 1

    def entries(matrix):
        rows, words = np.nonzero(matrix)
        kind = pa.struct([("pageid", pa.int64()), ("number", pa.int64()), ("weight", pa.float64())])
        return pa.scalar([(100 + r, w, matrix[r, w]) for r, w in zip(rows.tolist(), words.tolist())], pa.list_(kind))

    found = similar.similarities(similar.arranged(entries(ours)), similar.arranged(entries(theirs)), strongest)
    assert found == pytest.approx(ours @ theirs.T)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    t = Tables(spark, root)
    pages = {r.id for r in corpus.page_table_dedup(t.corpus_pages).collect()}
    check_related(jobs.related_pages(spark, root).collect(), [(r.pageid, r.word, r.tfidf) for r in t.docword_store.collect() if r.pageid in pages])
    groups = jobs.page_topic_groups(spark, root).collect()
    check_groups(groups, [(r.pageid, r.word, r.tfidf) for r in jobs.term_weights(spark, root).collect()])
    assert max(Counter(r.group_no for r in groups).values()) < len(groups)
