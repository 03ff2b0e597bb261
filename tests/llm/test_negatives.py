"""Hard negatives against a brute-force version on small made-up vectors."""

import random

import numpy as np
import pytest

from pagemill.llm.negatives import PackedProducts, hard_negatives

SCHEMA = "vec_id long, label int, v array<long>, score int, anchor string"


def brute_force(rows, is_anchor, positives, negatives):
    held = {}
    for vec_id, label, v, *_ in rows:
        if vec_id is None or label is None or v is None or None in v:
            continue
        held[vec_id] = min(held.get(vec_id, (label, v)), (label, v))
    found = []
    for a, (label, v) in held.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in held.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return found


@pytest.mark.parametrize("most", [3, 150, 2 ** 25])
def test_hard_negatives_equal_brute_force(spark, most):
    rng = random.Random(most)
    rows = [(i, rng.randrange(4), [rng.randint(-most, most) for _ in range(8)], i, "x") for i in range(400)]
    rows += [(i, 1, rows[5][2], 0, None) for i in range(400, 430)]  # equal vectors: ties by id
    rows += [(500, 0, [0] * 8, 0, ""), (505, None, [1] * 8, 0, ""), (510, 1, None, 0, ""), (None, 1, [1] * 8, 0, ""),
             (515, 1, [1, None] + [2] * 6, 0, ""), (520, 2, [1, 2], 0, ""), (525, 2, [2, 2], 0, ""), (530, 3, [], 0, ""), rows[10], rows[11]]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives(frame, lambda i: i % 5 == 0, 3, 4, block=30).collect()
    want = brute_force(rows, lambda i: i % 5 == 0, 3, 4)
    assert len(want) > 100 and sorted(map(tuple, got)) == sorted(want)


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), lambda i: i % 5 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 1, [1], 1, "")], SCHEMA), lambda i: i % 5 == 0).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for most, dimensions in [(1, 3), (40, 64), (160, 64), (2000, 700), (2 ** 20, 50), (2 ** 26, 64)]:
        anchors, vectors = (rng.integers(-most, most + 1, (n, dimensions)) for n in (7, 11))
        assert (PackedProducts(anchors, -most, most).scores(vectors) == vectors @ anchors.T).all()
    assert PackedProducts(np.full((1, 64), 30), -160, 160).fields == 2
