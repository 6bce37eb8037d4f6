import math
import random

import numpy as np
import pytest

from millrace.llm import hard_negatives as hn
from millrace.llm.hard_negatives import hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 3, 0), (7, 9, 11), (64, 33, 40), (70, 65, 129)])
def test_strassen_equals_the_plain_product(monkeypatch, shape):
    monkeypatch.setattr(hn, "LEAF", 4)
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**24, 2**24, (m, k)), rng.integers(-2**24, 2**24, (k, n))
    np.testing.assert_array_equal(strassen(a, b), a @ b)


def expected(rows) -> set:
    used = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in used.items():
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in used.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(-t, i) for t, i, other in ranked if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, p, rank, i, -s, t) for rank, (t, i) in enumerate(near[:10], 1)}
    return out


def test_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 50)
    monkeypatch.setattr(hn, "CANDIDATE_BLOCK", 240)
    monkeypatch.setattr(hn, "TILE", 16)
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-0.2, 1) for _ in range(6)], rng.randrange(3), "x") for i in range(300)]
    rows += [(i, [0.5] * 6, i % 2, None) for i in range(300, 400)]  # equal vectors
    rows += [(400, None, 1, None), (410, [0.1] * 6, None, None), (420, [float("nan")] * 6, 1, None), (430, [None] * 6, 1, None),
             (440, [float("inf")] * 6, 1, None), (450, [], 1, None), (460, [0.9, 0.9], 1, None), (470, [0.3] * 6, 77, None)]
    got = hard_negatives(spark.createDataFrame(rows + rows[:20], SCHEMA), "id % 10 = 0").collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(expected(rows)) > 500


def test_empty_table_and_no_anchor(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "id % 10 = 0").collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, None)], SCHEMA), "id % 10 = 0").collect() == []
