import math
from collections import defaultdict

import numpy as np
import pytest

from restock.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, slot string, block string, low string"


def brute_force(rows, every=100):
    """Hard negatives by comparing every anchor with every row."""
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    wanted = []
    for a, anchor, label in rows:
        if a % every:
            continue
        scores = defaultdict(list)
        for i, v, other in rows:
            if i != a and len(v) == len(anchor):
                scores[other == label].append((-int(anchor @ v), i))
        for positive, p in sorted(scores[True])[:5]:
            fits = [(s, i) for s, i in sorted(scores[False]) if 30 * -positive <= 100 * -s <= 90 * -positive][:10]
            wanted += [(a, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(wanted)


def mined(spark, rows):
    frame = spark.createDataFrame([(*r, "r", "s", "b", "l") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(frame).collect())


@pytest.mark.parametrize("block_values", [1 << 19, 3000])
def test_same_as_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 64)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + 0.5 * rng.standard_normal(8)).tolist(), int(rng.integers(4))) for i in range(1500)]
    rows += [(2000 + i, rows[i % 3][1], i % 4) for i in range(60)]  # equal vectors tie
    assert mined(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.5, 0.5], 2), (3, [0.0, 0.0], 2), (100, [2.0], 1),
            (101, [3.0], 1), (102, [1.0], 0), (200, [-1.0, 0.0], 5), (300, [1.0, 1.0, 1.0], 1)]
    bad = [(4, None, 1), (5, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (6, [math.nan, 1.0], 2), (7, [math.inf, 1.0], 2),
           (8, [None, 1.0], 2), (9, [], 2), (2, [0.5, 0.5], 2)]
    found = mined(spark, good + bad)
    assert found == brute_force(good)
    assert found
    assert mined(spark, []) == []
