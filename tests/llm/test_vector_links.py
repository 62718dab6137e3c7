import math

import numpy as np
import pytest

from restock.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, node string, other string, component string, tile string"


def brute_force(rows):
    """Links and components by comparing all rows."""
    ids = np.array([i for i, _ in rows])
    v = np.array([np.array(x, np.float32) for _, x in rows], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = v @ v.T >= 0.9
    component = ids.copy()
    while True:
        least = np.where(links, component, ids.max()).min(axis=1)
        if (least == component).all():
            break
        component = least
    return sorted(zip(ids.tolist(), (links.sum(axis=1) - 1).tolist(), component.tolist(), (component == ids).tolist()))


def linked(spark, rows):
    frame = spark.createDataFrame([(*r, "n", "o", "c", "t") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in vector_links.near_duplicates(frame).collect())


def near(rng, centre, cosine):
    """A vector at the given cosine from ``centre``."""
    side = rng.standard_normal(len(centre))
    side -= side @ centre / (centre @ centre) * centre
    return cosine * centre / np.linalg.norm(centre) + math.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side)


@pytest.mark.parametrize("tile", [2048, 50])
def test_same_as_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_links, "TILE", tile)
    monkeypatch.setattr(vector_links, "LEAF", 64)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 24))
    rows = [rng.standard_normal(24) for _ in range(600)]
    rows += [near(rng, centres[0], 0.995) for _ in range(300)]       # a large group of near copies
    rows += [near(rng, centres[1], 0.96) for _ in range(150)]        # a loose group: only some rows link
    rows += [centres[2] * s for s in rng.integers(1, 5, 120)]        # equal directions
    rows += [near(rng, centres[c], 0.95) for c in range(3, 8)] + list(centres[3:])  # single pairs
    order = rng.permutation(len(rows))
    rows = [(int(i), rows[j].tolist()) for i, j in enumerate(order)]
    assert linked(spark, rows) == brute_force(rows)


def test_odd_vectors(spark):
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.1]), (3, [2.0, 0.1]), (4, None), (1, [0.0, 0.0]), (6, [math.nan, 1.0]),
            (7, [math.inf, 1.0]), (8, [None, 1.0]), (9, []), (None, [1.0, 0.0]), (10, [1.0]), (11, [3.0]), (12, [-1.0, 0.0])]
    alone = [(i, 0, i, True) for i in (1, 4, 6, 7, 8, 9, 12)]
    assert linked(spark, rows) == sorted(alone + [(3, 1, 3, True), (5, 1, 3, False), (10, 1, 10, True), (11, 1, 10, False)])
    assert linked(spark, rows[3:9]) == [(i, 0, i, True) for i in (1, 4, 6, 7, 8, 9)]
    assert linked(spark, []) == []
