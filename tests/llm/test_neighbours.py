import math
import os

import numpy as np

from restock.llm import neighbours


def test_recall_against_brute_force(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = vectors.select("vec_id", "embedding").toPandas()
    ids, values = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    found = neighbours.nearest(vectors).toPandas()
    hits = total = 0
    for q in np.flatnonzero(ids % 100 == 0):
        away = np.sqrt(((values - values[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        best = set(ids[np.lexsort((ids, away))[:10]])
        own = found[found.query_id == ids[q]].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, [away[ids == v][0] for v in own.vec_id], rtol=1e-12)
        hits, total = hits + len(best & set(own.vec_id)), total + 10
    assert hits / total >= 0.95


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 3.0]), (100, [0.0, 3.0]), (100, [0.0, 3.0]),
            (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (None, [1.0, 1.0]),
            (200, [0.0, 0.0]), (300, [5.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, rank string")
    got = [tuple(r) for r in neighbours.nearest(vectors).orderBy("query_id", "rank").collect()]
    far = math.sqrt(10.0)
    assert got == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, far), (0, 4, 100, far),
                   (100, 1, 3, 0.0), (100, 2, 0, far), (100, 3, 1, far), (100, 4, 2, far)]
    assert neighbours.nearest(vectors.where("false")).count() == 0
