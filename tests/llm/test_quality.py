import itertools
import os

import numpy as np

from restock.llm import quality


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    x, starts = rng.normal(size=(9, 3)), np.array([0, 1, 5, 9])
    model = quality.LineModel(rng.normal(size=3), 0.7)
    expected = []
    for a, b in zip(starts, starts[1:]):
        s, total, good = x[a:b] @ model.weights, 0.0, np.zeros(b - a)
        for y in itertools.product([0, 1], repeat=b - a):
            p = np.exp(np.dot(s, y) + 0.7 * sum(u == v for u, v in zip(y, y[1:])))
            total, good = total + p, good + p * np.array(y)
        expected += list(good / total)
    assert np.allclose(model.marginals(x, starts), expected)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id").select(
        "quality", "score", "predicted").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(bad) > 50
    assert (good.predicted == 1).mean() > 0.97
    assert (bad.predicted == 0).mean() > 0.9
    assert (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean() > 0.97


def test_odd_rows(spark, documents):
    rows = [(i, "The cat sat on the mat, and it was happy.\nIt was a good day." if i % 3 else "BUY!! NOW!! BUY!! NOW!!")
            for i in range(60)]
    odd = [(None, "The dog is here."), (100, None), (101, ""), (102, "\n\n"), (103, "word " * 300_000), (5, rows[5][1])]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)] + [(None, 1, 0), (7, None, 0)],
                                   "doc_id long, quality int, toxic int")
    df = documents(rows + odd)
    got = quality.quality_scores(df, labels).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in got if r.doc_id is not None and r.doc_id < 60)
    assert quality.good_documents(df, labels).columns == df.columns
    unlabelled = quality.quality_scores(df, labels.where("false")).collect()
    assert {r.score for r in unlabelled} == {0.5}
    assert quality.quality_scores(df.where("false"), labels).count() == 0
