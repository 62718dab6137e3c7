import random
import re

import pytest

from restock.llm import mixing


def test_water_fill_clamps_and_shares_again():
    assert mixing.water_fill([30, 300, 300], [5, 2, 1], 100) == pytest.approx([30, 140 / 3, 70 / 3])
    assert mixing.water_fill([10, 10], [1, 1], 100) == [10, 10]
    assert mixing.water_fill([0, 50], [5, 1], 10) == [0, 10]
    assert mixing.water_fill([], [], 0) == []


def test_sources_meet_their_targets(documents):
    rows = [(i, "word " * (i % 7 + 1), "big") for i in range(3000)]
    rows += [(5000 + i, "a b c", "a") for i in range(200)] + [(7000 + i, "x y", None) for i in range(300)]
    rows += [(None, "no id", "big"), (9000, None, "a"), (9001, "", "empty"), (9001, "", "empty")]
    found = mixing.mix(documents(rows)).selectExpr(
        "doc.source", "doc.doc_id", "doc.text", "size", "source_size", "target", "copies").collect()
    assert len(found) == len(rows)
    total = sum(r.size for r in found)
    sizes, taken, target = {}, {}, {}
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    order = ["a", "big", "empty", None]
    expected = mixing.water_fill([3.0 * sizes[s] for s in order], [5, 2, 1, 5], total)
    assert [target[s] for s in order] == pytest.approx(expected)
    assert all(r.source_size == sizes[r.source] for r in found)
    assert all(abs(taken[s] - target[s]) <= 7 for s in order)
    again = mixing.mix(documents(rows[::-1])).selectExpr("doc.doc_id", "size", "copies").collect()
    assert sorted(map(str, again)) == sorted(str(type(again[0])(doc_id=r.doc_id, size=r.size, copies=r.copies))
                                             for r in found)


def test_short_documents_make_up_for_long_ones(documents):
    rows = [(0, "word " * 40_000, "a")] + [(i, "word " * 100, "a") for i in range(1, 601)]
    rows += [(1000 + i, "word " * 100, "b") for i in range(1000)]
    for seed in range(2):
        found = mixing.mix(documents(rows), weights=(0.095, 0.905), seed=seed).where("doc.source = 'a'").selectExpr(
            "sum(size * copies) taken", "max(target) target").first()
        assert found.target == pytest.approx(19_000) and found.taken == 19_000


def test_fill_misses_by_less_than_the_shortest():
    rng = random.Random(3)
    for _ in range(300):
        sizes = sorted(rng.sample(range(2, 5000), 30), reverse=True) + [1, 0]
        counts = [rng.randrange(1, 4) for _ in range(30)] + [5000, 2]
        rest = rng.random() * sum(s * n for s, n in zip(sizes, counts))
        taken = mixing.fill(sizes, counts, rest, rng)
        assert all(0 <= k <= n for k, n in zip(taken, counts))
        assert abs(sum(s * k for s, k in zip(sizes, taken)) - rest) <= 0.5


def test_mixed_documents_repeat_rows(documents):
    df = documents([(i, "one two", "ab"[i % 2]) for i in range(40)])
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns
    assert 38 <= mixed.count() <= 42


def test_empty_table(documents):
    assert mixing.mix(documents([])).count() == 0
