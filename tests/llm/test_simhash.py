import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from restock.llm import simhash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(rows, radius=4):
    prints = [brute_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return Counter((d, f"{p:016x}", least.get(g)) for (d, _), p, g in zip(rows, prints, group))


def sample_rows():
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "two words"), (None, "two words"),
            (None, "nobody else says this here now"), (7, "é" * 10), (8, "a b c d e"), (8, "a b c d e")]
    for g in range(6):
        base = [f"w{rng.randrange(5000)}" for _ in range(300)]
        for k in range(8):
            words = list(base)
            for _ in range(k % 4):
                words[rng.randrange(300)] = "x"
            rows.append((100 + g * 10 + k, " ".join(words)))
    rows.append((99, " ".join(f"v{i}" for i in range(20_000))))
    return rows


def test_groups_match_all_pairs(documents):
    rows = sample_rows()
    found = simhash.near_duplicates(documents(rows)).collect()
    assert Counter(map(tuple, found)) == brute_groups(rows)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0


def test_spanning_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    seeds = rng.integers(-2 ** 63, 2 ** 63, 20)
    values = np.unique(np.concatenate([seeds ^ (np.int64(1) << np.int64(b)) for b in range(12)]))
    left, right = values[::2], values[1::2]
    a, b = simhash.spanning_links(left, right, 4)
    assert len(a) < len(values)
    assert all(((x ^ y) % 2 ** 64).bit_count() <= 4 for x, y in zip(a, b))


def test_one_document_of_each_group_stays(documents):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "quite another text than that"), (None, "a b c d e f")]
    df = documents(rows)
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 1), (False, 3), (True, 0)]


@pytest.mark.parametrize("length", [2, 9, 40])
def test_chain_is_one_component(spark, length):
    from restock.llm.components import connected_components
    from restock.session import Workspace

    edges = spark.createDataFrame([(i, i + 1) for i in range(length)] + [(100, 101), (101, 100)], "a long, b long")
    got = {(r.node, r.component) for r in connected_components(Workspace(spark), edges).collect()}
    assert got == {(i, 0) for i in range(length + 1)} | {(100, 100), (101, 100)}


def test_links_across_small_tiles_connect_what_all_pairs_connect(spark):
    from restock.session import Workspace

    rng = np.random.default_rng(6)
    seeds = rng.integers(-2 ** 63, 2 ** 63, 40)
    values = np.unique(np.concatenate([seeds] + [seeds ^ (np.int64(7) << np.int64(b)) for b in (0, 20, 50)])).tolist()
    near = {(x, y) for x in values for y in values if x < y and ((x ^ y) % 2 ** 64).bit_count() <= 4}
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    found = {(min(r), max(r)) for r in map(tuple, simhash.fingerprint_links(Workspace(spark), fps, 4, tile=16).collect())}
    found = {(x, y) for x, y in found if x != y}  # within one tile, a fingerprint also links to itself
    assert found <= near

    def groups(links):
        group = {v: v for v in values}
        for x, y in links:
            old, new = group[x], group[y]
            group = {v: new if g == old else g for v, g in group.items()}
        return {frozenset(v for v in values if group[v] == g) for g in group.values()}

    assert groups(found) == groups(near)
