import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from restock.llm import repeats


def brute(rows):
    """What stays of each document, looking at every 100-byte string in order."""
    seen, out = {}, {}
    for doc_id, text in sorted({(d, t or "") for d, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen[window] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id, text] = (doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return Counter(out[d, t or ""] for d, t in rows)


def text(rng, n):
    return " ".join(rng.choice(["the", "of", "ent", "é", "thation", "or", "ing", "er"]) + str(rng.randrange(99)) for _ in range(n))


def test_removed_bytes_match_brute_force(documents):
    rng = random.Random(4)
    passages = [text(rng, n) for n in (8, 18, 25, 40, 200)]
    rows = [(None, text(rng, 60)), (1000, None), (1001, ""), (1002, "a" * 5000), (1003, "xyz " * 900), (1004, "b" * 99)]
    for i in range(150):
        parts = [text(rng, rng.randrange(40))] + [rng.choice(passages) + text(rng, rng.randrange(30)) for _ in range(3)]
        rows.append((i, "".join(parts)))
    for i in range(40):
        near = list(rows[10][1])
        near[rng.randrange(len(near))] = "#"
        rows.append((2000 + i, "".join(near)))
    rows += [rows[20], rows[20], (3000, rows[20][1]), (3001, text(rng, 30_000))]
    got = repeats.repeat_digests(documents(rows)).collect()
    assert Counter(map(tuple, got)) == brute(rows)


def test_runs_cover_every_window_once_in_small_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 777)
    monkeypatch.setattr(repeats, "_HASHES", {})
    rng = random.Random(8)
    texts = [text(rng, n) for n in (0, 3, 25, 400, 26, 0, 900)] + ["z" * 1000]
    covered = Counter()
    for owner, pos, n, *_ in repeats._anchored_runs(*repeats._bytes(pa.array(texts))):
        for t, p, k in zip(owner, pos, n):
            covered.update((int(t), int(p) + i) for i in range(int(k)))
    assert covered == Counter((t, i) for t, x in enumerate(texts) for i in range(len(x.encode()) - 99))


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_settled_runs_do_not_depend_on_batches(size):
    rng = random.Random(size)
    rows = sorted((rng.randrange(12), rng.randrange(3), 1, rng.randrange(3), 0, rng.randrange(3)) for _ in range(200))
    batch = pa.RecordBatch.from_pylist([{"digit": d, "key": k, "doc": c, "text_hash": h, "pos": p, "n": n, "state": 0}
                                        for d, k, n, c, h, p in rows], repeats._RUN)
    found = [r for part in repeats._settle(batch.slice(i, size) for i in range(0, 200, size)) for r in part.to_pylist()]
    whole = [r for part in repeats._settle([batch]) for r in part.to_pylist()]
    assert Counter(map(str, found)) == Counter(map(str, whole))
    first = {}
    for row in rows:
        first.setdefault(row[:3], row)
    opened = {r for r in first.values() if sum(f[0] == r[0] for f in first.values()) > 1}
    state = lambda s: {tuple(r[c] for c in ("digit", "key", "n", "doc", "text_hash", "pos")) for r in whole if r["state"] == s}
    assert state(repeats.OPEN) == opened
    assert state(repeats.REMOVED) == set(rows) - set(first.values())


def test_empty_table(documents):
    assert repeats.repeat_digests(documents([])).count() == 0
    assert repeats.repeat_digests(documents([(1, None)])).count() == 1
