import random
import re

from restock.llm import decontaminate


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_pairs_match_brute_force(spark, documents):
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(400)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(5, 60)))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "too short"), (0, items[0][1]), (103, items[1][1])]
    docs = [(None, items[0][1]), (500, None), (501, "")]
    for d in range(120):
        text = [word() for _ in range(rng.choice([3, 50, 800]))]
        item = items[rng.randrange(40)][1].split()
        for _ in range(rng.randrange(4)):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(text))
        docs.append((d, " ".join(text[:at]) + ". " + ", ".join(item).upper() + " " + " ".join(text[at:])))
    docs.append(docs[5])
    expected = {(d, i): len(shingles(t) & shingles(b)) / len(shingles(b)) for d, t in docs if d is not None
                for i, b in items if shingles(b) and len(shingles(t) & shingles(b)) >= 0.8 * len(shingles(b))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contained_items(documents(docs), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == expected
    assert len(found) == len(expected) > 20
    kept = decontaminate.without_contaminated(documents(docs), benchmark)
    leaked = {d for d, _ in expected}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(
        d for d, _ in docs if d is not None and d not in leaked)


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contained_items(documents([(1, "a b c d e f")]), nothing).count() == 0
    assert decontaminate.contained_items(documents([]), nothing).count() == 0
