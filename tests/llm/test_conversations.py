import hashlib
import random
from functools import cache

import pytest

from restock.llm import conversations

#: Messages made up for the tests.
TEXTS = ["Hello.", "Fine?", "No end", "", " \t", "Yes!", None, "Done. ", "End. \n"]
EXTRA = "place string, edit string, fault string"
EMPTY = hashlib.sha256(b"").hexdigest()


def expected(rows):
    """Report on one conversation by trying every edit at every row; ``rows`` are (turn, role, text)."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, last, inserted=0):
        """Least cost, audit and messages from row ``i`` on, after a message with initial ``last``."""
        due = "assistant" if last == "u" else "user"
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 3:
            cost, audit, out = best(i, due[0], inserted + 1)
            ways.append((cost + 5, "I" + audit, (due + ":", *out)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, out = best(i + 1, last)
            ways.append((cost + 2, "D" + audit, out))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                if role[:1] == due[0] or last == "" and role[:1] == "s":
                    cost, audit, out = best(i + 1, role[0])
                    ways.append((cost + more, "K" + audit, (f"{role}:{text}", *out)))
                cost, audit, out = best(i + 1, due[0])
                ways.append((cost + more + 1, "R" + audit, (f"{due}:{text}", *out)))
        return min(ways) if ways else (1 << 40, "", ())

    for i in range(len(rows), 0, -1):  # from the end, so that the calls do not nest too deeply
        for last in ("", *"sua"):
            best(i, last)
    cost, audit, out = best(0, "")
    turns = [t for t, _, _ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def report(spark, rows, ids=None):
    frame = spark.createDataFrame([(*r, "p", "e", "f") for r in rows],
                                  f"conv_id long, turn int, role string, text string, {EXTRA}").repartition(5)
    if ids is not None:
        ids = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r[0]: tuple(r)[1:] for r in conversations.repair_report(frame, ids).collect()}


@pytest.mark.parametrize("batch", [10_000, 7])
def test_same_as_trying_every_edit(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    rng = random.Random(4)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "usher"]
    talks = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(TEXTS[:rng.choice([2, 9])]))
                 for _ in range(rng.randint(1, 9))] for c in range(400)}
    talks[500] = [(i // 2, rng.choice(roles), f"{i}.") for i in range(300)]
    try:
        got = report(spark, [(c, *row) for c, rows in talks.items() for row in rows])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {c: expected(rows) for c, rows in talks.items()}


def test_sound_empty_and_missing_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (None, 0, "user", "Hi!"),
            (2, None, "user", None), (2, None, None, " ")]
    got = report(spark, rows, [1, 2, 3, 3, None])
    text = hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK", text), 2: (0, 2, 0, 0, 1, 4, "DD", EMPTY), 3: (0, 0, 0, 0, 0, 0, "", EMPTY)}
    assert report(spark, []) == {}


def test_repaired_rows(spark):
    frame = spark.createDataFrame([(1, 0, "user", "Hi!"), (1, 1, "user", "Well."), (1, 2, "user", "And?")],
                                  "conv_id long, turn int, role string, text string")
    rows = conversations.repair(conversations.with_faults(frame)).orderBy("step").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("D", 2, "user", "Hi!"), ("K", 0, "user", "Well."), ("R", 1, "assistant", "And?")]
