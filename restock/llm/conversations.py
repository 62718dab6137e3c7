"""Repair of the turn structure of conversations at least cost.

A sound conversation has an optional system message and then user and
assistant messages in turn, ending with the assistant, or is empty.  A cost
table over the rows from last to first gives the least cost of every state at
every row.  From each state, every edit letter leads to one other state, so
the least letter among the cheapest edits selects the least audit.  Pointer
doubling then ranks the states by the number of edits left, which marks the
states on the path and puts their edits in order.

Edits are found from a few bytes per row; messages are joined to them and
hashed as a stream, so no task holds the text of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.batches import whole_groups
from restock.session import Workspace

BLANKS = " \t\n\x0b\x0c\r"
#: States: nothing written yet, or the role written last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted or changed message leads to.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
INITIALS = ["s", "u", "a"]
#: Where keeping a message with each initial (or any other) leads to; -1 where it does not fit.
KEEPS = np.full((4, 4), -1)
KEEPS[0, START] = SYSTEM
KEEPS[1, [START, SYSTEM, ASSISTANT]] = USER
KEEPS[2, USER] = ASSISTANT
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 40


def with_faults(conversations: DataFrame) -> DataFrame:
    """Rows numbered by ``place`` in their conversation, with the first fault of each.

    Rows are in order of turn (nulls first), role and text; a null role or
    text counts as one space.  ``fault`` is blank (no character but white
    space), duplicate (role and text seen earlier), truncated (the last
    character is none of ``.!?``) or null.  ``illegal`` marks rows whose role
    must not follow the one before, ``new_turn`` rows with another turn than
    the one before.
    """
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumns({
        "place": F.row_number().over(order), "initial": F.substring("role", 1, 1),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
    before = F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    return rows.withColumns({
        "illegal": before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au"),
        "fault": F.when(end == "", "blank").when(seen, "duplicate").when(~end.isin(".", "!", "?"), "truncated")})


def cheapest_edits(firsts: np.ndarray, initials: np.ndarray, deleted: np.ndarray,
                   truncated: np.ndarray) -> tuple[np.ndarray, ...]:
    """Least-cost edits of many conversations, rows one after another, each starting at one of ``firsts``.

    ``initials`` are indexes into ``INITIALS`` (3: another).  Returns for each
    edit, in order: conversation, row (-1 for an insertion), letter, state
    that it leads to and cost.
    """
    lengths = np.diff(np.append(firsts, len(initials)))
    # every conversation has one node more than rows: its end
    ends = np.cumsum(lengths + 1) - 1
    row = np.full(len(initials) + len(firsts), -1)
    row[np.arange(len(initials)) + np.repeat(np.arange(len(firsts)), lengths)] = np.arange(len(initials))
    keep_to = np.where((row >= 0)[:, None], KEEPS[initials[row]], -1)
    kept = np.where((row >= 0) & ~deleted[row], TRUNCATED * truncated[row], NEVER)
    cost = np.full((len(row), 4), NEVER)
    cost[ends, START] = cost[ends, ASSISTANT] = 0
    states = np.arange(4)

    def options(at: np.ndarray) -> list[np.ndarray]:
        """Cost of deleting, keeping and changing the row at each node and state."""
        after, to = cost[at + 1], keep_to[at]
        keep = np.where(to >= 0, kept[at][:, None] + np.take_along_axis(after, np.maximum(to, 0), axis=1), NEVER)
        return [DELETE + after, keep, REROLE + kept[at][:, None] + after[:, FOLLOWS]]

    longest_first = ends[np.argsort(-lengths, kind="stable")]
    counts = np.searchsorted(np.sort(-lengths), -np.arange(lengths.max() + 1), side="right")
    for back, count in enumerate(counts):
        at = longest_first[:count] - back
        best = np.minimum.reduce(options(at)) if back else cost[at]
        once = np.minimum(best, INSERT + best[:, FOLLOWS])
        cost[at] = np.minimum(once, INSERT + once[:, FOLLOWS])

    # the least letter among the cheapest edits of each node, and the node it leads to
    node = np.arange(len(row) * 4).reshape(-1, 4)
    inner = np.flatnonzero(row >= 0)
    letter, pointer, to = np.full(node.shape, ""), node.copy(), np.full(node.shape, -1)
    insert = (cost == INSERT + cost[:, FOLLOWS])
    delete, keep, rerole = (np.zeros(node.shape, bool) for _ in range(3))
    for chosen, option in zip((delete, keep, rerole), options(inner)):
        chosen[inner] = option == cost[inner]
    follows = np.broadcast_to(FOLLOWS, node.shape)
    for name, chosen, state, step in (("R", rerole, follows, 1), ("K", keep, keep_to, 1), ("I", insert, follows, 0),
                                      ("D", delete, np.broadcast_to(states, node.shape), 1)):
        letter[chosen], to[chosen] = name, state[chosen]
        pointer[chosen] = (node[:, :1] + 4 * step + state)[chosen]
    letter, to, pointer = letter.ravel(), to.ravel(), pointer.ravel()

    # edits left from every node, over pointers of one, two, four ... edits
    left, jumps = (letter != "").astype(np.int64), [pointer]
    while left[jumps[-1]].any():
        left = left + left[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    on_path = np.zeros(len(letter), bool)
    on_path[(ends - lengths) * 4] = True
    for jump in reversed(jumps):
        on_path[jump[on_path]] = True
    path = np.flatnonzero(on_path & (letter != ""))
    conversation = np.repeat(np.arange(len(firsts)), lengths + 1)[path // 4]
    order = np.lexsort((-left[path], conversation))
    path = path[order]
    flat = cost.ravel()
    return (conversation[order], np.where(letter[path] == "I", -1, row[path // 4]), letter[path], to[path],
            flat[path] - flat[pointer[path]])


def _edits(rows: DataFrame) -> DataFrame:
    """Edits of every conversation: step, edit letter, place of the row edited, role where it is new, cost."""
    kind = rows.schema["conv_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            place, initial, deleted, truncated = (
                table.column(c).to_numpy() for c in ("place", "initial", "deleted", "truncated"))
            firsts = np.flatnonzero(place == 1)
            conversation, row, letter, state, cost = cheapest_edits(firsts, initial, deleted, truncated)
            steps = np.arange(len(row)) - np.searchsorted(conversation, conversation)
            new = np.isin(letter, ["I", "R"])
            role = np.where(state == USER, "user", "assistant")
            found = pa.table({
                "conv_id": table.column("conv_id").take(pa.array(firsts[conversation])), "step": steps, "edit": letter,
                "place": pa.array(place[row], mask=row < 0), "new_role": pa.array(role, mask=~new), "cost": cost})
            yield from found.to_batches()

    initial = F.coalesce(*(F.when(F.col("initial") == name, i) for i, name in enumerate(INITIALS)), F.lit(3))
    faults = rows.select("conv_id", "place", initial.alias("initial"),
                         F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("deleted"),
                         F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"))
    return faults.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        search, f"conv_id {kind}, step long, edit string, place int, new_role string, cost long")


def repair(rows: DataFrame) -> DataFrame:
    """Edited rows of conversations given by ``with_faults``: conv_id, step, edit, cost, role, text.

    ``edit`` is K (kept), R (role changed to user or assistant, cost 1), D
    (deleted, 2; always done to blank and duplicate rows) or I (an empty
    message inserted, 5).  A truncated row that stays costs 5 more.  Of the
    cheapest repairs, that whose edits read first in ASCII order is taken.
    Deleted rows have their old role and text.
    """
    return _edits(rows).join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def _digests(repaired: DataFrame) -> DataFrame:
    """Audit, cost and hash of every repaired conversation, from its rows as a stream."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def record() -> pa.RecordBatch:
            return pa.record_batch([[current], ["".join(audit)], [cost], [text_hash.hexdigest()]],
                                   ["conv_id", "audit", "cost", "repaired_sha256"])

        current, audit, cost, text_hash, between = None, [], 0, hashlib.sha256(), b""
        for batch in batches:
            for conv_id, edit, price, line in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "edit", "cost", "line"))):
                if conv_id != current:
                    if audit:
                        yield record()
                    current, audit, cost, text_hash, between = conv_id, [], 0, hashlib.sha256(), b""
                audit.append(edit)
                cost += price
                if line is not None:
                    text_hash.update(between + line.encode())
                    between = b"\n"
        if audit:
            yield record()

    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    return repaired.select("conv_id", "step", "edit", "cost", line.alias("line")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        digest, f"conv_id {kind}, audit string, cost long, repaired_sha256 string")


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and repair of every conversation.

    Columns: conv_id; gaps (turns missing between the first and the last);
    blank, duplicate and truncated (rows by first fault); illegal (rows whose
    role must not follow the one before); cost and audit (the edits' letters)
    of the repair; repaired_sha256, of the repaired rows as ``role:text``,
    joined by line breaks.  Conversations of ``ids`` (conv_id) without rows
    get zeros, an empty audit and the hash of an empty string.  Rows without
    conv_id are left out.
    """
    ws = Workspace(conversations.sparkSession, name="conversations")
    rows = ws.write(with_faults(conversations), "rows")
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)
          for name in ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"))
    report = counts.join(_digests(repair(rows)), "conv_id")
    if ids is not None:
        report = ids.where("conv_id is not null").select("conv_id").distinct().join(report, "conv_id", "left")
    zero = F.lit(0).cast("long")
    return report.select(
        "conv_id", *(F.coalesce(c, zero).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
