"""Removal of repeated passages by a depth-limited radix sort of suffixes.

Suffixes need ordering only through ``LENGTH`` bytes: those that are equal that
far are repeated windows.  The passes go from the most significant digit on,
and groups with one member drop out:

1. Each window holds one anchor, its 32-byte gram with the smallest hash.
   Equal windows have equal anchors, so the anchor is the first digit, and
   neighbouring windows with the same anchor travel as one run.
2. Runs with the same anchor are split by the hash of all their bytes.  Equal
   runs are repeats in every window, and all but the earliest are removed.
3. Only where one anchor has several different runs are the earliest of them
   opened.  Their windows get a longer anchor, of 92 bytes, as the next digit,
   so that runs which share only a phrase part here.
4. What still differs beside a common anchor is opened into single windows.
   The eight bytes of a window outside its anchor travel with the runs, so this
   last pass reads no text.

Each pass first reduces equal runs inside a task to the earliest one, so a
passage shared by very many documents sends a few rows and not one each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.session import Workspace

LENGTH = 100
#: Bytes of the anchors of the first and of the second pass.
GRAM = 32
INNER_GRAM = LENGTH - 8
#: Window starts handled at once; with the low 20 bits of a hash they number the positions.
BLOCK = 2 ** 20 - 256
#: Runs that a task holds before it reduces and sends them.
HELD_RUNS = 1_000_000
#: Opened runs that are cut from their texts at once.
OPENED_AT_ONCE = 20_000
#: Stands for a null doc_id, which sorts first.
NO_ID = -2 ** 63

_RUN = pa.schema([("digit", pa.int64()), ("key", pa.int64()), ("doc", pa.int64()), ("text_hash", pa.int64()),
                  ("pos", pa.int32()), ("n", pa.int32()), ("state", pa.int8())])
_RUN_SQL = "digit long, key long, doc long, text_hash long, pos int, n int, state byte"
#: Runs of the second pass also hold the eight bytes before and after their anchor,
#: and how many bytes of the first window come before it.
_INNER = pa.schema([*_RUN, ("left", pa.int64()), ("right", pa.int64()), ("before", pa.int8())])
_INNER_SQL = f"{_RUN_SQL}, left long, right long, before byte"
#: States of a run: to be compared, removed, or to be opened in the next pass.
COMPARE, REMOVED, OPEN = 0, 1, 2


class _Hash:
    """Polynomial hash modulo 2^64 of any slice of a block, from prefix sums."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.table = rng.integers(0, 2 ** 64, 256, np.uint64)
        self.base = int(rng.integers(0, 2 ** 62)) * 4 + 3
        size = BLOCK + LENGTH
        self.powers = np.multiply.accumulate(np.full(size, self.base, np.uint64))
        self.inverse = np.multiply.accumulate(np.full(size, pow(self.base, -1, 2 ** 64), np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.table[data] * self.powers[:len(data)])])

    def slices(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[start]) * self.inverse[start]


_HASHES: dict[int, _Hash] = {}


def _hash(seed: int) -> _Hash:
    if seed not in _HASHES:
        _HASHES[seed] = _Hash(seed)
    return _HASHES[seed]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each starts and the last ends."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def _anchored_runs(data: np.ndarray, ends: np.ndarray, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with the same anchor: text, first window, count, anchor hash, hash of the run's bytes,
    and the anchor's place in ``data``."""
    polynomial, window = _hash(1), LENGTH - gram + 1
    low_bits = np.uint64(2 ** 20 - 1)
    for at in range(int(ends[0]), int(ends[-1]) - LENGTH + 1, BLOCK):
        block = data[at:min(at + BLOCK + LENGTH - 1, int(ends[-1]))]
        starts = len(block) - LENGTH + 1
        sums = polynomial.sums(block)
        grams = (sums[gram:] - sums[:-gram]) * polynomial.inverse[:len(block) - gram + 1]
        mixed = grams ^ grams >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        least, width = (mixed & ~low_bits) | np.arange(len(mixed), dtype=np.uint64), 1
        while width * 2 <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:starts], least[window - width:window - width + starts])
        anchor = (least & low_bits).astype(np.int64)
        valid = np.ones(starts, bool)
        first, last = np.searchsorted(ends, [at, at + len(block)], "left")
        for end in (ends[first:last + 1] - at).tolist():
            valid[max(0, end - LENGTH + 1):max(0, end)] = False
        new = np.ones(starts, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, starts))
        begin, count = begin[valid[begin]], count[valid[begin]]
        own = polynomial.slices(sums, begin, begin + count + LENGTH - 1)
        text = np.searchsorted(ends, begin + at, "right") - 1
        yield text, begin + at - ends[text], count, mixed[anchor[begin]], own, anchor[begin] + at


def _same(columns: list[np.ndarray]) -> np.ndarray:
    """Whether each row but the first equals the one before it."""
    same = np.ones(max(0, len(columns[0]) - 1), bool)
    for c in columns:
        same &= c[1:] == c[:-1]
    return same


def _reduced(runs: dict[str, np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    """Of equal runs only the earliest is still compared; the others are removed, joined to long runs."""
    order = np.lexsort([runs[c] for c in ("pos", "text_hash", "doc", "n", "key", "digit")])
    runs = {name: values[order] for name, values in runs.items()}
    later = np.append(False, _same([runs["digit"], runs["key"], runs["n"]]))
    repeated_row = np.append(False, _same([runs[c] for c in ("digit", "key", "n", "doc", "text_hash", "pos")]))
    stay = {name: values[~later] for name, values in runs.items()}
    gone = {name: values[later & ~repeated_row] for name, values in runs.items()}
    order = np.lexsort([gone[c] for c in ("pos", "text_hash", "doc")])
    gone = {name: values[order] for name, values in gone.items()}
    if len(order):
        joined = _same([gone["doc"], gone["text_hash"]]) & (gone["pos"][1:] <= gone["pos"][:-1] + gone["n"][:-1])
        head = np.flatnonzero(np.append(True, ~joined))
        end = np.maximum.reduceat(gone["pos"] + gone["n"], head)
        gone = {name: values[head] for name, values in gone.items()}
        gone["n"] = end - gone["pos"]
    state = np.repeat([COMPARE, REMOVED], [len(stay["pos"]), len(gone["pos"])])
    return pa.record_batch([pa.array(np.concatenate([stay[f.name], gone[f.name]]) if f.name != "state" else state)
                            .cast(f.type) for f in schema], schema=schema)


def _gathered(parts: Iterator[dict[str, np.ndarray]], schema: pa.Schema = _RUN) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part["pos"])
        if size >= HELD_RUNS:
            yield _reduced({name: np.concatenate([h[name] for h in held]) for name in held[0]}, schema)
            held, size = [], 0
    if size:
        yield _reduced({name: np.concatenate([h[name] for h in held]) for name in held[0]}, schema)


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def runs() -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            docs, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for text, pos, n, digit, key, _ in _anchored_runs(*_bytes(batch.column(2))):
                yield {"digit": (digit >> np.uint64(16)).view(np.int64), "key": key.view(np.int64), "doc": docs[text],
                       "text_hash": hashes[text], "pos": pos, "n": n}

    return _gathered(runs())


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the opened runs, as runs with the same longer anchor."""

    def runs() -> Iterator[dict[str, np.ndarray]]:
        eight, padding = np.arange(8), np.zeros(8, np.uint8)
        for batch in batches:
            docs, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, starts = _bytes(batch.column(2))
            opened = batch.column(3)
            texts = np.repeat(np.arange(batch.num_rows), np.diff(opened.offsets.to_numpy()))
            values = opened.flatten()
            begins, counts = (values.field(i).to_numpy().astype(np.int64) for i in range(2))
            for low in range(0, len(texts), OPENED_AT_ONCE):
                text, begin, count = (v[low:low + OPENED_AT_ONCE] for v in (texts, begins, counts))
                size = count + LENGTH - 1
                ends = np.append(0, np.cumsum(size))
                pieces = data[np.repeat(starts[text] + begin - ends[:-1], size) + np.arange(ends[-1])]
                padded = np.concatenate([padding, pieces, padding])
                for piece, pos, n, digit, key, anchor in _anchored_runs(pieces, ends, INNER_GRAM):
                    left, right = (padded[(anchor + skip)[:, None] + eight].view("<i8")[:, 0]
                                   for skip in (0, 8 + INNER_GRAM))
                    yield {"digit": digit.view(np.int64), "key": key.view(np.int64), "doc": docs[text[piece]],
                           "text_hash": hashes[text[piece]], "pos": begin[piece] + pos, "n": n,
                           "left": left, "right": right, "before": anchor - ends[piece] - pos}

    return _gathered(runs(), _INNER)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the runs opened last, told apart by its anchor, the anchor's place and the bytes around it."""
    # by bytes before the anchor: which of the eight outer bytes come from the left
    from_left = np.array([2 ** 64 - 2 ** (64 - 8 * before) for before in range(9)], np.uint64)

    def runs() -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            c = {name: batch.column(name).to_numpy() for name in batch.schema.names}
            count = c["n"].astype(np.int64)
            row = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            before = c["before"][row] - step
            mask = from_left[before]
            outer = c["left"].view(np.uint64)[row] & mask | c["right"].view(np.uint64)[row] & ~mask
            digit = (c["digit"].view(np.uint64)[row] ^ outer * np.uint64(0x9E3779B97F4A7C15)) \
                * np.uint64(0xBF58476D1CE4E5B9) + before.astype(np.uint64)
            yield {"digit": digit.view(np.int64), "key": outer.view(np.int64), "doc": c["doc"][row],
                   "text_hash": c["text_hash"][row], "pos": c["pos"][row] + step, "n": np.ones(len(row), np.int64)}

    return _gathered(runs())


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by digit, run and place: remove all but the earliest of
    equal runs, and open the earliest where a digit has several different runs.

    Only the last row and the digit's first run are remembered between
    batches, so a group may be of any size.
    """
    names = ("digit", "key", "n", "doc", "text_hash", "pos")
    last = first = None  # the last row; the first row of its digit, until it is opened
    for batch in batches:
        done = batch.filter(pc.equal(batch.column("state"), REMOVED))
        if done.num_rows:
            yield done
        rows = batch.filter(pc.equal(batch.column("state"), COMPARE))
        if not rows.num_rows:
            continue
        if first is not None:
            rows = pa.concat_batches([first, last, rows])
        carried = 0 if first is None else 2
        c = {name: rows.column(name).to_numpy() for name in names}
        same_digit = np.append(False, _same([c["digit"]]))
        same_run = np.append(False, _same([c["digit"], c["key"], c["n"]]))
        same_row = np.append(False, _same([c[name] for name in names]))
        state = np.full(rows.num_rows, COMPARE, np.int8)
        state[same_run & ~same_row] = REMOVED
        other = same_digit & ~same_run
        state[other] = OPEN
        heads = np.maximum.accumulate(np.where(same_digit, 0, np.arange(rows.num_rows)))
        state[heads[other]] = OPEN
        # carried rows were settled before; only the digit's first run may newly be opened
        if carried:
            state[1] = COMPARE
            if first.column("state")[0].as_py() == OPEN:
                state[0] = COMPARE
        settled = rows.set_column(rows.schema.get_field_index("state"), _RUN.field("state"), pa.array(state))
        changed = settled.filter(pa.array(state != COMPARE))
        if changed.num_rows:
            yield changed
        head = int(heads[-1])
        opened = state[head] == OPEN or (carried and head == 0 and first.column("state")[0].as_py() == OPEN)
        first = rows.slice(head, 1).set_column(
            rows.schema.get_field_index("state"), _RUN.field("state"),
            pa.array([OPEN if opened else COMPARE], pa.int8()))
        last = rows.slice(rows.num_rows - 1, 1)


def _radix_pass(runs: DataFrame) -> DataFrame:
    spread = F.when(F.col("state") == REMOVED, F.xxhash64("doc", "pos")).otherwise(F.col("digit"))
    return (runs.withColumn("digit", spread).repartition("digit")
            .sortWithinPartitions("digit", "key", "n", "doc", "text_hash", "pos").mapInArrow(_settle, runs.schema))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = _bytes(batch.column(1))
        rows = []
        for i, removed in enumerate(batch.column(2).to_pylist()):
            text = data[ends[i]:ends[i + 1]]
            spans: list[list[int]] = []
            for run in sorted(removed or [], key=lambda r: r["pos"]):
                start, end = run["pos"], run["pos"] + run["n"] + LENGTH - 1
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            edges = [0, *(e for span in spans for e in span), len(text)]
            kept = b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
            rows.append({"doc_id": batch.column(0)[i].as_py(), "n_bytes": len(text), "kept": kept,
                         "removed": [{"start": a, "end": b} for a, b in spans]})
            if len(rows) == 512:
                yield pa.RecordBatch.from_pylist(rows, _KEPT)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _KEPT)


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                   ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one; strings are judged on the input, overlaps count, and no string
    spans two documents.  Returns for every row doc_id, n_bytes, kept (the
    remaining UTF-8 bytes) and removed (maximal runs, end exclusive).  Null
    texts are empty.  Rows without doc_id come before all others; rows that
    repeat doc_id and text are one document and share its result; rows that
    repeat only the doc_id are ordered by a hash of their text.
    """
    ws = Workspace(docs.sparkSession, name="repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
                F.hash("text").cast("long").alias("text_hash"), "text")
    passed = ws.write(_radix_pass(texts.select("doc", "text_hash", "text").mapInArrow(_first_pass, _RUN_SQL)), "runs")

    place = F.struct("pos", "n")
    opened = passed.where(F.col("state") == OPEN).groupBy("doc", "text_hash").agg(F.collect_list(place).alias("opened"))
    inner = ws.write(_radix_pass(texts.select("doc", "text_hash", "text").join(opened, ["doc", "text_hash"]).mapInArrow(
        _second_pass, _INNER_SQL)), "inner_runs")
    windows = ws.write(_radix_pass(inner.where(F.col("state") == OPEN).mapInArrow(_windows, _RUN_SQL)), "windows")

    removed = passed.union(inner.select(passed.columns)).union(windows).where(F.col("state") == REMOVED).groupBy(
        "doc", "text_hash").agg(F.collect_list(place).alias("removed"))
    return texts.join(removed, ["doc", "text_hash"], "left").select("doc_id", "text", "removed").mapInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """How much of each document was removed, and a digest of what is left."""
    return without_repeats(docs).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (s, r) -> s + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
