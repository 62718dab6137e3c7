"""Removal of personal data and of the terms that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern.
Masking them is not enough when a word beside them identifies the same
person, so the corpus is asked how much each nearby term reveals: with
p(e) the share of documents that mention entity e,

    disclosure(t, e) = PMI(t, e) / IC(e) = log(p(t, e) / p(t) p(e)) / -log p(e)

is 1 when term t occurs only together with e and 0 when it tells nothing.
Terms above one threshold are removed, above a lower one generalised,
wherever they stand: a name left elsewhere would still give the person away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.session import Workspace

KINDS = ("email", "ip", "card", "phone")
REMOVE_AT = 0.9
GENERALISE_AT = 0.7
#: Documents that must show a term with an entity before the pair counts as evidence.
MIN_SUPPORT = 3
#: Characters on either side of an entity whose terms are scored.
CONTEXT = 60
MIN_TERM = 3
#: Words handed to Spark at once.
WORDS_PER_BATCH = 100_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a match never starts inside a run of digits, so the look-behind only saves time on long runs
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data, by kind and then start, in code points."""
    found = []
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in _CARD.finditer(text)
              if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def nearby_terms(text: str, start: int, end: int, taken: list[tuple[str, int, int]]) -> list[str]:
    """Whole words around an entity that belong to no entity themselves."""
    low, high = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
    terms = []
    for m in _TERM.finditer(text, low, high):
        a, b = m.span()
        if b - a < MIN_TERM or a == low > 0 or b == high < len(text):
            continue
        if not any(a < e and s < b for _, s, e in taken):
            terms.append(m[0].lower())
    return terms


def free_terms(text: str) -> Iterator[tuple[str, int, int]]:
    """All words of ``text`` that belong to no entity, with their places."""
    taken = iter(sorted((a, b) for _, a, b in find_entities(text)))
    start, end = next(taken, (len(text), len(text)))
    for m in _TERM.finditer(text):
        a, b = m.span()
        if b - a < MIN_TERM:
            continue
        while end <= a and start < len(text):
            start, end = next(taken, (len(text), len(text)))
        if b <= start:
            yield m[0].lower(), a, b


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and text; the first two tell apart all rows that can differ in their terms."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text")


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: row (unique), doc_id, text_hash, base spans, and the terms near each entity."""
    span = "struct<kind: string, start: int, end: int>"
    near = "struct<entity: string, term: string>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
                 pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string())]))]
        for batch in batches:
            spans, terms = [], []
            for value in batch.column(3):
                text = value.as_py() or ""
                base = find_entities(text)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in base])
                places = sorted(base, key=lambda s: s[1])
                beside, first = set(), 0
                for kind, a, b in places:
                    while places[first][2] < a - CONTEXT:
                        first += 1
                    taken = []
                    for other in places[first:]:
                        if other[1] > b + CONTEXT:
                            break
                        taken.append(other)
                    entity = text[a:b].lower() if kind == "email" else f"{kind}:{_digits(text[a:b])}"
                    beside.update((entity, t) for t in nearby_terms(text, a, b, taken))
                terms.append([{"entity": e, "term": t} for e, t in beside])
            yield pa.record_batch([*batch.columns[:3], pa.array(spans, types[0]), pa.array(terms, types[1])],
                                  ["row", "doc_id", "text_hash", "base", "near"])

    return _keyed(docs).select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(
        find, f"row long, doc_id long, text_hash long, base array<{span}>, near array<{near}>")


def occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, term, start and end of every word outside personal data."""
    names = ["doc_id", "text_hash", "term", "start", "end"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in names]

        def batch_of_words() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)
            for c in columns:
                c.clear()
            return out

        for batch in batches:
            for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                for word in free_terms(text or ""):
                    for c, value in zip(columns, (doc_id, text_hash, *word)):
                        c.append(value)
                    if len(columns[0]) >= WORDS_PER_BATCH:
                        yield batch_of_words()
        yield batch_of_words()

    return _keyed(docs).mapInArrow(find, "doc_id long, text_hash long, term string, start int, end int")


def disclosures(docs: DataFrame, scanned: DataFrame, ws: Workspace) -> DataFrame:
    """(entity, term, disclosure) for pairs seen together in enough documents.

    Terms are counted over all documents, also those without personal data.
    """
    pairs = scanned.select("row", F.explode("near").alias("n")).select("row", "n.entity", "n.term").distinct()
    together = ws.write(pairs.groupBy("entity", "term").agg(F.count("*").alias("n_both"))
                        .where(F.col("n_both") >= MIN_SUPPORT), "together")
    entities = pairs.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    terms = docs.select(F.explode(words).alias("term")).where(F.length("term") >= MIN_TERM).select(
        F.xxhash64("term").alias("term_hash")).groupBy("term_hash").agg(F.count("*").alias("n_term"))
    n = scanned.count()
    pmi = F.log(F.col("n_both") * n / (F.col("n_entity") * F.greatest("n_term", "n_both")))
    return (together.join(entities, "entity").withColumn("term_hash", F.xxhash64("term")).join(terms, "term_hash")
            .where(F.col("n_entity") < n)
            .select("entity", "term", (pmi / -F.log(F.col("n_entity") / n)).alias("disclosure")))


def sensitive_spans(docs: DataFrame, remove_at: float = REMOVE_AT, generalise_at: float = GENERALISE_AT) -> DataFrame:
    """doc_id, base and revealing for every row of ``docs``.

    ``base`` holds the personal data found by pattern.  ``revealing`` holds
    every occurrence, in any document, of terms whose disclosure of some
    entity reaches a threshold (start, end, disclosure and action, remove or
    generalise).  Which terms are scored is decided beside the entities.
    Null texts are empty; repeated rows are returned as often as they occur.
    The revealing terms are broadcast only if their written size is below
    Spark's threshold.
    """
    ws = Workspace(docs.sparkSession, name="pii")
    scanned = ws.write(scan(docs), "scanned")
    telling = ws.write(disclosures(docs, scanned, ws).where(F.col("disclosure") >= generalise_at).groupBy(
        F.xxhash64("term").alias("term_hash")).agg(F.max("disclosure").alias("disclosure")), "telling")
    # equal rows give equal spans, which the set holds once
    spans = (occurrences(docs).withColumn("term_hash", F.xxhash64("term")).join(telling, "term_hash")
             .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
             .agg(F.sort_array(F.collect_set(F.struct(
                 "start", "end", "disclosure",
                 F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise").alias("action"))))
                 .alias("revealing")))
    return scanned.join(spans, F.expr("text_hash = hash and doc_id <=> id"), "left").select(
        "row", "doc_id", "base", F.coalesce("revealing", F.expr(
            "cast(array() as array<struct<start: int, end: int, disclosure: double, action: string>>)"))
        .alias("revealing"))


def sanitise(text: str, base: list[tuple[str, int, int]], revealing: list[tuple[int, int, str]]) -> str:
    """``text`` with personal data masked by kind, revealing terms dropped or
    replaced by what they are (a name, a word)."""
    changes = [(a, b, f"[{kind.upper()}]") for kind, a, b in base]
    for a, b, action in revealing:
        general = "[NAME]" if text[a:a + 1].isupper() else "[WORD]"
        changes.append((a, b, "" if action == "remove" else general))
    out, at = [], 0
    for a, b, mask in sorted(changes):
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join(out) + text[at:]


def sanitised_documents(docs: DataFrame, **thresholds) -> DataFrame:
    """doc_id and sanitised text for every row of ``docs`` that has a doc_id.

    Rows that repeat a doc_id with other text are told apart by their text.
    """
    hashed = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    # one text per id and row: ids that repeat get their own scan rows
    numbered = hashed.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("doc_id").alias("id"), "text")
    spans = sensitive_spans(numbered, **thresholds)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sanitise(text, [(s["kind"], s["start"], s["end"]) for s in base],
                              [(s["start"], s["end"], s["action"]) for s in revealing])
                     for text, base, revealing in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return numbered.join(spans, "doc_id").select("id", "text", "base", "revealing").mapInArrow(
        apply, "doc_id long, text string")


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans and the list of all spans, per document."""
    found = sensitive_spans(docs)
    text = "concat_ws(':', s.kind, s.start, s.end)"
    base = F.expr(f"array_join(transform(base, s -> {text}), ',')")
    added = F.expr("transform(revealing, s -> concat_ws(':', 'term', s.start, s.end))")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
        F.array_join(F.concat(F.expr(f"transform(base, s -> {text})"), added), ",").alias("spans"))
