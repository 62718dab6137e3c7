"""WARC archives of web pages, read back through an index.

Writing a page appends one record (its own gzip member) to the task's archive
and gives one index row: archive, offset, length, URL and payload digest.
Reading takes any selection of index rows, sorts them by archive and offset,
and joins neighbouring byte ranges into one read.  Pages with equal payloads
are stored once; the others are revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm import files
from restock.session import Workspace

#: Shorter payloads are always stored.
MIN_REVISIT_BYTES = 100
#: Ranges at most this far apart are read at once, up to this many bytes.
MAX_GAP = 64 * 1024
MAX_READ = 8 * 1024 * 1024
#: Archive bytes per reading task.
TASK_BYTES = 16 * 1024 * 1024

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, url string, payload_digest string, archive string, offset long, length long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str,
           original: tuple[int, str | None] | None = None) -> bytes:
    """One WARC 1.1 record of a page; one with an ``original`` (page_id, URL) revisits it and has the HTTP header only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if original else payload)
    record_id = uuid.uuid4().urn
    fields = {"WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": _uri(url) or record_id, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if page_id is not None:
        fields["Page-ID"] = page_id
    if original:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To-Date": date, "Refers-To-Page-ID": original[0]}
        if uri := _uri(original[1]):
            fields["WARC-Refers-To-Target-URI"] = uri
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _uri(url: str | None) -> str:
    return "%20".join((url or "").split())


def parse(data: bytes) -> dict:
    """The page of one record: ids, type, length and payload (None for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("Page-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number("Refers-To-Page-ID"), "payload_digest": fields["WARC-Payload-Digest"][7:],
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write every page into archives below ``folder`` and return the index.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, that with
    the smallest page_id is stored and the others refer to it.  Rows that
    repeat that page_id are stored too, as are equal payloads that have no
    page_id at all.  Null html is an empty payload.  The index must be
    written before it is used twice: each run of it writes new archives.
    ``date`` is when the pages were fetched, such as 2025-01-31T12:00:00Z; now
    if it is not given.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2(F.col("html"), 256))
    first = hashed.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.min_by("url", "page_id").alias("first_url"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = hashed.join(first, "digest", "left").select("page_id", "url", "html", "digest", "first_id", "first_url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = stream = None
        offset = 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, first_id, first_url in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    path, stream = files.create(folder, ".warc.gz")
                original = None if first_id is None or first_id == page_id else (first_id, first_url)
                data = gzip.compress(record(page_id, url, html.encode("utf-8", "replace"), digest, date, original), 5,
                                     mtime=0)
                stream.write(data)
                rows.append((page_id, url, digest, path, offset, len(data)))
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=_NAMES), _SCHEMA, False)
        if stream is not None:
            stream.close()

    return linked.mapInArrow(write, _INDEX)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                     ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_NAMES = _SCHEMA.names


def coalesced(offsets: list[int], lengths: list[int], max_gap: int = MAX_GAP,
              max_read: int = MAX_READ) -> Iterator[tuple[int, int]]:
    """Runs [i, j) of sorted ranges that are read at once."""
    i = 0
    for j in range(1, len(offsets) + 1):
        if (j == len(offsets) or offsets[j] - offsets[j - 1] - lengths[j - 1] > max_gap
                or offsets[j] + lengths[j] - offsets[i] > max_read):
            yield i, j
            i = j


def read_records(index: DataFrame) -> DataFrame:
    """The pages of the selected ``index`` rows, with payload (null for revisits).

    Rows are range-partitioned by archive and offset, so a large archive is
    read by several tasks and a task reads forwards.  A payload that does not
    match its digest raises.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, part in batch.to_pandas().groupby("archive", sort=False):
                offsets, lengths = part["offset"].tolist(), part["length"].tolist()
                with files.open_ranges(archive) as source:
                    for i, j in coalesced(offsets, lengths):
                        data = source.read_at(offsets[j - 1] + lengths[j - 1] - offsets[i], offsets[i])
                        rows = []
                        for k in range(i, j):
                            at = offsets[k] - offsets[i]
                            page = parse(gzip.GzipFile(fileobj=io.BytesIO(data[at:at + lengths[k]])).read())
                            payload = page["payload"]
                            if payload is not None and hashlib.sha256(payload).hexdigest() != page["payload_digest"]:
                                raise ValueError(f"damaged record at {archive}:{offsets[k]}")
                            rows.append(page)
                        yield pa.RecordBatch.from_pylist(rows, _PAGE)

    # by bytes to read: the index itself is so small that Spark would give it to one task
    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.repartitionByRange(1 + size // TASK_BYTES, "archive", "offset").sortWithinPartitions("archive", "offset")
            .select("archive", "offset", "length").mapInArrow(
                read, "page_id long, record_type string, refers_to long, payload_digest string, "
                      "payload_bytes long, payload binary"))


_PAGE = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    ws = Workspace(pages.sparkSession, name="warc")
    index = ws.write(write_archives(pages, ws.table_path("archives")), "index")
    return read_records(index)
