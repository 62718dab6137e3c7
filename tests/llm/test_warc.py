import gzip
import hashlib

from restock.llm import warc


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows],
                                 "page_id long, url string, html string, archive string, digest string")


def test_round_trip(spark):
    big = "<p>é\r\n\r\n" + "x" * 200
    rows = [(3, "http://a", big), (1, "http://b\r\nX: y", big), (2, None, "short"), (4, "u", "short"), (5, "u", None),
            (6, "u", ""), (None, "u", big), (1, "http://b", big), (7, "u", "y" * 300_000)]
    rows += [(None, "u", "z" * 150)] * 2
    got = warc.archive_round_trip(pages(spark, rows)).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == big and page_id != 1
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                         "revisit" if revisit else "response", 1 if revisit else None, None if revisit else payload))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
              None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_selected_records_only(spark):
    from restock.session import Workspace

    ws = Workspace(spark)
    rows = [(i, f"http://h/{i}", f"page {i} " * 30) for i in range(50)]
    index = ws.write(warc.write_archives(pages(spark, rows), ws.table_path("archives")), "index")
    got = warc.read_records(index.where("page_id % 7 = 0")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in got} == {i: f"page {i} " * 30 for i in range(0, 50, 7)}


def test_near_ranges_are_read_together():
    assert list(warc.coalesced([0, 10, 500, 510], [10, 10, 10, 10], max_gap=100, max_read=1000)) == [(0, 2), (2, 4)]
    assert list(warc.coalesced([0, 10, 20], [10, 10, 10], max_gap=100, max_read=20)) == [(0, 2), (2, 3)]
    assert list(warc.coalesced([], [])) == []


def test_archived_records_have_all_fields(spark, tmp_path):
    rows = [(1, "http://a b", "x" * 200), (2, None, "x" * 200), (None, None, "short"), (None, "u", "short")]
    index = warc.write_archives(pages(spark, rows), str(tmp_path), date="2025-01-31T12:00:00Z").collect()
    seen = {}
    for entry in index:
        with open(entry.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(entry.offset)
            data = gzip.decompress(archive.read(entry.length))
        version, *lines = data.partition(b"\r\n\r\n")[0].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines) and " " not in fields["WARC-Target-URI"]
        assert fields["WARC-Date"] == "2025-01-31T12:00:00Z" and fields["WARC-Target-URI"]
        assert data.endswith(b"\r\n\r\n")
        assert len(data.partition(b"\r\n\r\n")[2]) == int(fields["Content-Length"]) + 4
        seen[fields["WARC-Record-ID"]] = fields
    assert len(seen) == 4 and all(i.startswith("<urn:uuid:") for i in seen)
    revisit, = (f for f in seen.values() if f["WARC-Type"] == "revisit")
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a%20b" and revisit["WARC-Refers-To-Date"]


def test_empty_table(spark):
    assert warc.archive_round_trip(pages(spark, [])).count() == 0
