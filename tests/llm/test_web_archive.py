from collections import Counter

import pytest

from tripyard.llm.web_archive import archived_pages, chunked, page_records, parse_records, payload_digest, read_archives, unchunked, write_archives
from tripyard.session import fresh_work_dir

LONG = "<p>" + "é漢 long page\r\n\r\nWARC/1.1\r\n" * 900
PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, None, None),
    (3, "http://b.example/\r\nX: y", ""),
    (4, "http://c.example/", "<p>one</p>"),
    (5, "http://d.example/", LONG),
    (5, "http://d.example/", LONG),
    (6, "http://e.example/", LONG + "!"),
    (7, "http://f.example/", "0\r\n\r\n"),
]


def read_back(spark, rows, **options):
    out = fresh_work_dir(spark, "test-archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), out, **options)
    return read_archives(spark, out).collect()


def test_round_trip(spark):
    got = read_back(spark, PAGES, segment_bytes=1000)
    page = lambda name: int(name.split(":")[2]) if name else None
    holder = {"<p>one</p>": 4, "": 3}
    want = Counter()
    for i, _, html in PAGES:
        html = html or ""
        other = None if holder.get(html, i) == i else holder[html]
        want[i, len(html.encode()), payload_digest(html.encode()), other, None if other else html.encode()] += 1
    key = lambda r: (page(r["record_id"]), r["payload_bytes"], r["payload_digest"], page(r["refers_to"]), r["payload"] and bytes(r["payload"]) or r["payload"])
    got = Counter((*key(r)[:4], None if r["payload"] is None else bytes(r["payload"])) for r in got)
    assert got == want


def test_small_payloads_are_kept_and_no_pages(spark):
    assert {r["record_type"] for r in read_back(spark, PAGES, min_revisit_bytes=100)} == {"response"}
    assert read_back(spark, []) == []


def test_missing_segment_is_an_error(spark):
    records = list(page_records("urn:x", "http://a.example/", b"a" * 5000, None, 1000))
    out = fresh_work_dir(spark, "test-archive")
    broken = spark.createDataFrame([(r.decode(),) for r in records[:2] + records[3:]], "record string")
    broken.coalesce(1).write.text(out, lineSep="\r\n\r\n")
    with pytest.raises(Exception, match="incomplete segments"):
        read_archives(spark, out).collect()


def test_chunks_and_fields():
    assert unchunked(b"4;name=x\r\nWiki\r\n5\r\npedia\r\n0\r\nTrailer: x\r\n\r\n") == b"Wikipedia"
    assert unchunked(chunked(b"x" * 20_000)) == b"x" * 20_000
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    (record,) = page_records("urn:x", "http://a.example/", b"body", None, 10_000)
    ((fields, _),) = parse_records(record + b"\r\n\r\n")
    assert fields["warc-type"] == "response" and fields["warc-target-uri"] == "http://a.example/"


def test_query_takes_pages_without_an_id(spark, tmp_path):
    rows = [(None, "u", "<p>a</p>"), (1, "u", "<p>a</p>"), (2, None, "<p>a</p>"), (3, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = archived_pages(spark, str(tmp_path)).collect()
    found = {(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got}
    assert found == {(None, 8, "revisit", 2), (1, 8, "revisit", 2), (2, 8, "response", None), (3, 0, "response", None)}
