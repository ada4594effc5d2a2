import gzip
import hashlib

from viewtide.llm.warc import http_payload, http_response, parse_archive, read_archives, run_archives, write_archives


def test_framing():
    for payload in (b"", b"x", "é".encode() * 100_000, b"\r\n0\r\n\r\n" * 9000):
        assert http_payload(http_response(payload)) == payload
    assert http_payload(http_response(b"abc" * 50)[:-20]) is None
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"


def pages():
    """Invented pages: tiny, shared, empty and very long ones, with record-like text inside."""
    shared = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    return [(1, "http://a.example/ü x\r\ny", shared), (5, None, shared), (3, "u", shared), (4, "u", "tiny"), (2, "u", "tiny"), (6, "u", None), (7, "u", ""), (8, "u", "日本語" * 200_000), (None, "u", shared)]


def test_round_trip(spark, tmp_path):
    rows = pages()
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in run_archives(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if page_id in (1, 3) else ("response", None))


def test_missing_segment_and_single_gzipped_records(spark, tmp_path):
    write_archives(spark, spark.createDataFrame(pages(), "page_id long, url string, html string"), str(tmp_path / "all"))
    files = [p.read_bytes() for p in (tmp_path / "all").glob("*.gz")]
    plain = b"".join(gzip.decompress(f) for f in files)
    assert sum(r[1] == "continuation" for f in files for r in parse_archive(f)) == 6
    (tmp_path / "cut").mkdir()
    broken = plain.replace(b"WARC-Segment-Number: 3\r\n", b"WARC-Segment-Number: 9\r\n")
    (tmp_path / "cut" / "a.warc.gz").write_bytes(gzip.compress(broken[:5000]) + gzip.compress(broken[5000:]))
    found = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path / "cut")).collect()}
    assert found["urn:page:8"] is None and bytes(found["urn:page:4"]) == b"tiny" and len(found) == 9


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert run_archives(spark, str(tmp_path)).count() == 0
