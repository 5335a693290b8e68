"""ARC files of both versions become equivalent WARC files."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from asklens.llm import archives

V1 = b"1 0 Org\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, documents):
    """A made-up ARC file."""
    out = b"filedesc://x.arc 0.0.0.0 20050614070144 text/plain %d\n%s\n" % (len(version), version)
    for url, date, kind, body in documents:
        extra = b" 200 - - 12 x.arc" if version == V2 else b""
        out += b"%s 192.0.2.7 %s %s%s %d\n%s\n" % (url, date, kind, extra, len(body), body)
    return out


def http(payload):
    return b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(payload), payload)


BIG = b"<p>\r\n\r\nWARC/1.0\r\n\xff\x00 not UTF-8</p>" * 40


def test_round_trip(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    one = arc(V1, [(b"http://a/1", b"20050101000000", b"text/html", http(BIG)),
                   (b"http://a/with space", b"20060101000000", b"text/html", http(b"small")),
                   (b"dns:a", b"undated", b"text/dns", b"192.0.2.7\n"),
                   (b"http://a/empty", b"20050101000000", b"text/html", http(b""))])
    two = arc(V2, [(b"http://b/2", b"20070203040506", b"text/html", http(BIG)),
                   (b"http://b/small", b"20070203040506", b"text/html", http(b"small"))])
    with open(f"{scratch}/arc/one.arc", "wb") as f:
        f.write(one)
    with open(f"{scratch}/arc/two.arc.gz", "wb") as f:
        f.write(gzip.compress(two[:-3]))  # cut within the last document
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", F.col("date"))
    got = {r.url: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert len(got) == 6
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a/1": "revisit", "http://a/with space": "response", "dns:a": "resource",
        "http://a/empty": "response", "http://b/2": "response", "http://b/small": "response"}
    full, again = got["http://b/2"], got["http://a/1"]
    assert bytes(full.payload) == BIG and full.date == "2007-02-03T04:05:06Z"
    assert again.refers_to == full.record_id and again.payload is None
    for r in (full, again):
        assert (r.payload_bytes, r.payload_digest) == (len(BIG), hashlib.sha1(BIG).hexdigest())
    assert bytes(got["dns:a"].payload) == b"192.0.2.7\n" and got["dns:a"].date == "1970-01-01T00:00:00Z"
    assert bytes(got["http://b/small"].payload) == b"sma"
    assert len({r.record_id for r in got.values()}) == 6


def test_lines_that_are_no_header_are_skipped():
    text = b"noise\n\n" + arc(V1, [(b"u", b"1", b"t", b"x")]) + b"more noise here now 12a\n"
    assert [r["payload"] for r in archives.arc_records(text)] == [b"x"]
    assert list(archives.arc_records(b"")) == []
