"""Derived archive records of made-up responses."""

import gzip
import zlib

from vitrine.llm.web_archives import derive, derived_records, digest, visible_text

BODY = "<html><head><title>T</title></head><body><p>Fish &amp; <b>chips</b><p>two<script>x</script></body></html>".encode()


def test_records_refer_to_their_source(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nServer: s\r\n\r\n"
    rows = [("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", digest(BODY), head + BODY, "x"), ("<urn:uuid:2>", None, None, None, None, "x"),
            ("<urn:uuid:3>", "http://b/", "2026-01-01T00:00:00Z", "sha1:WRONG", "<p>café".encode(), "x")]
    sources = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, payload_digest string, content binary, block string")
    got = {(r.refers_to, r.warc_type): r for r in derived_records(sources).collect()}
    assert len(got) == 6 and len({r.record_id for r in got.values()}) == 6
    text, meta = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert bytes(text.block) == b"Fish & chips\ntwo" and text.block_digest == digest(bytes(text.block))
    assert b"http-Server: s\r\n" in bytes(meta.block) and b"payload-digest-matches: true" in bytes(meta.block)
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text.headers and f"Content-Length: {len(text.block)}\r\n" in text.headers
    assert bytes(got["<urn:uuid:2>", "conversion"].block) == b""
    assert bytes(got["<urn:uuid:3>", "conversion"].block).decode() == "café"
    assert b"payload-digest-matches: false" in bytes(got["<urn:uuid:3>", "metadata"].block)
    assert derived_records(sources.limit(0)).count() == 0


def test_head_without_its_tags():
    assert visible_text('<html><head><meta charset="utf-8"><title>T</title><style>p{}</style><body><p>Fish</p>') == "Fish"
    assert visible_text("<html><head><title>T</title><p>Fish</p><p>two") == "Fish\ntwo"
    assert visible_text("<!DOCTYPE html><title>T</title><p>Fish</p>") == "Fish"


def test_encoded_bodies_are_undone_and_other_types_left_out():
    def conversion(headers, body):
        content = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
        records = derive({"record_id": "r", "target_uri": None, "warc_date": None, "payload_digest": digest(BODY), "content": content})
        assert records[0]["warc_type"] == "metadata"
        return records[0]["block"], *(r["block"].decode() for r in records[1:])

    page = "Fish & chips\ntwo"
    packed = gzip.compress(BODY)
    chunks = lambda body: b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (body[:7], body[7:])) + b"0\r\n\r\n"
    meta, text = conversion("Content-Type: text/html\r\nTransfer-Encoding: chunked", chunks(BODY))
    assert text == page and b"payload-digest-matches: true" in meta
    assert conversion("content-encoding: gzip\r\nTransfer-Encoding: chunked", chunks(packed))[1:] == (page,)
    assert conversion("Content-Encoding: deflate", zlib.compress(BODY))[1:] == (page,)
    assert conversion("Content-Encoding: deflate", zlib.compress(BODY, wbits=-15))[1:] == (page,)
    assert conversion("Content-Type: application/xhtml+xml", BODY)[1:] == (page,)
    assert conversion("Content-Type: text/plain", b"a <b> c\n")[1:] == ("a <b> c\n",)
    for headers, body in (("Content-Type: application/pdf", b"%PDF-1"), ("X: y", b"%PDF-1"), ("Content-Encoding: br", b"x"), ("Content-Encoding: gzip", b"not packed")):
        assert len(conversion(headers, body)) == 1
