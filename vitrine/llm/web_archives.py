"""Metadata and plain-text records derived from the response records of web archives (WARC 1.1).

Each archived response gives two new records that refer to it: ``metadata`` with the source's
headers and digests as warc-fields, and ``conversion`` with the visible text of the page.
Record ids derive from the source's id, so a repeated run, or a task that is run again, gives
the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string,"
    " content_length long, block_digest string, source_payload_digest string, headers string, block binary"
)
# The tags of <head> may be left out, so the parts of it that hold text are named instead.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|noframes|template|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_INLINE = re.compile(r"</?(?:a|abbr|b|bdi|bdo|cite|code|em|font|i|kbd|mark|q|s|small|span|strong|sub|sup|u|var|wbr)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"""<[a-zA-Z/!?](?:[^>"']|"[^"]*+"|'[^']*+')*+>|<[a-zA-Z/!?][^>]*+(?:>|\Z)""")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.IGNORECASE)

_CHUNK = re.compile(rb"\s*([0-9A-Fa-f]+)[^\r\n]*\r\n")
_TEXT_TYPE = re.compile(r"text/.+|application/(?:xhtml|xml)|.+\+xml")


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def visible_text(page: str) -> str:
    """All text of a page without markup, scripts and styles: one line per block."""
    text = _TAG.sub("\n", _INLINE.sub("", _HIDDEN.sub("", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _split(content: bytes) -> tuple[str, bytes]:
    """HTTP headers and payload of a response; content without headers is all payload."""
    if not content.startswith(b"HTTP/"):
        return "", content
    head, _, payload = content.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def _joined(chunked: bytes) -> bytes:
    """A body that was sent in chunks; a chunk that is cut off counts as far as it goes."""
    parts, at = [], 0
    while found := _CHUNK.match(chunked, at):
        size = int(found[1], 16)
        if not size:
            break
        parts.append(chunked[found.end() : found.end() + size])
        at = found.end() + size + 2
    return b"".join(parts)


def _unpacked(body: bytes, encodings: str) -> bytes | None:
    """A body without its content encodings, as far as it is whole; None if one is unknown or does not fit."""
    for encoding in reversed([e.strip().lower() for e in encodings.split(",") if e.strip()]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            # 47 reads gzip and zlib headers; some servers send deflate without any
            for window in (47, -15) if encoding == "deflate" else (47,):
                try:
                    body = zlib.decompressobj(window).decompress(body)
                    break
                except zlib.error:
                    continue
            else:
                return None
        elif encoding != "identity":
            return None
    return body


def _text(body: bytes, content_type: str) -> str | None:
    """The plain text of a body; None where it is no text."""
    kind = content_type.partition(";")[0].strip().lower()
    if not _TEXT_TYPE.fullmatch(kind) if kind else b"\0" in body[:1024] or body.startswith(b"%PDF-"):
        return None
    charset = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return text if kind == "text/plain" else visible_text(text)


def derive(source: dict) -> list[dict]:
    """The metadata record of one response and, where its body is text, the conversion record."""
    headers, payload = _split(source["content"] or b"")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in headers.split("\r\n")[1:])}
    body = _joined(payload) if "chunked" in fields.get("transfer-encoding", "").lower() else payload
    found = digest(payload)
    declared = source["payload_digest"] or found
    # archives take the digest before or after the chunks are joined
    matches = declared in (found, digest(body))
    told = {"source-payload-digest": declared, "payload-digest-matches": str(matches).lower(), "source-content-length": len(payload)}
    http = "".join(f"http-{line}\r\n" for line in headers.split("\r\n")[1:] if line)
    status = f"http-status-line: {headers.partition(chr(13))[0]}\r\n" if headers else ""
    metadata = ("".join(f"{k}: {v}\r\n" for k, v in told.items()) + status + http).encode()
    records = [_record("metadata", "application/warc-fields", metadata, source, declared)]
    unpacked = _unpacked(body, fields.get("content-encoding", ""))
    text = None if unpacked is None else _text(unpacked, fields.get("content-type", ""))
    if text is not None:
        records.append(_record("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), source, declared))
    return records


def _record(kind: str, content_type: str, block: bytes, source: dict, declared: str) -> dict:
    refers_to = source["record_id"]
    known = refers_to or f"{source['target_uri']} {source['warc_date']} {declared}"
    record = {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {known}')}>", "warc_type": kind, "refers_to": refers_to,
        "target_uri": source["target_uri"], "warc_date": source["warc_date"], "content_type": content_type,
        "content_length": len(block), "block_digest": digest(block), "source_payload_digest": declared,
    }
    named = {
        "WARC-Type": kind, "WARC-Record-ID": record["record_id"], "WARC-Date": record["warc_date"], "WARC-Refers-To": refers_to,
        "WARC-Target-URI": record["target_uri"], "WARC-Block-Digest": record["block_digest"], "Content-Type": content_type, "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None)
    return record | {"headers": f"WARC/1.1\r\n{lines}\r\n", "block": block}


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata record for every response record, and a conversion record where the response is text.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` (text), ``payload_digest`` and
    ``content`` (the HTTP response as bytes); other columns are ignored.  ``headers`` followed by
    ``block`` and two line ends is the record as an archive file holds it.  Missing content counts
    as empty, a missing digest is computed, and missing headers are left out.  Chunked, gzip and deflate
    bodies are undone first; types other than text, and unknown encodings, give no conversion record.
    Repeated rows give repeated records.
    """
    columns = ["record_id", "target_uri", "warc_date", "payload_digest"]
    rows = responses.select(*(F.col(c).cast("string").alias(c) for c in columns), F.col("content").cast("binary").alias("content"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"content_length": pa.int64(), "block": pa.binary()}
        schema = pa.schema([(n.split()[0], kinds.get(n.split()[0], pa.string())) for n in RECORD_SCHEMA.split(",")])
        for batch in batches:
            for start in range(0, len(batch), 500):
                records = [r for source in batch.slice(start, 500).to_pylist() for r in derive(source)]
                yield pa.RecordBatch.from_pylist(records, schema)

    return rows.mapInArrow(task, RECORD_SCHEMA)
