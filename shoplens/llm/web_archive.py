"""Derived records of a web archive: metadata and plain text for every captured response.

Each WARC response record gives two new records in WARC/1.1 format.  The ``conversion``
record holds the page's main text; the ``metadata`` record lists the response's status,
headers and digest as warc-fields.  Both name the response in ``WARC-Refers-To`` and keep
its target URI and date; their own identifiers follow from the response's, so a retried task
writes the same records.

Chunks are joined and compressed bodies (gzip, deflate) unpacked before a page is read.  Only
HTML pages have text: other content types and encodings give an empty conversion record.  The
payload digest is that of the joined body as it was sent, still compressed.

Defined results: a null or empty block is a response without headers and text.  A response
without a content type is read as HTML.  Archives often keep the headers of a body that they
have already decoded, so a body that doesn't have the form its headers name is taken as it is.
Of a chunked or compressed body that was cut off, the part before the cut is read.  A response
without an identifier gets one from its URI and block.  Repeated responses give repeated
records.  Columns other than ``record_id``, ``target_uri``, ``date`` and ``block`` are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.html_text import main_text

CHUNK_SIZE = re.compile(rb"[ \t]*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
HTML_TYPES = ("", "text/html", "application/xhtml+xml")

RECORDS = ("source_id string, record_type string, record_id string, refers_to string, target_uri string, "
           "source_digest string, block_digest string, record binary")


def digest(data: bytes) -> str:
    """A labelled digest as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Split an HTTP response into its status line, headers and payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], payload


def join_chunks(body: bytes) -> bytes:
    """Undo the chunked transfer encoding; a body without chunks stays as it is."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        at += 2 if body[at:at + 2] == b"\r\n" else body[at:at + 1] == b"\n"
    return b"".join(parts) if parts and at >= len(body) else body


def unpack(body: bytes, encoding: str) -> bytes | None:
    """Undo one content encoding; None if it isn't known."""
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return None
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS) if encoding == "deflate" else (zlib.MAX_WBITS | 32,):
        parts, rest = [], body
        try:
            while rest:                             # a gzip file can have several members
                member = zlib.decompressobj(form)
                parts.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def page_of(headers: list[tuple[str, str]], payload: bytes) -> str:
    """The HTML page of a payload without chunks; empty if it holds none."""
    values = {name.lower(): value for name, value in reversed(headers)}
    kind, _, parameters = values.get("content-type", "").partition(";")
    if kind.strip().lower() not in HTML_TYPES:
        return ""
    for encoding in reversed(values.get("content-encoding", "").lower().split(",")):
        payload = unpack(payload, encoding.strip())
        if payload is None:
            return ""
    charset = re.search(r"charset\s*=\s*[\"']?([^\s;\"']+)", parameters, re.IGNORECASE)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:                             # a charset that no one knows
        return payload.decode("utf-8", "replace")


def write_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise one record; headers without a value are left out."""
    headers = headers | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a serialised record into its headers and block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def derive_records(responses: DataFrame) -> DataFrame:
    """Return a conversion and a metadata record for every response record.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (as written in the archive)
    and ``block``, the HTTP response with its headers.
    """
    def derive(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                block = row["block"] or b""
                status, headers, payload = split_response(block)
                source = row["record_id"] or uuid.uuid5(uuid.NAMESPACE_URL, f"{row['target_uri']} {digest(block)}").urn
                if any(name.lower() == "transfer-encoding" and "chunked" in value.lower() for name, value in headers):
                    payload = join_chunks(payload)
                source_digest = digest(payload)
                fields = [("source-status", status), ("source-payload-digest", source_digest), *((f"source-header-{k.lower()}", v) for k, v in headers)]
                blocks = {"conversion": ("text/plain; charset=utf-8", main_text(page_of(headers, payload)).encode()),
                          "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields if v).encode())}
                for kind, (content_type, data) in blocks.items():
                    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{source} {kind}").urn
                    record = write_record({
                        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Refers-To": f"<{source}>",
                        "WARC-Target-URI": row["target_uri"], "WARC-Date": row["date"], "Content-Type": content_type}, data)
                    out.append((source, kind, record_id, source, row["target_uri"], source_digest, digest(data), record))
            names = [field.split()[0] for field in RECORDS.split(", ")]
            kinds = [pa.string()] * 7 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*out)] or [()] * 8, kinds)], names)

    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(derive, RECORDS)
