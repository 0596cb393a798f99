"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Standard WARC profile for a revisit record with the same payload digest as the record it refers to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# WARC-Target-URI is required, so pages without a URL use this placeholder.
PLACEHOLDER_URL = "about:blank"


def base32_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest in Base32, following the WARC convention."""
    return base64.b32encode(sha1).decode()


def page_record(page: Mapping, captured: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with no payload if it has an ``original``."""
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["digest"].hex()
        ),
        "WARC-Date": captured,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base32_digest(page['digest'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["digest"].hex()
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": captured,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return _build_gzip_record(headers, http_headers.encode() + page["payload"])


def build_warcinfo_record(file_name: str, captured: str) -> bytes:
    """Build the warcinfo record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": captured,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_record(
        headers, b"software: railtide\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(archive: io.BufferedReader) -> Iterator[dict]:
    """Yield the response and revisit records of a gzipped or uncompressed archive. Raise if it is corrupt."""
    stream = (
        gzip.GzipFile(fileobj=archive, mode="rb")
        if archive.peek(2).startswith(b"\x1f\x8b")
        else archive
    )
    for headers, block in _iter_records(stream):
        record_type = headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        payload = block.partition(b"\r\n\r\n")[2] if record_type == "response" else None
        declared_digest = (
            headers.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
        )
        url = headers.get("warc-target-uri", PLACEHOLDER_URL)
        yield {
            "page_id": (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            ),
            "url": None if url == PLACEHOLDER_URL else url,
            "record_type": record_type,
            "record_id": headers.get("warc-record-id"),
            "original_record_id": headers.get("warc-refers-to"),
            "payload_digest": (
                declared_digest
                if payload is None
                else base32_digest(hashlib.sha1(payload).digest())
            ),
            "payload_bytes": None if payload is None else len(payload),
            "payload": payload,
        }


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a WARC record does not start with its version")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(lines.pop() + line if lines and line[:1] in b" \t" else line)
        fields = (line.partition(b":") for line in lines)
        headers = {
            name.decode().lower(): value.strip().decode(errors="replace")
            for name, _, value in fields
        }
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not have its stated length")
        yield headers, block


def _build_gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{base32_digest(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=4,
        mtime=0,
    )


def _make_record_id(*key_parts: object) -> str:
    """Derive a deterministic ID so that revisits can reference their originals and task retries write the same bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _format_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )
