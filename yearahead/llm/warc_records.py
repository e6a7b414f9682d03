"""Serialize, parse and validate individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from urllib.parse import quote

# Headers required on every record, and additional headers required per record type.
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_UNSAFE_URI_PATTERN = re.compile(r"[\s\x00-\x1f\x7f]")


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a WARC response or revisit record.

    A revisit record is written when ``refers_to`` gives the ID of a page with the same payload.
    """
    digest = _sha1(payload)
    is_revisit = refers_to is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URI_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_integer(text: str | None) -> int | None:
    is_valid = (
        text is not None
        and _INTEGER_PATTERN.fullmatch(text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def _parse_header(raw_header: bytes) -> tuple[str, dict[str, str | None]]:
    """Return the start line and headers by lower-case name. Lines without a colon map to None."""
    start_line, *lines = _LINE_FOLD_PATTERN.sub(
        " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    parts = (line.partition(":") for line in lines)
    return start_line, {
        name.lower(): value.strip() if colon else None for name, colon, value in parts
    }


def _validate_header(version: str, headers: dict[str, str | None]) -> None:
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the record does not start with a WARC version")
    if None in headers.values():
        raise ValueError("a header line has no colon")
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise ValueError(f"the header lacks {name}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ValueError("warc-date is not a UTC time")


def _validate_digest(headers: dict[str, str | None], name: str, content: bytes) -> None:
    algorithm, _, declared_digest = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if declared_digest.rstrip("=") not in encoded_digests:
            raise ValueError(f"{name} does not match the content")


def parse_record(record: bytes) -> dict:
    """Parse exactly one record into its fields and payload. Raise ``ValueError`` if invalid."""
    raw_header, _, body = record.partition(_BLANK_LINE)
    version, headers = _parse_header(raw_header)
    _validate_header(version, headers)
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or len(block) != _parse_integer(
        headers["content-length"]
    ):
        raise ValueError("content-length does not match the block")
    _validate_digest(headers, "warc-block-digest", block)

    payload, http_headers = block, {}
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_header(raw_http_header)[1]
    is_revisit = headers["warc-type"] == "revisit"
    if not (
        is_revisit or "warc-truncated" in headers or "warc-segment-number" in headers
    ):
        _validate_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_integer(headers.get("page-id")),
        "refers_to": _parse_integer(headers.get("refers-to-page-id")),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_integer(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
        "headers": list(headers.items()),
    }
