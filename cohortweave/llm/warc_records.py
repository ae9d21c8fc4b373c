"""Serialize and parse single WARC records (ISO 28500), validating headers, lengths and digests on read."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from typing import Any
from urllib.parse import quote

from cohortweave.llm.zstd_frames import CorruptArchiveError

# Defined by the WARC standard: valid versions, fields required in every record, and fields required per record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

UNKNOWN_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE
)
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")


def _make_record_id(
    page_id: int | None, digest: str, date: str, serial: int | None = None
) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}:{date}:{serial}').urn}>"
    )


def render(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
    serial: int | None = None,
) -> bytes:
    """Serialize a response record with ``payload``, or a revisit record with only HTTP headers if ``refers_to`` is set.

    ``serial`` gives otherwise identical records distinct IDs. A revisit refers to the record that has no serial.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest, date, serial),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or UNKNOWN_URL
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = SAME_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(refers_to, digest, date)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise CorruptArchiveError("the record does not start with a WARC version")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise CorruptArchiveError("a header line is not a field")
    headers = {match[1].lower(): match[2].strip(" \t") for match in matches}
    for name in (
        *MANDATORY_FIELDS,
        *REQUIRED_FIELDS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise CorruptArchiveError(f"the header lacks {name}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("warc-date is not a UTC time")
    return headers


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    if name not in headers:
        return None
    if (
        not _INTEGER_PATTERN.fullmatch(headers[name])
        or not -(2**63) <= int(headers[name]) < 2**63
    ):
        raise CorruptArchiveError(f"{name} is not a number")
    return int(headers[name])


def _parse_sha1_header(headers: dict[str, str], name: str) -> str | None:
    """Return a hex or base32 SHA-1 digest header as lowercase hex, or ``None`` if absent or not SHA-1."""
    algorithm, _, value = headers.get(name, "").partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    try:
        return (
            base64.b32decode(value, casefold=True)
            if len(value) == 32
            else bytes.fromhex(value)
        ).hex()
    except ValueError as exc:
        raise CorruptArchiveError(f"{name} is not a digest") from exc


def _verify_sha1(content: bytes, headers: dict[str, str], name: str) -> str:
    digest = hashlib.sha1(content).hexdigest()
    if (
        _parse_sha1_header(headers, name) not in (None, digest)
        and "warc-truncated" not in headers
    ):
        raise CorruptArchiveError(f"{name} does not match")
    return digest


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse and validate exactly one record. A revisit has no payload but reports the original's length and digest."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = _parse_int_header(headers, "content-length")
    if not rest.endswith(_BLANK_LINE) or length != len(rest) - len(_BLANK_LINE):
        raise CorruptArchiveError(
            f"content-length is {length}, but the record does not end there"
        )
    block = rest[:length]
    if "warc-block-digest" in headers:
        _verify_sha1(block, headers, "warc-block-digest")

    http_headers, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH_PATTERN.search(http_headers)
        payload = None
        size = length_match and int(length_match[1])
        digest = _parse_sha1_header(headers, "warc-payload-digest")
    else:
        size = len(payload)
        digest = _verify_sha1(payload, headers, "warc-payload-digest")
    return {
        "record_type": headers["warc-type"],
        "page_id": _parse_int_header(headers, "warc-page-id"),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "refers_to": _parse_int_header(headers, "warc-refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "headers": headers,
    }
