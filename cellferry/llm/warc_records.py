"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecord(ValueError):
    """Raised when a record cannot be parsed or does not match its index entry."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode a URL for use in a header, or build a URN from the page ID if the URL is missing."""
    return (
        quote(url, safe=string.punctuation)
        if url
        else f"urn:page:{'' if page_id is None else page_id}"
    )


def encode(
    page_id: int | None,
    uri: str,
    date: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    """Encode a response record, or a revisit record without the payload if ``refers_to`` is set."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(refers_to, date, digest)
        headers["Refers-To-Page-ID"] = refers_to
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def decode(member: bytes, digest: str) -> dict:
    """Parse a record and validate it against the indexed ``digest``. ``payload`` is None for revisits."""
    try:
        raw_headers, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
        headers = _parse_headers(raw_headers)
        raw_http_headers, _, payload = body[: int(headers["Content-Length"])].partition(
            _BLANK_LINE
        )
        record = {
            "page_id": _parse_optional_int(headers.get("Page-ID")),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(_parse_headers(raw_http_headers)["Content-Length"]),
            "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
            "payload": payload if headers["WARC-Type"] == "response" else None,
        }
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptRecord(f"the record of payload {digest} cannot be read") from error
    if (
        record["payload_digest"] != digest
        or record["payload"] is not None
        and payload_digest(payload) != digest
    ):
        raise CorruptRecord(f"the record of payload {digest} holds another payload")
    return record


def _record_id(page_id: int | None, date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {digest}').urn}>"


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:])


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
