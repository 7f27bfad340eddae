"""Serialize and parse WARC 1.1 records (ISO 28500). Headers are deterministic and never use the system clock."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields, which other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identifies a captured page. `repeat` distinguishes rows with the same ID, URL and payload."""

    page_id: int | None
    url: str
    repeat: int = 0

    def record_id(self, payload_digest: str) -> str:
        """Return a deterministic record ID, so a revisit can reference a response without reading it."""
        return _record_id(f"{self.page_id} {self.repeat} {payload_digest} {self.url}")

    def target_uri(self) -> str:
        """Return a header-safe URL, percent-encoding everything except visible ASCII."""
        return quote(self.url, safe=string.punctuation) or "about:blank"


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, prefixed with `sha1:`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(label: str, date: str) -> bytes:
    """Build the warcinfo record that starts a file. The record ID is derived from `label`."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(label),
        "WARC-Date": date,
    }
    block = b"software: tallyhawk\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        {**fields, "Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture, date: str
) -> bytes:
    """Build a response record if `capture` is the `original`, otherwise a payload-free revisit that references it."""
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "response" if capture == original else "revisit",
        "WARC-Record-ID": capture.record_id(payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri(),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: capture.page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if capture == original:
        return _serialize_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(payload_digest),
        "WARC-Refers-To-Target-URI": original.target_uri(),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        REFERS_TO_PAGE_ID: original.page_id,
        PAYLOAD_LENGTH: len(payload),
    }
    return _serialize_record({**fields, **revisit_fields}, http_headers)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block. Raises `ValueError` on a truncated or corrupt record."""
    while version := stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        is_complete = (
            version.startswith(b"WARC/")
            and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        if not is_complete or fields.get("WARC-Block-Digest") != digest(block):
            raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
        yield fields, block


def page_record_to_row(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    """Convert a response or revisit record to a row. A response's size and digest are recomputed from its payload."""
    payload = (
        block.partition(_BLANK_LINE)[2] if fields["WARC-Type"] == "response" else None
    )
    return {
        "page_id": int(fields[PAGE_ID]) if PAGE_ID in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields[REFERS_TO_PAGE_ID]) if REFERS_TO_PAGE_ID in fields else None
        ),
        "payload_bytes": (
            int(fields[PAYLOAD_LENGTH]) if payload is None else len(payload)
        ),
        "payload_digest": (
            fields["WARC-Payload-Digest"] if payload is None else digest(payload)
        ).partition(":")[2],
        "payload": payload,
    }


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _serialize_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
