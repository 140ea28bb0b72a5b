"""Serializing and parsing individual WARC 1.1 records (ISO 28500)."""

import hashlib
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from cellmood.llm.capture_index import escape_url

RESPONSE = "response"
REVISIT = "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The fields of a page's record. A revisit has no ``payload`` and references a response."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


CAPTURE_SCHEMA = """
    page_id long, url string, record_type string, payload_bytes long, payload_digest string,
    refers_to long, refers_to_url string, payload binary"""


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    content = b"software: cellmood\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", _make_record_id(file_name), date, headers, content)


def build_capture_record(capture: Capture, date: str) -> bytes:
    """Serialize a capture. A revisit keeps the HTTP headers, which preserve the payload length."""
    warc_headers = {
        "WARC-Target-URI": escape_url(capture.url),
        "WARC-Payload-Digest": f"sha256:{capture.payload_digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if capture.record_type == REVISIT:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                f"{capture.refers_to} {capture.payload_digest}"
            ),
            "WARC-Refers-To-Target-URI": escape_url(capture.refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": capture.refers_to,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.payload_bytes,
    }
    content = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        capture.payload or b""
    )
    record_id = _make_record_id(f"{capture.page_id} {capture.payload_digest}")
    return _build_record(capture.record_type, record_id, date, warc_headers, content)


def parse_capture(record: bytes) -> Capture:
    """Parse a record from :func:`build_capture_record`. Raise on a payload digest mismatch."""
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = warc_headers["WARC-Type"] == RESPONSE
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return Capture(
        page_id=int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None,
        url=warc_headers["WARC-Target-URI"],
        record_type=warc_headers["WARC-Type"],
        payload_bytes=(
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        payload_digest=digest,
        refers_to=None if is_response else int(warc_headers["Refers-To-Page-ID"]),
        refers_to_url=warc_headers.get("WARC-Refers-To-Target-URI"),
        payload=payload if is_response else None,
    )


def _build_record(
    record_type: str, record_id: str, date: str, headers: Mapping, content: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    header_block = _format_headers(
        "WARC/1.1", {**required_headers, **headers, "Content-Length": len(content)}
    )
    return header_block + content + _BLANK_LINE


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )
