"""Serialise and parse individual WARC 1.1 records for HTML pages."""

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# Makes zlib write a gzip member with no timestamp or file name in its header.
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class DamagedArchiveError(ValueError):
    """Raised when archive contents do not match their declared lengths, digests or manifest."""


class Capture(NamedTuple):
    """Identifies a record. ``repeat`` counts earlier rows with the same id and payload."""

    page_id: int | None
    url: str | None
    repeat: int = 0

    def target_uri(self) -> str:
        return quote(self.url, safe=_URI_PUNCTUATION) if self.url else "about:blank"

    def record_id(self, payload_digest: str) -> str:
        return _make_record_id(
            f"{self.page_id} {self.repeat} {payload_digest} {self.target_uri()}"
        )


def base32_sha1(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{name} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: landloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record with ``payload``, or a revisit record if ``original`` is given."""
    digest = base32_sha1(payload)
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target_uri(),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to any record."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, verifying their digests."""
    while version := stream.readline():
        _check_integrity(
            version == _VERSION, "a record does not begin with the WARC version"
        )
        headers = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(headers["Content-Length"]))
        record_id = headers["WARC-Record-ID"]
        _check_integrity(
            stream.read(len(_BLANK_LINE)) == _BLANK_LINE,
            f"{record_id} has the wrong length",
        )
        _check_integrity(
            headers["WARC-Block-Digest"] == f"sha1:{base32_sha1(block)}",
            f"{record_id} was altered",
        )
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    _check_integrity(
        not is_response or base32_sha1(payload) == digest,
        "a payload has the wrong digest",
    )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": int(
            _parse_header_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _serialize_record(headers: dict, block: bytes) -> bytes:
    fields = headers | {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}"}
    fields["Content-Length"] = len(block)
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _check_integrity(condition: bool, message: str) -> None:
    if not condition:
        raise DamagedArchiveError(message)
