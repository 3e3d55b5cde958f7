"""Encode and decode WARC 1.1 response and revisit records (ISO 28500), one gzip member per record."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# RFC 3986 characters that are not percent-encoded, in addition to letters, digits and "_.-~".
_URI_SAFE_CHARACTERS = ":/?#[]@!$&'()*+,;=%"


class Capture(NamedTuple):
    """The ID, URL and fetch timestamp (e.g. 2024-05-01T12:00:00Z) of a crawled page."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        return quote(self.url or "about:blank", safe=_URI_SAFE_CHARACTERS)

    def record_id(self, digest: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri} {self.date} {self.page_id} {digest}')}>"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(capture: Capture, payload: bytes, original: Capture | None) -> bytes:
    """Encode a gzipped response record, or a revisit record with no payload if ``original`` is given."""
    digest = sha1_base32(payload)
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    warc_headers |= {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def decode_record(record: bytes) -> dict | None:
    """Parse a response or revisit record; return None for other types. Raise ValueError if truncated or corrupt."""
    warc_headers, body = _split_headers_and_body(record)
    length = int(warc_headers.get("content-length", -1))
    if not record.startswith(b"WARC/1.") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("Not one whole WARC record")
    block = body[:length]
    expected_digest = warc_headers.get("warc-block-digest", "")
    if (
        expected_digest.startswith("sha1:")
        and expected_digest != f"sha1:{sha1_base32(block)}"
    ):
        raise ValueError("The record does not match its digest")
    record_type = warc_headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None

    http_headers, payload = _split_headers_and_body(block)
    if record_type == "response":
        size, digest = len(payload), sha1_base32(payload)
    else:
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = warc_headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_type": record_type,
        "page_id": _parse_optional_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(warc_headers.get("refers-to-page-id")),
        "payload": payload if record_type == "response" else None,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, content) for each gzip member, keeping only one in memory at a time."""
    offset, chunk = 0, b""
    while chunk := chunk or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(chunk)]
        length = len(chunk)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        chunk = decompressor.unused_data
        length -= len(chunk)
        yield offset, length, b"".join(parts)
        offset += length


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    entries = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in entries}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
