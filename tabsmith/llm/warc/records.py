"""WARC 1.1 response and revisit records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote, unquote

from tabsmith.errors import UnreadableInputError

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3

_URL_PARTS = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_HOST_PARTS = re.compile(r"(?:www[0-9]*\.)?(.*?)(:[0-9]+)?")
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def escape_url(url: str) -> str:
    """Percent-encode a URL to printable ASCII so it cannot corrupt a header or an index line."""
    return quote(url, safe=string.punctuation)


def url_key(url: str) -> str:
    """Return the canonical SURT sort key for a URL, e.g. ``com,example)/page?a=1&b=2``.

    Ignores the scheme, user info, "www" prefix, default port, fragment, case and query parameter order.
    """
    scheme, authority, path, query = _URL_PARTS.match(escape_url(url).lower()).groups(
        ""
    )
    host, port = _HOST_PARTS.fullmatch(authority).groups("")
    port = "" if port == _DEFAULT_PORTS.get(scheme) else port
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{sorted_query}"


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``content``."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_compress(content: bytes) -> bytes:
    return gzip.compress(content, _GZIP_LEVEL, mtime=0)


@dataclass(frozen=True)
class Capture:
    """The page ID, URL and timestamp (ISO 8601, UTC) of a single fetch."""

    page_id: str | None
    url: str
    date: str

    def record_id(self, payload_digest: str) -> str:
        name = repr((self.page_id, self.url, self.date, payload_digest))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class Record:
    """A response with its ``payload``, or a revisit with only the payload's length, digest and ``original`` capture."""

    capture: Capture
    payload_bytes: int
    payload_digest: str
    payload: bytes | None
    original: Capture | None

    @classmethod
    def of(cls, capture: Capture, payload: bytes, original: Capture | None) -> Record:
        return cls(
            capture,
            len(payload),
            digest(payload),
            None if original else payload,
            original,
        )

    @classmethod
    def parse(cls, member: bytes) -> Record:
        """Parse a gzip member written by :meth:`to_bytes`, verifying the payload digest for responses."""
        header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
        headers = dict(
            line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
        )
        payload_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == REVISIT:
            size = int(headers["Payload-Length"])
            original = _capture_from_headers(headers, "Refers-To-")
            return cls(
                _capture_from_headers(headers), size, payload_digest, None, original
            )

        payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        record = cls.of(_capture_from_headers(headers), payload, None)
        if record.payload_digest != payload_digest:
            raise UnreadableInputError(
                f"record {headers['WARC-Record-ID']} does not match its digest"
            )
        return record

    @property
    def kind(self) -> str:
        return REVISIT if self.original else RESPONSE

    def to_bytes(self) -> bytes:
        headers = {
            "WARC-Type": self.kind,
            "WARC-Record-ID": self.capture.record_id(self.payload_digest),
            **_capture_to_headers(self.capture),
            "WARC-Payload-Digest": f"sha1:{self.payload_digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if self.original:
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self.original.record_id(self.payload_digest),
                **_capture_to_headers(self.original, "Refers-To-"),
                "WARC-Truncated": "length",
                "Payload-Length": str(self.payload_bytes),
            }
        return _build_gzip_member(
            headers,
            _HTTP_HEADER_TEMPLATE.format(self.payload_bytes).encode()
            + (self.payload or b""),
        )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tabsmith\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_gzip_member(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return gzip_compress(
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _capture_to_headers(capture: Capture, prefix: str = "") -> dict[str, str]:
    headers = {
        f"WARC-{prefix}Target-URI": escape_url(capture.url),
        f"WARC-{prefix}Date": capture.date,
    }
    if capture.page_id is not None:
        headers[f"{prefix}Page-ID"] = quote(capture.page_id)
    return headers


def _capture_from_headers(headers: Mapping[str, str], prefix: str = "") -> Capture:
    page_id = headers.get(f"{prefix}Page-ID")
    url = headers[f"WARC-{prefix}Target-URI"]
    date = headers[f"WARC-{prefix}Date"]
    return Capture(page_id and unquote(page_id), url, date)
