"""The WARC 1.1 record format (ISO 28500): header fields, a blank line and a content block."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Non-alphanumeric characters allowed in a URI.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def as_uri(url: str | None) -> str:
    """Percent-encode a URL for safe use in a header field. None becomes ``about:blank``."""
    return quote(url or "about:blank", _URI_PUNCTUATION)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and block from a plain or gzipped archive.

    A corrupt archive raises an error rather than being silently truncated.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode().rstrip():
            if line[0] in " \t":
                fields[name] += " " + line.lstrip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.lstrip()
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block
