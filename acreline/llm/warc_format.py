"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
from collections.abc import Iterator, Mapping

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def split_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record in a plain or gzipped archive. Raises on reaching corrupt data."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while version := stream.readline():
        lines = [version]
        while (line := stream.readline()) not in (_LINE_END, b""):
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        content_length = fields.get("content-length", "")
        if not version.startswith(b"WARC/") or not content_length.isdecimal():
            raise ValueError("expected the head of a record")
        block = stream.read(int(content_length))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record does not end where it says")
        yield fields, block


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers. Raises ValueError if it is malformed."""
    chunks, offset = [], 0
    while True:
        start = body.index(_LINE_END, offset) + len(_LINE_END)
        size = int(body[offset:start].partition(b";")[0], 16)
        if size == 0:
            return b"".join(chunks)
        offset = start + size + len(_LINE_END)
        if size < 0 or body[start + size : offset] != _LINE_END:
            raise ValueError("a chunk does not end where it says")
        chunks.append(body[start : start + size])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message with any chunked encoding removed. Raises ValueError if it is malformed."""
    header_end = message.index(_BLANK_LINE)
    body = message[header_end + len(_BLANK_LINE) :]
    is_chunked = (
        "chunked"
        in parse_fields(message[:header_end]).get("transfer-encoding", "").lower()
    )
    return decode_chunked(body) if is_chunked else body
