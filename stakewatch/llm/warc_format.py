"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

HeaderFields = dict[str, str]

_UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.I | re.M
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_BYTES_AT_ONCE = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters so that ``url`` fits on one header line."""
    return _UNSAFE_URI_PATTERN.sub(lambda match: quote(match[0]), url)


def build_http_response(
    payload: bytes | None, content_type: str, chunk_bytes: int
) -> bytes:
    """Build a chunked HTTP response, or only its status line and headers if ``payload`` is None."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()
    if payload is None:
        return header
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            header,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body with any chunked encoding decoded, or None if the framing is malformed."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        return None
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        chunk_end = size_line.end() + int(size_line[1], 16)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if chunk_end > len(message) or not message.startswith(
            (b"\r\n", b"\n"), chunk_end
        ):
            break
        chunks.append(message[size_line.end() : chunk_end])
        offset = message.index(b"\n", chunk_end) + 1
    return None


def record(fields: HeaderFields, block: bytes) -> bytes:
    """Serialize header fields and a content block as a single WARC record."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def segments(fields: HeaderFields, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Yield one record, or a first segment plus continuation records if ``block`` exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": "1"}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": str(segment_number),
        }
        if start + segment_bytes >= len(block):
            continuation_fields["WARC-Segment-Total-Length"] = str(len(block))
        yield record(continuation_fields, block[start : start + segment_bytes])


def _fields(stream: io.BufferedIOBase) -> HeaderFields:
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t\r\n")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    return fields


def _block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read a content block in chunks, since a single read would allocate whatever length a corrupt header declares."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BYTES_AT_ONCE))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is not as long as it says")
    return b"".join(chunks)


def parse_records(archive: bytes) -> Iterator[tuple[HeaderFields, bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive, with lowercase field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"a record starts with {line[:20]!r}")
                fields = _fields(stream)
                yield fields, _block(stream, int(fields["content-length"]))
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error
