"""Read and write WARC 1.1 records as streams of chunks, without buffering whole records."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import BinaryIO

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header that stores the page key in the archive.
PAGE_FIELD = "X-Page-ID"

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_record_headers(
    fields: Mapping[str, object], payload_bytes: int, stored_bytes: int
) -> bytes:
    """Serialize the WARC and HTTP headers for a page, omitting fields that are None."""
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    )
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + stored_bytes,
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()


def write_record(
    stream: BinaryIO, headers: bytes, chunks: Iterable[bytes], gzip_level: int
) -> int:
    """Write a record as a separate gzip member and return the number of bytes written."""
    compressor = zlib.compressobj(gzip_level, wbits=zlib.MAX_WBITS | 16)
    bytes_written = stream.write(compressor.compress(headers))
    for chunk in chunks:
        bytes_written += stream.write(compressor.compress(chunk))
    return bytes_written + stream.write(
        compressor.compress(_END_OF_RECORD) + compressor.flush()
    )


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one row per payload chunk of each record. An empty payload yields one empty chunk.

    Raises ``ValueError`` if a record is malformed, truncated or does not match its declared SHA-1.
    """
    for record_number in count():
        while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
            continue
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Record {record_number} does not start with a WARC version"
            )
        fields = _parse_fields(_read_header(stream, _MAX_HEADER_BYTES))
        if not fields.get("content-length", "").isdigit():
            raise ValueError(f"Record {record_number} has no length")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= sum(
                map(len, _read_header(stream, min(length, _MAX_HEADER_BYTES)))
            )
        record = {
            "record_number": record_number,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "page_id": (
                int(page_id) if (page_id := fields.get(PAGE_FIELD.lower())) else None
            ),
            "refers_to": fields.get("warc-refers-to"),
        }
        for chunk in _read_payload(stream, length, chunk_bytes):
            if chunk["is_last"] and _has_digest_mismatch(fields, chunk["digest"]):
                raise ValueError(
                    f"The payload of record {record_number} does not have its digest"
                )
            yield record | chunk


def _read_header(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (not lines or lines[-1].strip(b"\r\n")):
        if not (line := stream.readline(limit)):
            raise ValueError("The archive ends inside a header")
        lines.append(line)
        limit -= len(line)
    return lines


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines[:-1]):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_payload(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[dict]:
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_number, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError("The archive ends inside a payload")
        hasher.update(data)
        yield {
            "chunk_number": chunk_number,
            "is_last": end == length,
            "data": data,
            "end_offset": end,
            "digest": base32(hasher.digest()),
        }


def _has_digest_mismatch(fields: dict[str, str], digest: str) -> bool:
    algorithm, _, declared = fields.get("warc-payload-digest", "").partition(":")
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    is_comparable = (
        algorithm.lower() == "sha1" and len(declared) == len(digest) and not is_partial
    )
    return (
        is_comparable
        and fields.get("warc-type") != REVISIT
        and declared.upper() != digest
    )
