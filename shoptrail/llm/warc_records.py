"""Parse and serialize WARC 1.1 (ISO 28500) records, with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

# Record statuses reported by the reader. Only OK records have passed all checks.
OK = "ok"
DAMAGED = "damaged"
BAD_FRAMING = "bad_framing"
BAD_BLOCK_DIGEST = "bad_block_digest"
BAD_PAYLOAD_DIGEST = "bad_payload_digest"

CHUNK_BYTES = 1 << 16

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A WARC record or corrupt byte range. ``offset`` and ``length`` refer to the compressed file.

    Header names are lowercase. The payload is the content block without any HTTP headers.
    """

    status: str
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    offset: int = 0
    length: int = 0


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, _GZIP_WINDOW)


def serialize(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its headers."""
    framing = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**headers, **framing}.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding one record in memory at a time.

    Consecutive bytes that are not a complete gzip member yield one ``damaged`` record, and reading
    resumes at the next member. Only this recovery needs to seek. Errors from ``source`` propagate.
    """
    offset, pending, corrupt_start = 0, b"", None
    while pending := pending or source.read(CHUNK_BYTES):
        member = _GzipMemberReader(source, pending)
        try:
            record = _parse_record(io.BufferedReader(member))
            member.skip_rest()
        except (zlib.error, _TruncatedMemberError):
            corrupt_start = offset if corrupt_start is None else corrupt_start
            offset, pending = _find_next_member(source, offset + 1)
            continue
        if corrupt_start is not None:
            yield Record(DAMAGED, offset=corrupt_start, length=offset - corrupt_start)
        if record:
            record.offset, record.length = offset, member.length
            yield record
        offset = offset + member.length
        pending = member.following
        corrupt_start = None
    if corrupt_start is not None:
        yield Record(DAMAGED, offset=corrupt_start, length=offset - corrupt_start)


class _TruncatedMemberError(Exception):
    """Raised when the archive ends in the middle of a gzip member."""


class _GzipMemberReader(io.RawIOBase):
    """Streaming decompressor for the gzip member that starts with the ``pending`` bytes."""

    def __init__(self, source: BinaryIO, pending: bytes) -> None:
        self._source = source
        self._pending = pending
        self._taken = len(pending)
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    @property
    def following(self) -> bytes:
        """Bytes already read from the archive past the end of this member."""
        return self._inflater.unused_data

    @property
    def length(self) -> int:
        return self._taken - len(self.following)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = self._inflate(min(len(buffer), CHUNK_BYTES))
        buffer[: len(content)] = content
        return len(content)

    def skip_rest(self) -> None:
        """Decompress and discard the rest of the member so that zlib verifies its checksum."""
        while self._inflate(CHUNK_BYTES):
            pass

    def _inflate(self, limit: int) -> bytes:
        while not self._inflater.eof:
            if not self._pending:
                self._pending = self._source.read(CHUNK_BYTES)
                self._taken += len(self._pending)
                if not self._pending:
                    raise _TruncatedMemberError
            content = self._inflater.decompress(self._pending, limit)
            self._pending = self._inflater.unconsumed_tail
            if content:
                return content
        return b""


def _find_next_member(source: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan to the next gzip magic number or EOF; return its offset and the buffered bytes."""
    source.seek(offset)
    window = b""
    while chunk := source.read(CHUNK_BYTES):
        overlap = window[1 - len(_GZIP_MAGIC) :]
        offset = offset + len(window) - len(overlap)
        window = overlap + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index, window[magic_index:]
    return offset + len(window), b""


def _parse_record(stream: BinaryIO) -> Record | None:
    """Parse and validate the single record in a member, or return None if the member is empty."""
    version = stream.readline(CHUNK_BYTES)
    if not version.startswith(b"WARC/"):
        return Record(BAD_FRAMING) if version else None
    headers = _read_headers(stream)
    content_length = headers.get("content-length", "")
    is_valid_length = content_length.isdecimal() and len(content_length) < 20
    block = _read_block(stream, int(content_length)) if is_valid_length else None
    if block is None or stream.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        return Record(BAD_FRAMING, headers)

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(block, headers.get("warc-block-digest")):
        return Record(BAD_BLOCK_DIGEST, headers, payload)
    # A revisit's payload digest belongs to the referenced record, so it is not checked here.
    if headers.get("warc-type") == "revisit":
        return Record(OK, headers)
    is_valid_payload = _digest_matches(payload, headers.get("warc-payload-digest"))
    return Record(OK if is_valid_payload else BAD_PAYLOAD_DIGEST, headers, payload)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name is not None and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_block(stream: BinaryIO, length: int) -> bytes | None:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def _digest_matches(content: bytes, expected_digest: str | None) -> bool:
    """Verify a Base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    label, _, value = (expected_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests
