"""Executor-side decompression of zip archives, for which Spark has no built-in reader.

Members are streamed in blocks, so memory use does not depend on their size.
"""

import codecs
import contextlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from shoptrail.sources.store import open_in_place

# Each row is either a block of ``text`` with its ``header``, or a member's metadata. A non-block
# row with an ``archive_key`` but no member metadata marks a corrupt archive.
CONTENT_SCHEMA = pa.schema(
    [
        ("archive_key", pa.string()),
        ("is_block", pa.bool_()),
        ("member_name", pa.string()),
        ("member_bytes", pa.int64()),
        ("obstacle", pa.string()),
        ("header", pa.string()),
        ("data_lines", pa.int64()),
        ("text", pa.binary()),
    ]
)

CSV_SUFFIX = ".csv"

# Reasons why a member of a valid archive cannot be decoded.
ENCRYPTED = "encrypted"
UNSUPPORTED_COMPRESSION = "unsupported_compression"
_ENCRYPTION_FLAG = 0x1

_BATCH_BYTES = 1 << 20
_DESCRIPTION_BYTES = 256

# Exceptions that zipfile and its codecs raise on corrupt data.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    NotImplementedError,
    OSError,
    OverflowError,
    ValueError,
)


class StorageReadError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task is retried."""


class _ArchiveSource(io.IOBase):
    """A seekable stream wrapper that behaves the same for in-memory and storage-backed archives."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._size = stream.seek(0, io.SEEK_END)
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + {io.SEEK_CUR: self._position, io.SEEK_END: self._size}.get(
            whence, 0
        )
        if position < 0:
            raise OSError("the archive points to before its own start")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self._position
        if remaining <= 0:
            return b""
        try:
            self._stream.seek(self._position)
            content = self._stream.read(remaining if size < 0 else min(size, remaining))
        except OSError as error:
            raise StorageReadError(error) from error
        self._position += len(content)
        return content


def count_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the entries in each archive's central directory, yielding 0 if it is corrupt."""
    for archive, source in _open_archives(batches):
        entry_count = 0
        with contextlib.suppress(*_DAMAGE):
            entry_count = len(zipfile.ZipFile(source).infolist())
        yield pa.record_batch(
            {"archive_key": [archive["archive_key"]], "entries": [entry_count]}
        )


def read_content(
    batches: Iterable[pa.RecordBatch], block_bytes: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Decompress each member in a single pass, reading to EOF to verify its checksum."""
    rows, size = [], 0
    for archive, source in _open_archives(batches):
        for row in _archive_rows(archive, source, block_bytes):
            is_block = "text" in row
            if with_text or not is_block:
                rows.append(
                    {"archive_key": archive["archive_key"], "is_block": is_block, **row}
                )
                size += len(row.get("text", b"")) + _DESCRIPTION_BYTES
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, CONTENT_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, CONTENT_SCHEMA)


def _open_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, _ArchiveSource]]:
    for batch in batches:
        for archive in batch.to_pylist():
            content = archive["zip_bytes"]
            location = archive["archive_key"]
            with (
                open_in_place(location) if content is None else io.BytesIO(content)
            ) as stream:
                yield archive, _ArchiveSource(stream)


def _archive_rows(
    archive: dict, source: _ArchiveSource, block_bytes: int
) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(source) as zip_file:
            for entry in zip_file.infolist()[
                archive.get("share", 0) :: archive.get("shares", 1)
            ]:
                if not entry.is_dir():
                    yield from _member_rows(zip_file, entry, block_bytes)
    except _DAMAGE:
        yield {}


def _member_rows(
    zip_file: zipfile.ZipFile, entry: zipfile.ZipInfo, block_bytes: int
) -> Iterator[dict]:
    metadata = {"member_name": entry.filename, "member_bytes": entry.file_size}
    if entry.flag_bits & _ENCRYPTION_FLAG:
        yield {**metadata, "obstacle": ENCRYPTED}
        return
    try:
        content = zip_file.open(entry)
    except NotImplementedError:
        yield {**metadata, "obstacle": UNSUPPORTED_COMPRESSION}
        return
    with content:
        if entry.filename.endswith(CSV_SUFFIX):
            metadata |= {"header": _read_header(content), "data_lines": 0}
            for block in _read_line_blocks(content, block_bytes):
                metadata["data_lines"] += _count_non_empty_lines(block)
                yield {"header": metadata["header"], "text": block}
        while content.read(block_bytes):
            pass
    yield metadata


def _read_header(content: BinaryIO) -> str:
    line = content.readline().removeprefix(codecs.BOM_UTF8)
    return line.replace(b"\r\n", b"\n").removesuffix(b"\n").decode(errors="replace")


def _read_line_blocks(content: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    while block := content.read(block_bytes):
        lines = block + content.readline()
        yield lines.replace(b"\r\n", b"\n") if b"\r" in lines else lines


def _count_non_empty_lines(block: bytes) -> int:
    is_text = np.frombuffer(block, np.uint8) != ord("\n")
    return int(is_text[0]) + int(np.count_nonzero(is_text[1:] > is_text[:-1]))
