"""Tests for WARC round trips and corruption handling. All pages and faults here are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest

from shoptrail.llm import queries, warc, warc_records
from shoptrail.llm.warc_records import read_records
from tests.llm.support import load_sample_rows, sort_rows
from tests.support import parse_utc, dataset_path, rows

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

EDGE_CASE_PAGES = [
    dict(zip(SCHEMA.names, values))
    for values in [
        (1, None, None),
        (2, "", ""),
        (
            3,
            "http://example.org/é x\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\n\0\U0001f600",
        ),
        *[(4, "http://example.org/", "a repeated row")] * 2,
        (None, "http://example.org/", "a repeated row"),
        (None, "http://example.org/", "nobody's page"),
        (-5, "http://example.org/long", "long " * 3_500_000),
        *[
            (n, f"http://example.org/{n}", "<p>a very common page</p>")
            for n in range(10, 60)
        ],
    ]
]


def _make_pages_df(spark, pages):
    table = pa.Table.from_pylist(pages, SCHEMA)
    return spark.createDataFrame(table.append_column("payload", table["url"]))


def _expected_records(pages, min_revisit_bytes=0):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    max_id_by_payload = {payload: page_id for page_id, payload in sort_rows(payloads)}
    for page_id, payload in payloads:
        is_revisit = (
            max_id_by_payload[payload] != page_id and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


def _make_gzip_member(block=b"content", length=None, **headers):
    """Build a gzipped WARC record as a third-party writer might produce it."""
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        f"Content-Length: {length or len(block)}",
    ]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def _read_statuses(archive):
    return [record.status for record in read_records(io.BytesIO(archive))]


def test_round_trips_sample_pages(spark):
    result_df = queries.warc_round_trip(spark, dataset_path("sf0.01"))
    assert rows(result_df, *COLUMNS) == sort_rows(
        _expected_records(load_sample_rows("pages"))
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 20])
def test_round_trips_edge_case_pages(spark, tmp_path, as_if_large, min_revisit_bytes):
    archive_dir = tmp_path / "my archives"
    warc.write_warc(
        _make_pages_df(spark, EDGE_CASE_PAGES),
        str(archive_dir),
        min_revisit_bytes,
        parse_utc("2020-01-02"),
        5,
    )
    next(archive_dir.glob("*.warc.gz")).rename(archive_dir / "_hidden.warc.gz")
    valid_df = warc.read_archived_pages(spark, str(archive_dir)).filter("status = 'ok'")
    assert rows(valid_df, *COLUMNS) == sort_rows(
        _expected_records(EDGE_CASE_PAGES, min_revisit_bytes)
    )

    streamed_df = warc.read_warc(spark, str(archive_dir), in_memory_bytes=0)
    records = rows(streamed_df, "archive", "offset", "length", "payload")
    assert len(records) == len(EDGE_CASE_PAGES)
    for archive, offset, length, payload in records:
        archive_bytes = (archive_dir / archive.rpartition("/")[2]).read_bytes()
        record = gzip.decompress(archive_bytes[offset : offset + length])
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T00:00:00Z" in record
        )
        assert record.endswith(b"\r\n\r\n" + (payload or b"") + b"\r\n\r\n")


@pytest.mark.parametrize(
    ("member", "status"),
    [
        (
            _make_gzip_member(
                WARC_Block_Digest=f"SHA-256:{hashlib.sha256(b'content').hexdigest()}"
            ),
            "ok",
        ),
        (_make_gzip_member(WARC_Block_Digest="sha1:AAAA"), "bad_block_digest"),
        (_make_gzip_member(WARC_Payload_Digest="sha1:AAAA"), "bad_payload_digest"),
        (_make_gzip_member(length=6), "bad_framing"),
        (_make_gzip_member(length=10**15), "bad_framing"),
        (_make_gzip_member(length="seven"), "bad_framing"),
        (gzip.compress(b"no record"), "bad_framing"),
        (_make_gzip_member()[:-8] + bytes(8), "damaged"),
        (_make_gzip_member()[:30], "damaged"),
        (b"no gzip \x1f\x8b\x08 at all", "damaged"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("chunk_bytes", [16, 1 << 16])
def test_corrupt_record_is_reported_without_affecting_others(
    monkeypatch, member, status, chunk_bytes
):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk_bytes)
    assert _read_statuses(_make_gzip_member() + member + _make_gzip_member()) == [
        "ok",
        status,
        "ok",
    ]


def test_truncated_archive_yields_complete_records_and_accounts_for_all_bytes():
    member = _make_gzip_member(random.Random(1).randbytes(40))
    for size in range(2 * len(member) + 1):
        records = list(read_records(io.BytesIO((2 * member)[:size])))
        num_complete, remainder = divmod(size, len(member))
        assert [record.status for record in records] == ["ok"] * num_complete + [
            "damaged"
        ] * bool(remainder)
        assert sum(record.length for record in records) == size


def test_records_are_read_lazily():
    source = io.BytesIO(
        _make_gzip_member(random.Random(1).randbytes(50_000), Note="two\r\n lines") * 40
    )
    assert next(read_records(source)).headers["note"] == "two lines"
    assert source.tell() <= 2 * warc_records.CHUNK_BYTES
