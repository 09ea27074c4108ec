"""Tests for ingesting archives and staged files. All files here, even corrupt ones, are synthetic."""

import csv
import io
import random
import zipfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.bronze import queries, report
from shoptrail.bronze.from_archives import ingest_archives, build_archive_inventory
from shoptrail.bronze.from_csv import (
    parse_accepted_events,
    validate_headers,
    ingest_csv,
    ingest_csv_by_header,
)
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.sources import staging as staging_source
from shoptrail.sources import unzip
from shoptrail.sources.archives import extract_archive_members, read_archive_folder
from shoptrail.sources.staging import scan_staged_text
from tests.plain_reading import read_archives_with_stdlib, parse_csv_line
from tests.support import (
    HEADER,
    parse_utc,
    dataset_path,
    physical_plan,
    rows,
    build_zip_archive,
)

VALID_LINE = "2019-10-01 12:00:00 UTC,view,1,10,garden.tools,acme,9.99,7,s1"
REORDERED_HEADER = ",".join(reversed(EVENT_COLUMNS))
EDGE_CASE_LINES = [
    VALID_LINE,
    "",
    HEADER,
    "  ",
    "short,line",
    f"{VALID_LINE},surplus",
    ',"",,,,"a, ""b""",,,',
]


@pytest.fixture(scope="module")
def awkward_archives():
    valid_zip = build_zip_archive(
        {
            "folder/": "",
            "folder/crlf.csv": "\ufeff" + "\r\n".join([HEADER, *EDGE_CASE_LINES]),
            "quoted.csv": ",".join(f'"{name}"' for name in EVENT_COLUMNS)
            + f"\n{VALID_LINE}\n",
            "reordered.csv": f"{REORDERED_HEADER}\n{VALID_LINE}\n",
            "wider.csv": f"{HEADER},channel\n{VALID_LINE}\n",
            "late_header.csv": f"\n{HEADER}\n{VALID_LINE}\n",
            "UPPER.CSV": f"{HEADER}\n{VALID_LINE}\n",
            "latin1.csv": f"{HEADER}\ncaf\xe9\n".encode("latin-1"),
            "header_only.csv": HEADER,
            "empty.csv": "",
        }
    )
    two_members = {"first.csv": f"{HEADER}\n{VALID_LINE}\n", "notes.txt": "checksummed"}
    random_members = {
        "noise.csv": f"{HEADER}\n{random.Random(1).randbytes(3000).hex()}\n"
    }
    large_zip = build_zip_archive(random_members)
    bzip2_zip = build_zip_archive(random_members, zipfile.ZIP_BZIP2)
    return {
        "good 1+%.zip": valid_zip,
        "_underscore.zip": valid_zip,
        ".dot.zip": valid_zip,
        "no_bytes.zip": b"",
        "hole.zip": large_zip[:1000] + large_zip[2000:],
        "bad_bzip2.zip": bzip2_zip[:50] + bytes(20) + bzip2_zip[70:],
        "again.zip": valid_zip,
        "cut_short.zip": valid_zip[:-30],
        "bad_checksum.zip": build_zip_archive(two_members, zipfile.ZIP_STORED).replace(
            b"summed", b"SUMMED"
        ),
        "no_members.zip": build_zip_archive({}),
        "text.zip": b"not an archive",
    }


def test_archive_queries_match_reference_reader(spark):
    data_dir = dataset_path("sf0.01")
    archives_table = pq.read_table(f"{data_dir}/event_archives.parquet")
    inventory, events = read_archives_with_stdlib(dict(rows(archives_table)))
    assert Counter(rows(queries.archive_inventory(spark, data_dir))) == inventory

    bronze_df = queries.archive_to_bronze(spark, data_dir)
    assert Counter(rows(bronze_df, *EVENT_COLUMNS)) == events
    [(loaded_at,)] = set(rows(bronze_df, "ingestion_date"))
    assert loaded_at is not None


@pytest.mark.parametrize(
    "in_memory_bytes", [1 << 20, 0], ids=["loaded whole", "read in place"]
)
def test_ingests_edge_case_archives_from_folder(
    spark, tmp_path, awkward_archives, in_memory_bytes
):
    (tmp_path / "in").mkdir()
    for name, content in awkward_archives.items():
        (tmp_path / "in" / name).write_bytes(content)
    inventory, events = read_archives_with_stdlib(
        {
            f"file:{tmp_path}/in/{name}": content
            for name, content in awkward_archives.items()
        }
    )

    archives_df = read_archive_folder(spark, f"{tmp_path}/in", in_memory_bytes)
    bronze_df = ingest_archives(
        archives_df, f"{tmp_path}/bronze", loaded_at=parse_utc("2020-01-01")
    ).read(spark)

    assert Counter(rows(bronze_df, *EVENT_COLUMNS)) == events
    assert set(rows(bronze_df, "ingestion_date")) == {(parse_utc("2020-01-01"),)}
    assert Counter(rows(spark.read.parquet(f"{tmp_path}/bronze_report"))) == inventory
    assert {path.name for path in tmp_path.iterdir()} == {
        "in",
        "bronze",
        "bronze_report",
    }


def test_zero_byte_archive_is_unreadable(spark):
    archives_df = spark.createDataFrame(
        pa.table({"archive_key": ["a"], "zip_bytes": [b""]})
    )
    assert rows(build_archive_inventory(archives_df)) == [
        ("a", None, None, "unreadable", None)
    ]


def _build_zip_with_undecodable_members():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in (
            "a.csv",
            "locked.txt",
            "locked.csv",
            "deflate64.txt",
            "deflate64.csv",
        ):
            archive.writestr(name, f"{HEADER}\n{VALID_LINE}\n")
            archive.getinfo(name).flag_bits |= name.startswith("locked")
            archive.getinfo(name).compress_type = 9 * name.startswith("deflate64")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "in_memory_bytes", [1 << 20, 0], ids=["loaded whole", "read in place"]
)
def test_undecodable_member_does_not_affect_other_members(
    spark, tmp_path, in_memory_bytes
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.zip").write_bytes(_build_zip_with_undecodable_members())
    archives_df = read_archive_folder(spark, f"{tmp_path}/in", in_memory_bytes)
    bronze_df = ingest_archives(archives_df, f"{tmp_path}/bronze").read(spark)
    assert rows(bronze_df, *EVENT_COLUMNS) == [parse_csv_line(VALID_LINE)]
    assert rows(
        spark.read.parquet(f"{tmp_path}/bronze_report"), "member_name", "status"
    ) == [
        ("a.csv", "accepted"),
        ("deflate64.csv", "unsupported_compression"),
        ("deflate64.txt", "not_csv"),
        ("locked.csv", "encrypted"),
        ("locked.txt", "not_csv"),
    ]


def test_storage_error_is_not_treated_as_corruption(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("connection lost")

    monkeypatch.setattr(
        unzip,
        "open_in_place",
        lambda _: FailingStream(build_zip_archive({"a.csv": HEADER})),
    )
    batch = pa.record_batch({"archive_key": ["a"], "zip_bytes": [None]})
    with pytest.raises(unzip.StorageReadError):
        list(unzip.read_content([batch], 100, with_text=True))


def test_ingest_decompresses_each_member_once(spark, tmp_path, monkeypatch):
    decompression_count = spark.sparkContext.accumulator(0)
    read_header = unzip._read_header

    def count_and_read_header(content):
        decompression_count.add(1)
        return read_header(content)

    monkeypatch.setattr(unzip, "_read_header", count_and_read_header)
    content = build_zip_archive(
        {
            "a.csv": f"{HEADER}\n{VALID_LINE}\n",
            "b.csv": f"{REORDERED_HEADER}\n{VALID_LINE}\n",
        }
    )
    archives_df = spark.createDataFrame(
        pa.table({"archive_key": ["a"], "zip_bytes": [content]})
    )
    assert ingest_archives(archives_df, f"{tmp_path}/bronze").read(spark).count() == 1
    assert decompression_count.value == 2


def test_blocks_split_on_line_boundaries(spark):
    lines = [f"{n},\U0001f6d2é" for n in range(200)]
    content = build_zip_archive({"a.csv": "\r\n".join([HEADER, *lines])})
    archives_df = spark.createDataFrame(
        pa.table({"archive_key": ["a"], "zip_bytes": [content]})
    )
    content = extract_archive_members(
        archives_df, with_text=True, block_bytes=9
    ).filter("is_block")
    blocks = [text.decode() for (text,) in rows(content, "text")]
    assert len(blocks) > 100
    assert sorted(
        line for text in blocks for line in text.split("\n") if line
    ) == sorted(lines)


def _stage_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_csv_ingestion_matches_reference_reader(spark, tmp_path):
    data_dir = dataset_path("sf0.01")
    files = defaultdict(str)
    for name, _, line in rows(pq.read_table(f"{data_dir}/staged_csv_lines.parquet")):
        files[name] += f"{line}\n"
    staging_dir = _stage_files(tmp_path / "staging", files)

    expected_strict = Counter()
    expected_by_header = Counter()
    for name in [name for name in files if name.endswith(".csv")]:
        header_line, *lines = files[name].removeprefix("\ufeff").split("\n")
        header = next(csv.reader([header_line]))
        for line in filter(None, lines):
            fields = dict(zip(header, next(csv.reader([line]))))
            expected_by_header[
                name, *[fields.get(column) or None for column in EVENT_COLUMNS]
            ] += 1
            if tuple(header) == EVENT_COLUMNS:
                expected_strict[parse_csv_line(line)] += 1

    bronze_df = ingest_csv(spark, staging_dir, f"{tmp_path}/bronze").read(spark)
    assert Counter(rows(bronze_df.drop("ingestion_date"))) == expected_strict
    by_header_df = ingest_csv_by_header(spark, staging_dir, f"{tmp_path}/events").read(
        spark
    )
    assert Counter(rows(by_header_df)) == expected_by_header


@pytest.mark.parametrize(
    ("limit", "join"), [(1, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_rejected_files_are_broadcast_only_within_threshold(
    spark, as_if_large, tmp_path, monkeypatch, limit, join
):
    monkeypatch.setattr(report, "BROADCAST_FILES", limit)
    files = {
        "good.csv": f"{HEADER}\n{VALID_LINE}\n",
        "bad.csv": f"{REORDERED_HEADER}\n{VALID_LINE}\n",
    }
    staged_df = scan_staged_text(spark.read, _stage_files(tmp_path / "staging", files))
    events_df = parse_accepted_events(
        staged_df, report.Report(validate_headers(staged_df), "nowhere")
    )
    assert join in physical_plan(events_df) and "Python" not in physical_plan(events_df)
    assert rows(events_df) == [parse_csv_line(VALID_LINE)]


@pytest.mark.parametrize(
    "split_bytes", ["128m", "300"], ids=["whole files", "split files"]
)
def test_only_first_line_of_file_is_treated_as_header(
    spark, set_conf, tmp_path, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    staging_dir = _stage_files(
        tmp_path / "staging",
        {
            "a.csv": "\ufeff" + "\r\n".join([HEADER, *EDGE_CASE_LINES * 3]),
            "b c+d%.csv": f"{HEADER}\n" * 8,
            "reordered.csv": f"{REORDERED_HEADER}\n" + f"{HEADER}\n" * 8,
            "late_header.csv": f"\n{HEADER}\n{VALID_LINE}\n",
            "empty.csv": "",
            "partial.csv.tmp": f"{HEADER}\n{VALID_LINE}\n",
            "UPPER.CSV": f"{HEADER}\n{VALID_LINE}\n",
        },
    )
    expected = Counter(
        parse_csv_line(line) for line in EDGE_CASE_LINES * 3 + [HEADER] * 7 if line
    )
    for _ in range(2):
        bronze_df = ingest_csv(spark, staging_dir, f"{tmp_path}/bronze").read(spark)
        assert Counter(rows(bronze_df, *EVENT_COLUMNS)) == expected
    assert rows(
        spark.read.parquet(f"{tmp_path}/bronze_report"), "file_name", "status"
    ) == [
        ("a.csv", "accepted"),
        ("b c+d%.csv", "accepted"),
        ("empty.csv", "bad_header"),
        ("late_header.csv", "bad_header"),
        ("reordered.csv", "bad_header"),
    ]


@pytest.mark.parametrize(
    "split_bytes", [1 << 20, 31], ids=["whole files", "split files"]
)
def test_ingests_hidden_files_that_spark_skips(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(staging_source, "SPLIT_BYTES", split_bytes)
    text = "\ufeff" + "\r\n".join([HEADER, *EDGE_CASE_LINES * 3])
    names = ["a.csv", "_b.csv", ".c d+%.csv", "_e=1.csv", "_metadata.csv"]
    files = dict.fromkeys(names, text) | {"_f.csv": "price\n1\nprice"}
    staging_dir = _stage_files(tmp_path / "staging", files)
    _stage_files(tmp_path / "staging" / "_folder", {"g.csv": text})

    bronze_df = ingest_csv(spark, staging_dir, f"{tmp_path}/bronze").read(spark)
    expected = Counter(parse_csv_line(line) for line in EDGE_CASE_LINES * 3 * 6 if line)
    assert Counter(rows(bronze_df, *EVENT_COLUMNS)) == expected
    statuses = dict(
        rows(spark.read.parquet(f"{tmp_path}/bronze_report"), "file_name", "status")
    )
    assert statuses == dict.fromkeys([*names, "g.csv"], "accepted") | {
        "_f.csv": "bad_header"
    }

    by_header_df = ingest_csv_by_header(spark, staging_dir, f"{tmp_path}/events").read(
        spark
    )
    assert rows(by_header_df.filter("file_name = '_f.csv'"), "price") == [
        ("1",),
        ("price",),
    ]


def test_columns_map_to_first_matching_header_name(spark, tmp_path, caplog):
    files = {
        "odd.csv": "channel,price,user_id,price,Brand\napp,1.00,7,2.00,acme\napp\n"
    }
    staging_dir = _stage_files(tmp_path / "staging", files)
    events_df = ingest_csv_by_header(spark, staging_dir, f"{tmp_path}/events").read(
        spark
    )
    assert rows(events_df, "file_name", "price", "user_id", "brand") == [
        ("odd.csv", None, None, None),
        ("odd.csv", "1.00", "7", None),
    ]
    report_row = spark.read.parquet(f"{tmp_path}/events_report").first()
    assert report_row.unknown_columns == ["channel", "Brand"]
    assert set(EVENT_COLUMNS) - set(report_row.missing_columns) == {"price", "user_id"}
    assert "1 input files have the status remapped" in caplog.text


def test_empty_staging_folder_produces_empty_table(spark, tmp_path):
    staging_dir = _stage_files(tmp_path / "staging", {})
    assert ingest_csv(spark, staging_dir, f"{tmp_path}/bronze").read(spark).count() == 0
