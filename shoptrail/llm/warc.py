"""Read and write directories of ``.warc.gz`` web archives.

Each archive is read sequentially by a single task, so parallelism is bounded by the number of
archives. Corrupt data never fails a job: it is reported in the ``status`` column.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.batches import BATCH_BYTES, chunked
from shoptrail.llm.warc_records import (
    OK,
    Record,
    gzip_member,
    read_records,
    serialize,
    sha1_base32,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.listing import list_skipped_files
from shoptrail.sources.store import open_in_place
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.scratch import materialize, materialized

IN_MEMORY_BYTES = 64 << 20
_SUFFIX = ".warc.gz"

# Header that stores the page ID.
PAGE_ID = "WARC-Page-ID"
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI in addition to letters, digits and ``_.-~``.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "status": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
}


def read_warc(
    spark: SparkSession,
    directory: str,
    with_payloads: bool = True,
    in_memory_bytes: int = IN_MEMORY_BYTES,
) -> DataFrame:
    """Recursively read the archives in ``directory``, one row per record or corrupt byte range.

    Framing and digests are always verified; see :mod:`shoptrail.llm.warc_records` for the
    ``status`` values. ``payload_digest`` is the Base32 SHA-1 of the payload as read. Revisit
    records have no payload.

    Spark loads archives of up to ``in_memory_bytes`` into memory. Larger archives, and those Spark
    treats as hidden files, are streamed through ``pyarrow.fs``, which must be able to access them.
    Both read paths produce the same rows.
    """
    files = spark.read.load(
        directory,
        format="binaryFile",
        pathGlobFilter=f"*{_SUFFIX}",
        recursiveFileLookup=True,
    )
    in_memory = files.where(col("length") <= in_memory_bytes).select("path", "content")
    streamed = files.where(col("length") > in_memory_bytes).select("path")
    if skipped := list_skipped_files(spark, directory, _SUFFIX):
        streamed = streamed.union(
            spark.createDataFrame(skipped).where("size > 0").drop("size")
        )
    archives = in_memory.unionByName(streamed, allowMissingColumns=True)
    read = partial(_read_archives, with_payloads=with_payloads)
    records = archives.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumns(
        {c: col("headers")[name] for c, name in _HEADER_COLUMNS.items()}
    )


def write_warc(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 20_000,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    highest ID is written as a response and the others as revisits of it. Null IDs sort lowest,
    null ``html`` is treated as empty, and a null ``url`` becomes ``about:blank``. Rows with the
    same ID and payload get the same record type and record ID. Other columns are ignored, and
    empty input produces no records.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string").cast("binary"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("sha256", sha2("payload", 256))
    duplicates = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("pages"))
        .where("pages > 1")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress = partial(_compress_pages, moment=warc_date, level=compression_level)
    with materialized(duplicates.drop("pages"), "shared-payloads") as originals:
        with_original_ids = lookup_join(payloads, originals, ["sha256"], "left")
        members = with_original_ids.mapInArrow(compress, "member binary")
        # The text writer supports any file system and does not duplicate output on task retries.
        # It writes bytes unchanged, and its line separator supplies each gzip member's last byte.
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            directory, "none", lineSep="\0"
        )
    fs = HadoopFiles(pages.sparkSession, directory)
    stems = [
        f"{directory}/{name.removesuffix('.txt')}"
        for name, _ in fs.walk(directory, ".txt")
    ]
    fs.move_all({f"{stem}.txt": stem + _SUFFIX for stem in stems})


def read_archived_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read page metadata from archives written by :func:`write_warc`, one row per record.

    A revisit takes its payload size and digest from the valid response it references, and
    ``refers_to`` is that response's page ID. These columns are null if no such response matches
    the revisit's declared digest.
    """
    records = read_warc(spark, directory, with_payloads=False).select(
        col("headers")[PAGE_ID.lower()].try_cast("bigint").alias("page_id"),
        substring_index(col("headers")["warc-payload-digest"], ":", -1).alias(
            "declared"
        ),
        coalesce("refers_to_id", "record_id").alias("holder"),
        *("record_type", "status", "payload_bytes", "payload_digest"),
    )
    records = materialize(records, "warc-records")
    responses = records.where(
        (col("record_type") == "response") & (col("status") == OK)
    )
    originals = responses.selectExpr(
        "holder",
        "declared",
        "page_id AS holder_page",
        "payload_bytes",
        "payload_digest",
    )
    metadata = records.drop("payload_bytes", "payload_digest")
    refers_to = when(col("record_type") == "revisit", col("holder_page")).alias(
        "refers_to"
    )
    return lookup_join(
        metadata, originals.distinct(), ["holder", "declared"], "left"
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "status"
    )


def _read_archives(
    batches: Iterable[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    def estimate_size(record: Record) -> int:
        return record.length + len(record.payload or b"")

    def to_row(archive: str, record: Record) -> tuple:
        payload = record.payload
        size_and_digest = (
            (None, None) if payload is None else (len(payload), sha1_base32(payload))
        )
        metadata = archive, record.offset, record.length, record.status, record.headers
        return *metadata, *size_and_digest, payload if with_payloads else None

    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else open_in_place(path)
            ) as source:
                for records in chunked(
                    read_records(source), estimate_size, BATCH_BYTES
                ):
                    rows = [to_row(path, record) for record in records]
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(_RECORD_SCHEMA))
                    )


def _compress_pages(
    batches: Iterable[pa.RecordBatch], moment: str, level: int
) -> Iterator[pa.RecordBatch]:
    def strip_last_byte(member: bytes) -> bytes:
        # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
        # Larger members are padded with an empty member, which readers skip.
        return (member + gzip_member(b"", level) if member[-1] else member)[:-1]

    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    members = (
        strip_last_byte(gzip_member(_build_record(moment, **page), level))
        for page in pages
    )
    for chunk in chunked(members, len, BATCH_BYTES):
        yield pa.record_batch({"member": pa.array(chunk, pa.binary())})


def _build_record(
    moment: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    sha256: str,
    original_id: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{sha256}').urn}>"

    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": moment,
        "WARC-Target-URI": quote(url or b"about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID] = page_id
    if is_revisit:
        headers |= {
            "WARC-Refers-To": make_record_id(original_id),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return serialize(headers, http_headers if is_revisit else http_headers + payload)
