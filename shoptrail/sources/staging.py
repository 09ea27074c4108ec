"""Read the CSV files in a staging folder as lines of text.

Spark's CSV reader can validate a header only by failing the job, and it drops whitespace-only
lines. The files are therefore read as text, which is equally splittable.

A *scan* DataFrame has the columns ``file_path``, ``file_block_start`` and ``value``. Pass it
downstream unmodified: a file's first line is identified only by row order within its first split.
"""

import codecs
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from shoptrail.sources.listing import InputFile, list_skipped_files
from shoptrail.sources.store import open_in_place

SPLIT_BYTES = 32 << 20
_CHUNK_BYTES = 64 << 10


def scan_staging_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively scan all ``*.csv`` files under ``folder``, including hidden and empty files."""
    scan_df = scan_staged_text(spark.read, folder)
    skipped = list_skipped_files(spark, folder, ".csv")
    return scan_df.union(scan_skipped_files(spark, skipped)) if skipped else scan_df


def scan_staged_text(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Scan the ``*.csv`` files under ``folder`` with Spark's batch or streaming text reader."""
    text_df = reader.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return text_df.select("_metadata.file_path", "_metadata.file_block_start", "value")


def scan_skipped_files(spark: SparkSession, files: Sequence[InputFile]) -> DataFrame:
    """Scan files that Spark's reader would skip. An empty file yields one empty line."""
    splits = [
        (file.location, start, min(start + SPLIT_BYTES, file.size))
        for file in files
        for start in range(0, max(file.size, 1), SPLIT_BYTES)
    ]
    text_df = spark.createDataFrame(
        splits, "location string, start bigint, end bigint"
    ).mapInArrow(_read_splits, "file_path string, file_block_start bigint, text binary")
    lines = split(make_valid_utf8(col("text").cast("string")), "\n")
    return text_df.select(
        "file_path", "file_block_start", explode(lines).alias("value")
    )


def staged_lines(scan_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its ``file_path`` and, in a file's first split, its ``position``."""
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    position = when(col("file_block_start") == 0, monotonically_increasing_id())
    return scan_df.select("file_path", line.alias("line"), position.alias("position"))


def file_name(path: str = "file_path") -> Column:
    """Extract the URL-decoded file name from a column of file URIs."""
    encoded_name = replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each split's lines. A line belongs to the split containing the preceding newline."""
    for location, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with open_in_place(location) as file:
            file.seek(start)
            data, lookahead = file.read(end - start), b""
            if start and b"\n" not in data:
                continue
            while b"\n" not in lookahead and (chunk := file.read(_CHUNK_BYTES)):
                lookahead += chunk
        data = data.partition(b"\n")[2] if start else data.removeprefix(codecs.BOM_UTF8)
        columns = [
            [quote(location, safe="/:@")],
            [start],
            [data + lookahead.partition(b"\n")[0]],
        ]
        yield pa.record_batch(columns, ["file_path", "file_block_start", "text"])
