"""Read zip archives into DataFrames.

An *archives* DataFrame has the columns ``archive_key`` and ``zip_bytes``. When ``zip_bytes``
is null, the key is a path and tasks read the archive directly from storage. Such an archive may
be sharded across ``shares`` rows, each covering every ``shares``-th member from index ``share``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.session import shuffle_partitions
from shoptrail.sources import unzip
from shoptrail.sources.listing import list_skipped_files

IN_MEMORY_BYTES = 128 << 20
BLOCK_BYTES = 256 << 10


def read_archive_folder(
    spark: SparkSession, folder: str, in_memory_bytes: int = IN_MEMORY_BYTES
) -> DataFrame:
    """Recursively read all ``*.zip`` files under ``folder``, including hidden and empty files.

    Archives up to ``in_memory_bytes`` are loaded into memory. Larger ones may exceed the 2 GB
    limit on a column value, so they are read directly from storage with their members sharded
    across tasks, as are files that Spark's reader would skip. Both modes give the same results.
    """
    files_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    ).withColumnRenamed("path", "archive_key")
    null_zip_bytes = lit(None).cast("binary").alias("zip_bytes")
    num_partitions = shuffle_partitions(spark)

    in_memory_df = files_df.where(col("length").between(1, in_memory_bytes)).selectExpr(
        "archive_key", "content AS zip_bytes", "1L AS shares", "0L AS share"
    )
    direct_read_df = files_df.where(col("length") > in_memory_bytes).select(
        "archive_key"
    )
    if skipped_files := list_skipped_files(spark, folder, ".zip"):
        direct_read_df = direct_read_df.union(
            spark.createDataFrame(skipped_files).select("location")
        )
    sharded_df = (
        direct_read_df.select("archive_key", null_zip_bytes)
        .mapInArrow(unzip.count_entries, "archive_key string, entries bigint")
        .withColumn("shares", greatest(least("entries", lit(num_partitions)), lit(1)))
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .repartition(num_partitions, "archive_key", "share")
        .select("archive_key", null_zip_bytes, "shares", "share")
    )
    return in_memory_df.unionByName(sharded_df)


def extract_archive_members(
    archives: DataFrame, with_text: bool, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per member, plus line-aligned blocks of CSV ``text`` if ``with_text`` is set.

    A CSV member's row has its ``header`` and ``data_lines`` count, or the reason it could not be
    decoded in ``obstacle``. A corrupt archive yields at least one non-block row with a null
    ``member_name``.
    """
    read_batches = partial(
        unzip.read_content, block_bytes=block_bytes, with_text=with_text
    )
    return archives.mapInArrow(read_batches, from_arrow_schema(unzip.CONTENT_SCHEMA))
