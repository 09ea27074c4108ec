"""Compact the small files left by silver loads into a few large files per daily partition."""

import dataclasses
import math
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_distinct

from shoptrail.functions.dates import utc_day
from shoptrail.lake import table_at_path
from shoptrail.operators.skew import repartition_by_group
from shoptrail.storage.journal import Journal
from shoptrail.storage.table import PartitionValue, Table

MAX_ROWS_PER_FILE = 1_000_000
# Partitions are compacted in batches of about this many files. This bounds the shuffle size and
# the storage needed for new files, and a restart does not repeat completed batches.
FILES_PER_STEP = 20_000

RowCounts = dict[PartitionValue, int]


def file_statistics(silver_df: DataFrame) -> DataFrame:
    """Count the rows, distinct load dates and files in each partition of a stored silver table."""
    per_file = silver_df.groupBy(
        "event_date",
        col("_metadata.file_name").alias("file"),
        utc_day("ingestion_date").alias("load_day"),
    ).count()
    return per_file.groupBy("event_date").agg(
        F.sum("count").alias("row_count"),
        count_distinct("load_day").alias("load_days"),
        count_distinct("file").alias("file_count"),
    )


def compact(
    spark: SparkSession, silver_path: str, max_rows: int = MAX_ROWS_PER_FILE
) -> Table:
    """Compact each daily partition into files of at most ``max_rows`` rows.

    Each partition ends up with fewer than twice the minimum number of files. Partitions that
    already meet both limits are skipped. New files are staged, and row counts are validated
    both before and after the existing files are replaced.
    """
    silver = table_at_path("silver", silver_path)
    Journal.open(spark, silver)
    days_to_compact = _find_days_to_compact(silver.read(spark), max_rows)
    for row_counts in _batch_partitions(days_to_compact, FILES_PER_STEP * max_rows):
        layout = _CompactionLayout(
            **dataclasses.asdict(silver), row_counts=row_counts, max_rows=max_rows
        )
        batch_df = silver.read_partitions(spark, row_counts)
        Journal.open(spark, layout).replace(
            f"compaction-{uuid4().hex}", batch_df, check=layout.verify
        )
        layout.verify(silver.read_partitions(spark, row_counts))
    return silver


def _find_days_to_compact(silver_df: DataFrame, max_rows: int) -> RowCounts:
    """Return row counts for partitions with too many or oversized files. Reads no data columns."""
    per_file = silver_df.groupBy("event_date", "_metadata.file_name").count()
    per_day = per_file.groupBy("event_date").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("files"),
        F.max("count").alias("largest"),
    )
    has_too_many_files = col("files") >= 2 * ceil(col("rows") / max_rows)
    days_to_compact = per_day.filter(has_too_many_files | (col("largest") > max_rows))
    return dict(days_to_compact.selectExpr("string(event_date)", "rows").collect())


def _batch_partitions(
    row_counts: RowCounts, rows_per_batch: int
) -> Iterator[RowCounts]:
    batch, batch_row_count = {}, 0
    for day, row_count in row_counts.items():
        if batch and batch_row_count + row_count > rows_per_batch:
            yield batch
            batch, batch_row_count = {}, 0
        batch[day] = row_count
        batch_row_count += row_count
    if batch:
        yield batch


@dataclasses.dataclass(frozen=True, kw_only=True)
class _CompactionLayout(Table):
    """Write layout for a batch of silver partitions, with one task per required file.

    Each task writes at most one partially filled file, so a partition gets fewer than twice
    the minimum number of files.
    """

    row_counts: RowCounts
    max_rows: int

    def verify(self, df: DataFrame) -> None:
        """Raise if the per-partition row counts of ``df`` differ from the original counts."""
        actual_counts = (
            df.groupBy("event_date").count().selectExpr("string(event_date)", "count")
        )
        if dict(actual_counts.collect()) != self.row_counts:
            raise RuntimeError(
                f"compaction of {self.path} would not keep the same rows"
            )

    def arrange(self, df: DataFrame) -> DataFrame:
        file_counts = {
            day: math.ceil(count / self.max_rows)
            for day, count in self.row_counts.items()
        }
        return repartition_by_group(df, "event_date", file_counts)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return super().writer(df).option("maxRecordsPerFile", self.max_rows)
