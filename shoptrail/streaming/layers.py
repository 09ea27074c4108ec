"""Append-only event streams: staged files to bronze, bronze to silver, and deduplication.

They append through the table's journal rather than Spark's file sink, whose metadata log
would prevent the table from being compacted, backfilled or published later.
"""

import json
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schemas
from shoptrail.bronze import from_csv
from shoptrail.bronze.records import with_ingestion_date
from shoptrail.bronze.report import Report, resolve_report_path
from shoptrail.lake import table_at_path
from shoptrail.silver.conversion import to_silver
from shoptrail.silver.loads import find_new_events
from shoptrail.sources.listing import InputFile, list_skipped_files
from shoptrail.sources.staging import scan_skipped_files, scan_staged_text
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.journal import append_once
from shoptrail.storage.scratch import cached
from shoptrail.storage.table import Table, partition_values
from shoptrail.streaming.run import BatchHandler, Stream


def stream_csv_to_bronze(
    spark: SparkSession,
    stream: Stream,
    bronze_path: str,
    report_path: str | None = None,
) -> StreamingQuery:
    """Append new CSV files with a valid header to bronze and report each file's validation result.

    Spark's file source skips empty and hidden files, so these are loaded separately at startup
    and after each micro-batch.
    """
    bronze_table = table_at_path("bronze", bronze_path)
    report_table = Table(
        resolve_report_path(bronze_path, report_path), from_csv.HEADER_REPORT_SCHEMA
    )

    def load(change_id: str, staged_df: DataFrame) -> None:
        with cached(from_csv.validate_headers(staged_df)) as validation_df:
            append_once(report_table, change_id, validation_df)
            events_df = from_csv.parse_accepted_events(
                staged_df, Report(validation_df, report_table.path)
            )
            append_once(bronze_table, change_id, with_ingestion_date(events_df))

    def load_batch(change_id: str, staged_df: DataFrame) -> None:
        load(change_id, staged_df)
        skipped_file_loader.catch_up()

    skipped_file_loader = _SkippedFileLoader(spark, stream, load)
    skipped_file_loader.resume()
    return stream.for_each_batch(
        scan_staged_text(stream.reader(spark), stream.source), load_batch
    )


class _SkippedFileLoader:
    """Loads CSV files skipped by Spark's file source exactly once, in separate batches.

    Like Spark's micro-batches, each batch is logged in the checkpoint before it is loaded.
    """

    def __init__(self, spark: SparkSession, stream: Stream, load: BatchHandler) -> None:
        self._spark = spark
        self._source = stream.source
        self._load = load
        self._files = HadoopFiles(spark, stream.checkpoint)
        self._notes = f"{stream.checkpoint}/skipped"
        self._batches: list[dict] = []

    def resume(self) -> None:
        while batch_json := self._files.read_text(
            f"{self._notes}/{len(self._batches)}"
        ):
            self._batches.append(json.loads(batch_json))
        if self._batches:
            self._load_latest()
        self.catch_up()

    def catch_up(self) -> None:
        seen_paths = {
            location for batch in self._batches for location, _ in batch["files"]
        }
        skipped_files = list_skipped_files(self._spark, self._source, ".csv")
        if new_files := [
            file for file in skipped_files if file.location not in seen_paths
        ]:
            batch = {"change_id": f"skipped-{uuid4().hex}", "files": new_files}
            self._files.create_text(
                f"{self._notes}/{len(self._batches)}", json.dumps(batch)
            )
            self._batches.append(batch)
            self._load_latest()

    def _load_latest(self) -> None:
        batch = self._batches[-1]
        files = [InputFile(*file) for file in batch["files"]]
        self._load(batch["change_id"], scan_skipped_files(self._spark, files))


def stream_bronze_to_silver(
    spark: SparkSession, stream: Stream, path: str
) -> StreamingQuery:
    """Cast incoming bronze events to the silver schema and append them to their date partitions."""
    events_df = to_silver(stream.read(spark, "bronze"))
    return stream.for_each_batch(
        events_df, partial(append_once, table_at_path("silver", path))
    )


def deduplicated_events_table(path: str) -> Table:
    """Return the deduplicated silver table. It omits ingestion time, which varies by duplicate."""
    return Table(path, f"{schemas.TYPED_EVENTS}, event_date date", "event_date")


def stream_unique_events(
    spark: SparkSession, stream: Stream, path: str
) -> StreamingQuery:
    """Append the first occurrence of each event, dropping duplicates however late they arrive.

    Batches are deduplicated against the target table itself, so replays are idempotent.
    """
    table = deduplicated_events_table(path)

    def append_new_events(_: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            event_dates = partition_values(batch_df, "event_date")
            existing_df = table.read_partitions(batch_df.sparkSession, event_dates)
            table.append(
                find_new_events(batch_df, existing_df, identity=batch_df.columns)
            )

    events_df = stream.read(spark, "silver").drop("ingestion_date")
    return stream.for_each_batch(events_df, append_new_events)
