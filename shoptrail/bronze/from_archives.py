"""Ingest CSV files from zip archives into the bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    first,
    make_valid_utf8,
    row_number,
    split,
    when,
)

from shoptrail.bronze import records, report
from shoptrail.bronze.report import Report, resolve_report_path
from shoptrail.lake import table_at_path
from shoptrail.sources.archives import extract_archive_members
from shoptrail.sources.unzip import CSV_SUFFIX
from shoptrail.storage.scratch import materialized
from shoptrail.storage.table import Table


def build_archive_inventory(archives: DataFrame) -> DataFrame:
    """List each archive's members with their size and ingestion status.

    ``data_lines`` is the number of events in an accepted member. An archive with any
    corruption, even in a single member, is listed as one ``unreadable`` row. A member with
    status ``encrypted`` or ``unsupported_compression`` does not affect the others.
    """
    return _build_inventory(extract_archive_members(archives, with_text=False))


def ingest_archives(
    archives: DataFrame,
    bronze_path: str,
    report_path: str | None = None,
    loaded_at: datetime | None = None,
) -> Table:
    """Overwrite bronze with the events in ``archives``, and store their inventory as the report.

    Corruption may go undetected until an archive's last byte, so the text is first materialized
    in scratch storage. Reading it back needs no shuffle and splits large members across tasks.
    """
    with materialized(
        extract_archive_members(archives, with_text=True), "extracts"
    ) as extracted:
        inventory = Report.store(
            _build_inventory(extracted), resolve_report_path(bronze_path, report_path)
        )
        blocks = extracted.filter(
            col("is_block") & records.is_standard_header("header")
        )
        valid_blocks = blocks.join(
            inventory.files(report.UNREADABLE), "archive_key", "left_anti"
        )
        lines = split(make_valid_utf8(col("text").cast("string")), "\n")
        events = records.parse_records(
            valid_blocks.select(explode(lines).alias("line"))
        )
        return table_at_path("bronze", bronze_path).overwrite(
            records.with_ingestion_date(events, loaded_at)
        )


def _build_inventory(extracted: DataFrame) -> DataFrame:
    archive_window = Window.partitionBy("archive_key").orderBy(
        asc_nulls_first("member_name")
    )
    is_listed = first("member_name").over(archive_window).isNotNull() | (
        row_number().over(archive_window) == 1
    )
    status = (
        when(col("member_name").isNull(), report.UNREADABLE)
        .when(~col("member_name").endswith(CSV_SUFFIX), report.NOT_CSV)
        .when(col("obstacle").isNotNull(), col("obstacle"))
        .when(records.is_standard_header("header"), report.ACCEPTED)
        .otherwise(report.BAD_HEADER)
    )
    return (
        extracted.filter("NOT is_block")
        .withColumns({"status": status, "is_listed": is_listed})
        .filter("is_listed")
        .withColumn(
            "data_lines", when(col("status") == report.ACCEPTED, col("data_lines"))
        )
        .select("archive_key", "member_name", "member_bytes", "status", "data_lines")
    )
