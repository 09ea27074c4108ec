"""Ingest staged CSV files, with strict header validation or by mapping columns by name.

A header repeated later in a file is treated as data. To avoid depending on line order, all lines
matching a file's header are filtered out and counted, then all but one are added back.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    when,
)

from shoptrail.bronze.records import (
    is_standard_header,
    parse_records,
    with_ingestion_date,
)
from shoptrail.bronze.report import (
    ACCEPTED,
    BAD_HEADER,
    REMAPPED,
    Report,
    resolve_report_path,
)
from shoptrail.functions.csv_text import parse_header_names
from shoptrail.lake import table_at_path
from shoptrail.schemas import EVENT_COLUMNS, RAW_EVENTS
from shoptrail.sources.staging import file_name, scan_staging_folder, staged_lines
from shoptrail.storage.table import Table

HEADER_REPORT_SCHEMA = (
    "file_path string, file_name string, status string, header array<string>,"
    " missing_columns array<string>, unknown_columns array<string>, first_line string,"
    " standard_headers bigint"
)


def validate_headers(staged: DataFrame, otherwise: str = BAD_HEADER) -> DataFrame:
    """Return one row per file, listing its header's missing and unknown columns.

    The status is ``accepted`` for the standard header, and ``otherwise`` for any other.
    ``standard_headers`` counts occurrences of the standard header anywhere in the file.
    """
    expected = lit(list(EVENT_COLUMNS))
    files = (
        staged_lines(staged)
        .withColumn("is_standard", _is_standard_header())
        .filter("position IS NOT NULL OR is_standard")
        .groupBy("file_path")
        .agg(
            min_by("line", "position").alias("first_line"),
            count_if("is_standard").alias("standard_headers"),
        )
        .withColumn("header", expr(parse_header_names("first_line")))
    )
    return files.select(
        "file_path",
        file_name(),
        when(col("header") == expected, ACCEPTED).otherwise(otherwise).alias("status"),
        "header",
        array_except(expected, "header").alias("missing_columns"),
        array_except("header", expected).alias("unknown_columns"),
        "first_line",
        "standard_headers",
    )


def parse_accepted_events(staged: DataFrame, report: Report) -> DataFrame:
    """Parse raw events from the files accepted by :func:`validate_headers`."""
    lines = staged_lines(staged).drop("position").filter(~_is_standard_header())
    data_lines = lines.join(report.files(BAD_HEADER), "file_path", "anti")
    return parse_records(data_lines.union(_repeated_standard_headers(report)))


def parse_events_by_header(staged: DataFrame, report: Report) -> DataFrame:
    """Parse raw events from all files, mapping each column to the first field with that name."""
    remapped_files = report.files(REMAPPED)
    lines = staged_lines(staged).join(remapped_files, "file_path", "left")
    is_remapped_header = col("line") == col("first_line")
    header_counts = (
        lines.filter(is_remapped_header).groupBy("file_path", "first_line").count()
    )
    data_lines = (
        lines.filter(~coalesce(is_remapped_header, _is_standard_header()))
        .select("file_path", "line")
        .union(_repeated_standard_headers(report))
        .union(_repeated_header_lines(header_counts, "count"))
    )
    field_indexes = array(
        *[array_position("header", name) - 1 for name in EVENT_COLUMNS]
    )
    mappings = remapped_files.select(
        "file_path", field_indexes.cast("array<int>").alias("at")
    )
    mapped_lines = data_lines.join(mappings, "file_path", "left").select(
        "*", file_name()
    )
    positions = coalesce("at", lit(list(range(len(EVENT_COLUMNS)))))
    return parse_records(mapped_lines, keep=("file_name",), positions=positions)


def _is_standard_header() -> Column:
    # Check the suffix first to avoid parsing data lines twice.
    last_column = EVENT_COLUMNS[-1]
    line = col("line")
    return (
        line.endswith(last_column) | line.endswith(f'{last_column}"')
    ) & is_standard_header("line")


def _repeated_standard_headers(report: Report) -> DataFrame:
    return _repeated_header_lines(
        report.rows.filter(col("status") == ACCEPTED), "standard_headers"
    )


def _repeated_header_lines(files: DataFrame, count_col: str) -> DataFrame:
    """Return n - 1 copies of each file's header line, where n is the value of ``count_col``."""
    copies = array_repeat(lit(True), (col(count_col) - 1).cast("int"))
    return files.select("*", explode(copies)).selectExpr(
        "file_path", "first_line AS line"
    )


def ingest_csv(
    spark: SparkSession,
    staging_folder: str,
    bronze_path: str,
    report_path: str | None = None,
    loaded_at: datetime | None = None,
) -> Table:
    """Overwrite bronze with the staged files that have the standard header; report on all files."""
    staged = scan_staging_folder(spark, staging_folder)
    report = Report.store(
        validate_headers(staged), resolve_report_path(bronze_path, report_path)
    )
    events = with_ingestion_date(parse_accepted_events(staged, report), loaded_at)
    return table_at_path("bronze", bronze_path).overwrite(events)


def ingest_csv_by_header(
    spark: SparkSession,
    staging_folder: str,
    output_path: str,
    report_path: str | None = None,
) -> Table:
    """Overwrite ``output_path`` with all staged files, mapping columns by header name."""
    staged = scan_staging_folder(spark, staging_folder)
    validation_results = validate_headers(staged, otherwise=REMAPPED)
    report = Report.store(
        validation_results, resolve_report_path(output_path, report_path)
    )
    output = Table(output_path, f"file_name string, {RAW_EVENTS}")
    return output.overwrite(parse_events_by_header(staged, report))
