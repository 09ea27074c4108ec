"""Parse CSV lines into raw event rows, without trimming, casting or deduplication."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit

from shoptrail.functions.csv_text import unquote_field, split_fields
from shoptrail.schemas import EVENT_COLUMNS


def is_standard_header(line_col: str) -> Column:
    """Check whether a header line lists exactly the event columns, in schema order."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in EVENT_COLUMNS)
    return col(line_col).rlike(rf"\A{header_pattern}\z")


def parse_records(
    lines: DataFrame, keep: tuple[str, ...] = (), positions: Column | None = None
) -> DataFrame:
    """Parse each non-empty ``line`` into the nine event columns, preceded by the ``keep`` columns.

    ``positions`` holds the field index of each event column, or -1 if the field is absent; by
    default, fields are read in schema order. Empty and missing fields become null, and extra
    fields are dropped.
    """
    split_lines = lines.filter("line != ''").withColumn(
        "fields", expr(split_fields("line"))
    )
    indexes = range(len(EVENT_COLUMNS))
    if positions is not None:
        split_lines = split_lines.withColumn("positions", positions)
        indexes = [f"positions[{index}]" for index in indexes]
    field_exprs = [
        f"get(fields, {index}) AS {name}" for index, name in zip(indexes, EVENT_COLUMNS)
    ]
    unquote_exprs = [f"{unquote_field(name)} AS {name}" for name in EVENT_COLUMNS]
    return split_lines.selectExpr(*keep, *field_exprs).selectExpr(*keep, *unquote_exprs)


def with_ingestion_date(
    records: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add ``ingestion_date``, set to ``loaded_at`` or, by default, the start time of the write."""
    return records.withColumn(
        "ingestion_date", lit(loaded_at) if loaded_at else current_timestamp()
    )
