"""Audit type casts, quarantine unparseable rows and report on late-arriving events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from shoptrail import schemas
from shoptrail.concurrency import run_concurrently
from shoptrail.functions.dates import utc_day
from shoptrail.lake import table_at_path
from shoptrail.silver.conversion import SILVER_MAPPING, to_silver
from shoptrail.silver.mapping import ColumnMapping
from shoptrail.storage.table import Table

_TYPED_COLUMNS = [
    entry for entry in SILVER_MAPPING if entry.source_type != entry.target_type
]


def _is_unparseable(entry: ColumnMapping) -> Column:
    return col(entry.source).isNotNull() & entry.convert().isNull()


def audit_type_casts(bronze: DataFrame) -> DataFrame:
    """Count null, unparseable and parseable raw values per load date and cast column."""
    column_stats = [
        struct(
            lit(entry.source).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(col(entry.source).isNull()).alias("missing"),
            count_if(_is_unparseable(entry)).alias("unreadable"),
        )
        for entry in _TYPED_COLUMNS
    ]
    return (
        bronze.groupBy(utc_day("ingestion_date").alias("load_date"))
        .agg(array(*column_stats).alias("tallies"))
        .select("load_date", inline("tallies"))
        .selectExpr(
            "*",
            "total_rows - missing - unreadable AS readable",
            "unreadable / total_rows AS unreadable_share",
        )
    )


def failed_columns() -> Column:
    """Return a bronze row's unparseable column names, comma-separated, or an empty string."""
    failures = [when(_is_unparseable(entry), entry.source) for entry in _TYPED_COLUMNS]
    return concat_ws(",", *failures)


def quarantine_unparseable(
    bronze: DataFrame, silver_path: str, quarantine_path: str
) -> Table:
    """Write rows with unparseable values to the quarantine table, and all others to silver.

    Quarantined rows keep their raw values so they can be repaired and merged later. Returns the
    quarantine table.
    """
    flagged_df = bronze.withColumn("failed_columns", failed_columns())
    quarantine = Table(quarantine_path, f"{schemas.BRONZE}, failed_columns string")
    silver = table_at_path("silver", silver_path)
    run_concurrently(
        bronze.sparkSession,
        [
            lambda: quarantine.overwrite(flagged_df.filter("failed_columns != ''")),
            lambda: silver.overwrite(
                to_silver(flagged_df.filter("failed_columns = ''"))
            ),
        ],
    )
    return quarantine


def arrival_lags(events: DataFrame) -> DataFrame:
    """Return row counts and cumulative completeness per event date and ingestion lag in days."""
    lag_days = datediff(utc_day("ingestion_date"), "event_date").alias("lag_days")
    counts_by_lag = (
        events.filter(col("event_date").isNotNull())
        .groupBy("event_date", lag_days)
        .agg(count("*").alias("arrived_rows"))
    )
    date_window = Window.partitionBy("event_date")
    row_total = F.sum("arrived_rows")
    return counts_by_lag.withColumn(
        "complete_share",
        row_total.over(date_window.orderBy("lag_days")) / row_total.over(date_window),
    )
