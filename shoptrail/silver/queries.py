"""Entry points that run the silver jobs on a dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.dates import Period
from shoptrail.lake import table_at_path
from shoptrail.silver import cleaning, conversion, health, loads, quality
from shoptrail.silver.mapping import apply_mapping
from shoptrail.sources.dataset import register_input_table, bronze_events, silver_events
from shoptrail.storage.scratch import scratch_path

# Maps a subset of bronze columns to the activity log schema.
ACTIVITY_LOG_MAPPING = (
    ("event_time", "string", "occurred_at", "timestamp"),
    ("event_type", "string", "activity", "string"),
    ("user_id", "string", "shopper_id", "bigint"),
    ("price", "string", "amount", "decimal(10,2)"),
    ("ingestion_date", "timestamp", "loaded_at", "timestamp"),
)

BACKFILL_PERIOD = Period(date(2019, 11, 1), date(2019, 11, 8))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table from bronze, partitioned by event date."""
    bronze_view = register_input_table(bronze_events(spark, data_dir))
    return conversion.build_silver(
        spark, bronze_view, scratch_path(spark, "silver")
    ).read(spark)


def typed_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and cast five bronze columns to produce an activity log."""
    return apply_mapping(bronze_events(spark, data_dir), ACTIVITY_LOG_MAPPING)


def silver_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with each event's four category levels, for drill-down."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "silver_levels")
    return conversion.write_with_category_levels(events, path).read(spark)


def silver_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with standardized event type, category and brand values."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "silver_standardized")
    return cleaning.write_standardized(events, path).read(spark)


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event volume, invalid row counts and data quality alerts."""
    return health.feed_health(silver_events(spark, data_dir))


def bronze_typing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable raw values per load date and cast column."""
    return quality.audit_type_casts(bronze_events(spark, data_dir))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable bronze rows and return them with their failed column names."""
    quarantine = quality.quarantine_unparseable(
        bronze_events(spark, data_dir),
        scratch_path(spark, "silver"),
        scratch_path(spark, "quarantine"),
    )
    return quarantine.read(spark)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per event date, to show when each day's metrics stabilize."""
    return quality.arrival_lags(silver_events(spark, data_dir))


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated silver events, keeping each event's earliest ingestion date."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "silver_unique")
    return loads.write_deduplicated(events, path).read(spark)


def silver_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze delivery into silver, skipping events that already exist."""
    silver_path = _write_silver(spark, data_dir)
    return loads.merge_delivery(bronze_events(spark, data_dir), silver_path).read(spark)


def silver_backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from bronze for the first week of November 2019."""
    bronze = bronze_events(spark, data_dir)
    silver_path = _write_silver(spark, data_dir)
    return loads.backfill_days(bronze, silver_path, BACKFILL_PERIOD).read(spark)


def _write_silver(spark: SparkSession, data_dir: str) -> str:
    silver = table_at_path("silver", scratch_path(spark, "silver"))
    return silver.overwrite(silver_events(spark, data_dir)).path
