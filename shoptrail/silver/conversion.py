"""Convert raw bronze events to the typed silver schema."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.functions.categories import category_levels
from shoptrail.functions.dates import utc_day
from shoptrail.lake import table_at_path
from shoptrail.silver.mapping import ColumnMapping, apply_mapping
from shoptrail.sources.events import read_bronze
from shoptrail.storage.table import Table

# Maps each bronze column to its silver type. Prices are cast directly from string to decimal:
# going through a 32-bit float would lose cents on values above 131,072.
SILVER_MAPPING = (
    ColumnMapping("event_time", "string", "event_time", "timestamp"),
    ColumnMapping("event_type", "string", "event_type", "string"),
    ColumnMapping("product_id", "string", "product_id", "bigint"),
    ColumnMapping("category_id", "string", "category_id", "bigint"),
    ColumnMapping("category_code", "string", "category_code", "string"),
    ColumnMapping("brand", "string", "brand", "string"),
    ColumnMapping("price", "string", "price", "decimal(10,2)"),
    ColumnMapping("user_id", "string", "user_id", "bigint"),
    ColumnMapping("user_session", "string", "user_session", "string"),
    ColumnMapping("ingestion_date", "timestamp", "ingestion_date", "timestamp"),
)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Cast batch or streaming bronze rows and add ``event_date``. Unparseable values become null."""
    return apply_mapping(bronze, SILVER_MAPPING).withColumn(
        "event_date", utc_day("event_time")
    )


def build_silver(spark: SparkSession, bronze: str, silver_path: str) -> Table:
    """Overwrite silver from ``bronze``, which is a table name or a path."""
    return table_at_path("silver", silver_path).overwrite(
        to_silver(read_bronze(spark, bronze))
    )


def write_with_category_levels(events: DataFrame, path: str) -> Table:
    """Overwrite ``path`` with the events and their four category levels, partitioned by day."""
    enriched_table = Table(
        path, f"{schemas.SILVER}, {schemas.CATEGORY_LEVELS}", "event_date"
    )
    return enriched_table.overwrite(events.select("*", *category_levels()))
