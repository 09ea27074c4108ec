"""Run the gold jobs on a dataset. Each table is written and then read back from storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.gold import reports, star
from shoptrail.lake import Lake
from shoptrail.operators.calendar import day_bounds
from shoptrail.sources.dataset import register_input_table, scratch_lake, silver_events


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema and return each table's row count, event total and revenue."""
    lake = scratch_lake(spark)
    star.build_star(spark, register_input_table(silver_events(spark, data_dir)), lake)
    gold_tables = {name: lake.table(name).read(spark) for name in star.STAR_TABLES}
    totals = star.control_totals(gold_tables)
    return totals.select("table_name", "row_count", "event_total", "revenue_total")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last dates in silver, used for the calendar range and recency."""
    return day_bounds(silver_events(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering silver's date range without gaps."""
    return _build_and_read_table(spark, data_dir, "dim_date")


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension, with each path split into four drill-down levels."""
    return _build_and_read_table(spark, data_dir, "dim_categories")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct products in the events."""
    return _build_and_read_table(spark, data_dir, "dim_products")


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct brands in the events."""
    return _build_and_read_table(spark, data_dir, "dim_brands")


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-seen date and lifetime revenue, stored by descending revenue."""
    return _build_and_read_table(spark, data_dir, "dim_users")


def dim_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current category path, levels and brand."""
    return _build_and_read_table(spark, data_dir, "dim_product_attributes")


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's category, brand and price."""
    return _build_and_read_table(spark, data_dir, "dim_product_history")


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic, users, sessions, revenue and conversion rate."""
    return _build_and_read_table(spark, data_dir, "daily_kpi")


def fact_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts, revenue and mean price per product and day."""
    return _build_and_read_table(spark, data_dir, "fact_product_daily")


def fact_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime activity, spend and recency."""
    return _build_and_read_table(spark, data_dir, "fact_user")


def fact_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event and funnel counts, stored in daily partitions."""
    return _build_and_read_table(spark, data_dir, "fact_hourly_traffic")


def fact_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration, distinct products, funnel counts and revenue."""
    return _build_and_read_table(spark, data_dir, "fact_session")


def report_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue trend, answered from the published star schema."""
    return reports.daily_revenue(
        spark, _publish_tables(spark, data_dir, reports.DAILY_REVENUE_TABLES)
    )


def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published star schema for the five most viewed top-level categories."""
    return reports.top_categories(
        spark, _publish_tables(spark, data_dir, reports.TOP_CATEGORIES_TABLES)
    )


def _build_and_read_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return star.build_table(
        table_name, silver_events(spark, data_dir), scratch_lake(spark)
    ).read(spark)


def _publish_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> Lake:
    lake = scratch_lake(spark)
    star.build_tables(table_names, silver_events(spark, data_dir), lake)
    lake.publish(spark, table_names)
    return lake
