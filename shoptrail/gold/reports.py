"""Reports and reconciliation checks built on the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, explode, expr, lit, when

from shoptrail.functions.dates import date_key
from shoptrail.functions.measures import totals
from shoptrail.lake import Lake

DAILY_REVENUE_TABLES = ("fact_product_daily", "dim_date")
TOP_CATEGORIES_TABLES = ("fact_product_daily", "dim_product_attributes")
DAILY_FACT_TABLES = ("daily_kpi", "fact_product_daily", "fact_hourly_traffic")


def daily_revenue(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return revenue for each day with events, ordered by date, from the published tables."""
    fact_df, dates_df = (
        lake.read_published(spark, name) for name in DAILY_REVENUE_TABLES
    )
    revenue_by_day = fact_df.groupBy("date_key").agg(
        F.sum("total_revenue").alias("revenue")
    )
    return (
        revenue_by_day.join(dates_df, "date_key")
        .select("event_date", "revenue")
        .orderBy("event_date")
    )


def top_categories(spark: SparkSession, lake: Lake, count: int = 5) -> DataFrame:
    """Return the most viewed top-level categories, using each product's current category."""
    fact_df, products_df = (
        lake.read_published(spark, name) for name in TOP_CATEGORIES_TABLES
    )
    views_by_product = fact_df.groupBy("product_id").agg(F.sum("views").alias("views"))
    return (
        views_by_product.join(products_df, "product_id")
        .groupBy("category_level_1")
        .agg(F.sum("views").alias("total_views"))
        .orderBy(desc("total_views"), asc_nulls_last("category_level_1"))
        .limit(count)
    )


def reconcile(events: DataFrame, lake: Lake) -> DataFrame:
    """Reconcile each stored daily fact table against silver by date.

    ``status`` is ``missing`` if the fact table has no rows for the date, ``stale`` if its event
    or purchase counts differ from silver's, and ``ok`` otherwise.
    """
    silver_totals = (
        events.groupBy("event_date")
        .agg(*totals("total_events", "purchases"))
        .select(
            explode(lit(list(DAILY_FACT_TABLES))).alias("table_name"),
            date_key(),
            col("total_events").alias("silver_rows"),
            col("purchases").alias("silver_purchases"),
        )
    )
    gold_totals = [
        lake.table(name)
        .read(events.sparkSession)
        .groupBy(lit(name).alias("fact"), col("date_key").alias("day"))
        .agg(
            F.sum("total_events").alias("gold_events"),
            F.sum("purchases").alias("gold_purchases"),
        )
        for name in DAILY_FACT_TABLES
    ]
    status = (
        when(col("fact").isNull(), "missing")
        .when(
            expr("gold_events = silver_rows AND gold_purchases = silver_purchases"),
            "ok",
        )
        .otherwise("stale")
    )
    join_condition = expr("table_name = fact AND date_key <=> day")
    return (
        silver_totals.join(reduce(DataFrame.union, gold_totals), join_condition, "left")
        .withColumn("status", status)
        .fillna(0, ["gold_events", "gold_purchases"])
        .drop("fact", "day")
    )
