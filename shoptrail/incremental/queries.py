"""Incremental jobs run on a dataset as three deliveries: before, during and after November 2019."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.measures import PRICE_TOTALS
from shoptrail.incremental import daily_facts, keyed_star, surrogate_keys, users
from shoptrail.incremental.deliveries import deliveries_from_boundaries
from shoptrail.sources.dataset import scratch_lake, silver_events
from shoptrail.storage.scratch import scratch_path

DELIVERIES = deliveries_from_boundaries(
    [datetime(2019, 11, 1, tzinfo=UTC), datetime(2019, 12, 1, tzinfo=UTC)]
)


def daily_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the days affected by each delivery and return the daily KPIs."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "daily_kpi")
    for delivery in DELIVERIES:
        daily_facts.refresh_daily_kpi(events, delivery, path)
    return daily_facts.daily_kpi_table(path).read(spark)


def fact_product_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery's totals into the daily product fact table and return it."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "fact_product_daily")
    for delivery in DELIVERIES:
        daily_facts.merge_product_daily(events, delivery, path)
    return daily_facts.product_daily_table(path).read(spark).drop(*PRICE_TOTALS)


def user_tables_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries and return the user facts with first-seen date and last delivery."""
    events = silver_events(spark, data_dir)
    lake = scratch_lake(spark)
    for delivery in DELIVERIES:
        users.upsert_users(events, delivery, lake)
    result = lake.table("fact_user").read(spark)
    sources = {
        "first_seen_date": lake.table("dim_users"),
        "last_delivery": users.user_ledger(lake),
    }
    for column, table in sources.items():
        lookup = table.read(spark).selectExpr("user_id AS same_user", column)
        result = result.join(lookup, result.user_id.eqNullSafe(lookup.same_user)).drop(
            "same_user"
        )
    return result


def dim_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to each delivery's new products and users and return the key map."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "surrogate_keys")
    for delivery in DELIVERIES:
        surrogate_keys.assign_keys(events, delivery, path)
    return surrogate_keys.key_map_table(path).read(spark)


def gold_keyed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the surrogate-key star schema and return the fact totals per product and user."""
    events = silver_events(spark, data_dir)
    folder = scratch_path(spark, "keyed_star")
    for delivery in DELIVERIES:
        keyed_star.update_keyed_star(events, delivery, folder)
    return keyed_star.member_totals(spark, folder)
