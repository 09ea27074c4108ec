"""Incrementally maintained star schema with surrogate keys.

The product and user dimensions store a ``surrogate_key`` alongside their natural id, and the two
fact tables store it instead of that id. Events with a null id map to the member with key 0.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from shoptrail import schemas
from shoptrail.concurrency import run_concurrently
from shoptrail.functions.categories import category_levels
from shoptrail.gold.dimensions import PRODUCT_ATTRIBUTES, latest_state
from shoptrail.incremental import daily_facts, surrogate_keys, users
from shoptrail.incremental.deliveries import Delivery
from shoptrail.incremental.ledger import Ledger
from shoptrail.lake import Lake
from shoptrail.storage.buckets import BUCKET, bucket_id
from shoptrail.storage.table import Table

SURROGATE_KEY = "surrogate_key"

_MEMBER_SCHEMA = f"{SURROGATE_KEY} bigint, first_delivery int"
_SCHEMAS = {
    "dim_product_attributes": f"{_MEMBER_SCHEMA}, {schemas.DIM_PRODUCT_ATTRIBUTES}",
    "dim_users": f"{_MEMBER_SCHEMA}, {schemas.DIM_USERS}",
    "fact_user": schemas.FACT_USER.replace("user_id", SURROGATE_KEY),
}
_PRODUCT_STATES_SCHEMA = f"product_id bigint, event_time timestamp, category_code string, brand string, {BUCKET} int"

# Dimension name -> (dimension table, fact table, revenue column of the fact table).
_DIMENSION_SPECS = {
    "product": ("dim_product_attributes", "fact_product_daily", "total_revenue"),
    "user": ("dim_users", "fact_user", "total_spent"),
}


def keyed_table(folder: str, name: str) -> Table:
    """Return the named dimension or fact table of the star schema in ``folder``."""
    if name == "fact_product_daily":
        return daily_facts.product_daily_table(f"{folder}/{name}", SURROGATE_KEY)
    return Table(f"{folder}/{name}", _SCHEMAS[name])


def key_map(folder: str) -> Table:
    return surrogate_keys.key_map_table(f"{folder}/surrogate_keys")


def update_keyed_star(events: DataFrame, delivery: Delivery, folder: str) -> None:
    """Assign keys to new products and users, then merge the delivery into all four tables.

    ``folder`` must be dedicated to this star schema. Earlier events are not reprocessed.
    """
    spark = events.sparkSession
    surrogate_keys.assign_keys(
        events, delivery, key_map(folder).path, with_null_member=True
    )
    key_map_df = key_map(folder).read(spark)

    def join_keys(df: DataFrame, dimension: str) -> DataFrame:
        dimension_keys = key_map_df.filter(col("dimension") == dimension).drop(
            "dimension"
        )
        return df.join(dimension_keys, expr(f"natural_id <=> {dimension}_id")).drop(
            "natural_id"
        )

    def aggregate_daily(event_batch: DataFrame) -> DataFrame:
        totals = join_keys(daily_facts.product_days(event_batch), "product")
        return totals.drop("product_id", "first_delivery")

    def update_product_dimension() -> None:
        latest_products = _latest_product_states(events, delivery, folder)
        dimension_df = join_keys(
            latest_products.select("*", *category_levels()), "product"
        )
        keyed_table(folder, "dim_product_attributes").overwrite(dimension_df)

    def update_users() -> None:
        ledger = users.user_ledger(Lake(folder))
        for name, df in users.merge_user_tables(events, delivery, ledger).items():
            keyed_table(folder, name).overwrite(join_keys(df, "user"))

    # Run this first: it raises if the events lack the history to backfill a missed delivery.
    fact = keyed_table(folder, "fact_product_daily")
    product_ledger = Ledger(
        fact, aggregate_daily, [SURROGATE_KEY, "date_key"], published=fact
    )
    merge_totals = partial(daily_facts.add_up_product_days, keys=product_ledger.keys)
    product_ledger.add(events, delivery, merge_totals)
    run_concurrently(spark, [update_product_dimension, update_users])


def rebuild_keyed_star(events: DataFrame, folder: str) -> None:
    """Fully rebuild all four tables from ``events``, preserving existing surrogate keys."""
    ledgers = keyed_table(folder, "fact_product_daily"), users.user_ledger(Lake(folder))
    for table in (*ledgers, _product_states_table(folder)):
        table.empty(events.sparkSession)
    update_keyed_star(events, Delivery(0), folder)


def member_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact row count, event count and revenue for each member of both dimensions."""

    def aggregate_dimension(dimension: str) -> DataFrame:
        dim_name, fact_name, revenue_col = _DIMENSION_SPECS[dimension]
        totals = (
            keyed_table(folder, fact_name)
            .read(spark)
            .groupBy(SURROGATE_KEY)
            .agg(
                count("*").alias("fact_rows"),
                F.sum("total_events").alias("total_events"),
                coalesce(F.sum(revenue_col), lit(0))
                .cast("decimal(32,2)")
                .alias("revenue"),
            )
        )
        id_cols = lit(dimension).alias("dimension"), col(f"{dimension}_id").alias(
            "natural_id"
        )
        joined = (
            keyed_table(folder, dim_name)
            .read(spark)
            .join(totals, SURROGATE_KEY, "left")
        )
        return joined.select(
            *id_cols, SURROGATE_KEY, "first_delivery", *totals.columns[1:]
        )

    return reduce(DataFrame.union, map(aggregate_dimension, _DIMENSION_SPECS))


def _product_states_table(folder: str) -> Table:
    return Table(f"{folder}/product_ledger", _PRODUCT_STATES_SCHEMA, BUCKET)


def _latest_product_states(
    events: DataFrame, delivery: Delivery, folder: str
) -> DataFrame:
    """Upsert and return each product's latest attributes. A null id gets null attributes."""
    spark = events.sparkSession
    table = _product_states_table(folder)
    get_latest = partial(
        latest_state, keys=["product_id", BUCKET], attributes=PRODUCT_ATTRIBUTES
    )

    def summarize(event_batch: DataFrame) -> DataFrame:
        has_id = isnotnull("product_id")
        attribute_cols = {name: when(has_id, col(name)) for name in PRODUCT_ATTRIBUTES}
        bucket = bucket_id(spark, table, "product_id")
        return get_latest(event_batch.withColumns({**attribute_cols, BUCKET: bucket}))

    Ledger(table, summarize, ["product_id"]).add(events, delivery, get_latest)
    return table.read(spark)
