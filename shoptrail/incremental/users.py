"""Incremental upserts into the user dimension and user fact tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    collect_list,
    collect_set,
    flatten,
    size,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.measures import sum_measures, totals
from shoptrail.gold import dimensions, facts
from shoptrail.gold.facts import USER_TOTALS
from shoptrail.incremental.deliveries import Delivery
from shoptrail.incremental.ledger import Ledger
from shoptrail.lake import Lake
from shoptrail.operators.calendar import latest_day
from shoptrail.storage.buckets import BUCKET, bucket_id
from shoptrail.storage.table import Table

_LEDGER = (
    "user_id bigint, total_events bigint, purchases bigint, revenue_cents bigint,"
    f" days array<date>, last_delivery int, {BUCKET} int"
)


def user_ledger(lake: Lake) -> Table:
    """Return the state table of user totals and active days, which published tables can't supply."""
    return Table(lake.path("user_ledger"), _LEDGER, BUCKET)


def aggregate_mergeable_user_totals(events: DataFrame) -> DataFrame:
    """Aggregate totals per user and collect their distinct event dates into ``days``."""
    days = collect_set("event_date").alias("days")
    return events.groupBy("user_id").agg(*totals(*USER_TOTALS), days)


def activity_day_metrics() -> dict[str, Column]:
    """Return the user table columns derived from the ``days`` array, keyed by name."""
    return {
        "active_days": size("days").cast("bigint"),
        "first_seen_date": array_min("days"),
        "last_event_date": array_max("days"),
    }


def upsert_users(events: DataFrame, delivery: Delivery, lake: Lake) -> None:
    """Merge a delivery into the ledger, then rebuild ``dim_users`` and ``fact_user`` from it.

    Earlier events are not reprocessed. Both tables are fully overwritten, because a delivery
    changes the dimension's sort order and every recency value in the fact table.
    """
    tables = merge_user_tables(
        events, delivery, user_ledger(lake), lake.table("fact_user")
    )
    writes = [partial(lake.table(name).overwrite, df) for name, df in tables.items()]
    run_concurrently(events.sparkSession, writes)


def merge_user_tables(
    events: DataFrame, delivery: Delivery, ledger: Table, published: Table | None = None
) -> dict[str, DataFrame]:
    """Merge a delivery into a user ledger and return both user DataFrames, keyed by table name."""
    spark = events.sparkSession

    def summarize(event_batch: DataFrame) -> DataFrame:
        bucket = bucket_id(spark, ledger, "user_id")
        return aggregate_mergeable_user_totals(event_batch).withColumn(BUCKET, bucket)

    Ledger(ledger, summarize, ["user_id"], published).add(
        events, delivery, _merge_user_totals
    )
    users = ledger.read(spark).withColumns(activity_day_metrics())
    return {
        "dim_users": dimensions.dim_users_from_totals(users),
        "fact_user": facts.fact_user_from_totals(
            users, latest_day(users, "last_event_date")
        ),
    }


def _merge_user_totals(rows: DataFrame) -> DataFrame:
    # Each user has at most two rows here: one existing and one incoming.
    days = array_distinct(flatten(collect_list("days"))).alias("days")
    latest_delivery = F.max("last_delivery").alias("last_delivery")
    return rows.groupBy("user_id", BUCKET).agg(
        *sum_measures(*USER_TOTALS), days, latest_delivery
    )
