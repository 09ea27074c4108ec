"""Incremental loading of a bronze delivery into silver, the star schema and the feature tables.

Every step is idempotent: it either applies a delivery exactly once or recomputes from silver. To
recover from an interrupted run, apply the same delivery again.
"""

import dataclasses
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.concurrency import run_concurrently
from shoptrail.features.store import LABELLED_TABLES, Study, build_labelled_features
from shoptrail.functions.dates import date_from_key
from shoptrail.gold import facts
from shoptrail.gold.star import BUILDERS, STAR_TABLES, build_table
from shoptrail.incremental import daily_facts, users
from shoptrail.incremental.deliveries import Delivery
from shoptrail.lake import Lake
from shoptrail.silver.conversion import to_silver
from shoptrail.storage.journal import Journal
from shoptrail.storage.scratch import materialized
from shoptrail.storage.table import Table, partition_values

INCREMENTAL_TABLES = ("silver", *STAR_TABLES, *LABELLED_TABLES)

# Append-only dimensions.
_DISTINCT_VALUE_DIMENSIONS = ("dim_categories", "dim_products", "dim_brands")


def apply_bronze_delivery(
    bronze: DataFrame, delivery: Delivery, lake: Lake, study: Study = Study()
) -> None:
    """Update all :data:`INCREMENTAL_TABLES` with the delivery's rows and publish them.

    The lake may have been built by the batch jobs or by earlier deliveries. The first delivery
    after a batch build scans all of silver once to initialise the ledgers. Later ones read only the
    affected days, plus the days the features depend on if any of those is affected. Additional gold
    tables, such as the product attributes, are left to the batch job.
    """
    spark = bronze.sparkSession
    silver = lake.table("silver")
    with materialized(to_silver(delivery.rows(bronze)), "delivery") as new_events:
        delivery = dataclasses.replace(
            delivery, days=partition_values(new_events, "event_date")
        )
        _append_to_silver(new_events, delivery, silver)
        events = silver.read(spark)

        def refresh_kpi_and_dates() -> None:
            daily_facts.refresh_daily_kpi(events, delivery, lake.path("daily_kpi"))
            build_table(
                "dim_date",
                lake.table("daily_kpi").read(spark).select(date_from_key()),
                lake,
            )

        def refresh_hourly_traffic() -> None:
            hourly = facts.fact_hourly_traffic(
                silver.read_partitions(spark, delivery.days)
            )
            lake.table("fact_hourly_traffic").overwrite_partitions(hourly)

        def merge_product_facts() -> None:
            daily_facts.merge_product_daily(
                events, delivery, lake.path("fact_product_daily")
            )

        def append_new_members(name: str) -> None:
            new_members = BUILDERS[name](new_events).subtract(
                lake.table(name).read_or_empty(spark)
            )
            lake.table(name).append(new_members.hint("rebalance"))

        steps = [
            partial(users.upsert_users, events, delivery, lake),
            merge_product_facts,
            refresh_kpi_and_dates,
            refresh_hourly_traffic,
        ]
        steps += [
            partial(append_new_members, name) for name in _DISTINCT_VALUE_DIMENSIONS
        ]
        if study.depends_on(delivery.days) or not all(
            lake.has(spark, n) for n in LABELLED_TABLES
        ):
            steps.append(partial(build_labelled_features, events, lake, study))
        run_concurrently(spark, steps)
    lake.publish(spark, INCREMENTAL_TABLES)


def _append_to_silver(new_events: DataFrame, delivery: Delivery, silver: Table) -> None:
    """Append the events unless this job or a batch build has already written them."""
    spark = new_events.sparkSession
    journal = Journal.open(spark, silver)
    if journal.has_applied(delivery.change_id):
        return
    existing_count = delivery.rows(silver.read_partitions(spark, delivery.days)).count()
    if not existing_count:
        journal.append(delivery.change_id, new_events)
    elif existing_count != new_events.count():
        raise ValueError(
            f"{silver.path} already holds other rows from the delivery's load times"
        )
