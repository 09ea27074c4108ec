"""Incrementally update date-partitioned fact tables, rewriting only the dates in a delivery.

A fact table written by the batch job is migrated once and is partitioned by date from then on.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.measures import PRICE_TOTALS, sum_measures
from shoptrail.gold import facts
from shoptrail.incremental.deliveries import Delivery
from shoptrail.incremental.ledger import Ledger
from shoptrail.storage.journal import Journal
from shoptrail.storage.table import Table, null_safe_isin, partition_values


def daily_kpi_table(path: str) -> Table:
    """Return the daily KPI table, partitioned by date so each day can be overwritten separately."""
    return Table(
        path,
        f"{schemas.DAILY_KPI}, last_delivery int",
        "date_key",
        tiny_partitions=True,
    )


def product_daily_table(path: str, product: str = "product_id") -> Table:
    """Return the product-day fact table, with the exact totals used for revenue and mean price."""
    totals_ddl = ", ".join(f"{name} bigint" for name in PRICE_TOTALS)
    published_ddl = schemas.FACT_PRODUCT_DAILY.replace("product_id", product)
    return Table(path, f"{published_ddl}, last_delivery int, {totals_ddl}", "date_key")


def refresh_daily_kpi(events: DataFrame, delivery: Delivery, path: str) -> None:
    """Recompute the KPIs for every event date in ``delivery``, regardless of its age.

    Distinct user and session counts are not additive, so those dates are reread from ``events``.
    """
    table = daily_kpi_table(path)
    ledger = Ledger(table, facts.daily_kpi, ["date_key"], published=table)
    if ledger.prepare(events, delivery):
        affected_dates = partition_values(delivery.rows(events), "event_date")
        affected_events = delivery.received_so_far(events).filter(
            null_safe_isin("event_date", affected_dates)
        )
        journal = Journal.open(events.sparkSession, table)
        journal.replace(delivery.change_id, ledger.rows_of(affected_events, delivery))


def merge_product_daily(events: DataFrame, delivery: Delivery, path: str) -> None:
    """Add a delivery's product-day totals to the stored totals without rereading earlier events."""
    table = product_daily_table(path)
    ledger = Ledger(table, product_days, ["product_id", "date_key"], published=table)
    ledger.add(events, delivery, partial(add_up_product_days, keys=ledger.keys))


def product_days(events: DataFrame) -> DataFrame:
    """Aggregate events into product-day fact rows, keeping the exact totals."""
    return facts.with_revenue_and_price(facts.product_day_totals(events))


def add_up_product_days(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the exact totals per key, then recompute revenue and mean price from the sums."""
    last_delivery = F.max("last_delivery").alias("last_delivery")
    return facts.with_revenue_and_price(
        rows.groupBy(*keys).agg(*sum_measures(*facts.PRODUCT_DAY_TOTALS), last_delivery)
    )
