"""Fact tables of the star schema. Duplicates and events with null dates or keys are all counted.

Each fact is built in two steps: aggregate additive totals, then derive the output columns. This
lets the incremental and streaming jobs merge totals and still publish the same schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff

from shoptrail.functions import dates, measures
from shoptrail.functions.measures import (
    FUNNEL_COUNTS,
    PRICE_TOTALS,
    cents_to_decimal,
    totals,
)
from shoptrail.operators.calendar import latest_day

KPI_TOTALS = ("total_events", "views", "purchases", *PRICE_TOTALS)
PRODUCT_DAY_TOTALS = ("total_events", *FUNNEL_COUNTS, *PRICE_TOTALS)
USER_TOTALS = ("total_events", "purchases", "revenue_cents")


def audience_counts() -> list[Column]:
    """Count distinct users and sessions exactly. Spark shuffles these by value, not by group."""
    return [
        count_distinct("user_id").alias("unique_users"),
        count_distinct("user_session").alias("total_sessions"),
    ]


def daily_kpi(events: DataFrame) -> DataFrame:
    """Compute daily traffic, users, sessions, revenue, mean price and conversion rate."""
    daily_totals = events.groupBy("event_date").agg(
        *totals(*KPI_TOTALS), *audience_counts()
    )
    return daily_kpi_from_totals(daily_totals)


def daily_kpi_from_totals(daily_totals: DataFrame) -> DataFrame:
    """Derive the daily KPIs from daily totals and distinct user and session counts."""
    return daily_totals.select(
        dates.date_key(),
        "total_events",
        "unique_users",
        "total_sessions",
        "views",
        "purchases",
        cents_to_decimal("revenue_cents").alias("total_revenue"),
        measures.average_price(),
        measures.conversion_rate(),
    )


def product_day_totals(events: DataFrame) -> DataFrame:
    """Compute additive totals per ``product_id`` and ``date_key``."""
    daily_totals = events.groupBy("product_id", "event_date").agg(
        *totals(*PRODUCT_DAY_TOTALS)
    )
    return daily_totals.select("product_id", dates.date_key(), *PRODUCT_DAY_TOTALS)


def with_revenue_and_price(df: DataFrame) -> DataFrame:
    """Add ``total_revenue`` and ``avg_price``, derived from the ``PRICE_TOTALS`` columns."""
    revenue = cents_to_decimal("revenue_cents").alias("total_revenue")
    return df.select("*", revenue, measures.average_price())


def fact_product_daily(events: DataFrame) -> DataFrame:
    """Compute funnel counts, revenue and mean price per product and day."""
    return with_revenue_and_price(product_day_totals(events)).drop(*PRICE_TOTALS)


def user_totals(events: DataFrame) -> DataFrame:
    """Compute the per-user lifetime totals shared by ``dim_users`` and ``fact_user``."""
    return events.groupBy("user_id").agg(
        *totals(*USER_TOTALS),
        count_distinct("event_date").alias("active_days"),
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_event_date"),
    )


def fact_user(events: DataFrame) -> DataFrame:
    """Compute each user's lifetime activity, spend and recency as of the table's latest date."""
    return fact_user_from_totals(user_totals(events), as_of=latest_day(events))


def fact_user_from_totals(totals_df: DataFrame, as_of: Column) -> DataFrame:
    """Build the user fact from per-user totals, with recency relative to the ``as_of`` date."""
    return totals_df.select(
        "user_id",
        "total_events",
        "active_days",
        "purchases",
        cents_to_decimal("revenue_cents").alias("total_spent"),
        "last_event_date",
        datediff(as_of, "last_event_date").alias("recency_days"),
    )


def fact_hourly_traffic(events: DataFrame) -> DataFrame:
    """Compute event and funnel counts per day and UTC hour. Also supports streaming input."""
    count_cols = ("total_events", *FUNNEL_COUNTS)
    by_hour = events.groupBy("event_date", dates.utc_hour("event_time").alias("hour"))
    return by_hour.agg(*totals(*count_cols)).select(
        dates.date_key(), "hour", *count_cols
    )


def fact_session(events: DataFrame) -> DataFrame:
    """Compute duration, distinct products, funnel counts and revenue per session token.

    A session that spans multiple days or users still produces one row.
    """
    sessions = (
        events.filter(col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            count_distinct("user_id").alias("unique_users"),
            count_distinct("product_id").alias("distinct_products"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            dates.seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "duration_seconds"
            ),
            *totals("total_events", *FUNNEL_COUNTS, "revenue_cents"),
        )
    )
    revenue = measures.cents_to_decimal_or_zero("revenue_cents")
    return sessions.withColumn("revenue", revenue).drop("revenue_cents")
