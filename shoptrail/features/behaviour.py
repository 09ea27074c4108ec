"""The fifteen features that describe a user's behaviour over a period."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    expr,
    lit,
    try_divide,
)

from shoptrail.functions import dates, measures
from shoptrail.functions.dates import Period
from shoptrail.operators.calendar import fetch_latest_day

FEATURE_NAMES = (
    "total_events",
    "total_sessions",
    "active_days",
    "total_views",
    "total_carts",
    "total_purchases",
    "total_revenue",
    "avg_price",
    "distinct_categories",
    "distinct_brands",
    "recency_days",
    "session_avg_events",
    "weekend_ratio",
    "morning_ratio",
    "category_diversity",
)

# Inclusive range of UTC hours that count as morning.
MORNING_HOURS = (6, 11)

# Distinct-count features mapped to their source columns. Active days are counted separately.
DISTINCT_COUNTS = {
    "total_sessions": "user_session",
    "distinct_categories": "category_code",
    "distinct_brands": "brand",
}

_EVENT_TOTALS = ("total_events", *measures.FUNNEL_COUNTS, *measures.PRICE_TOTALS)
ADDITIVE_TOTALS = (*_EVENT_TOTALS, "weekend_events", "morning_events")


def additive_totals() -> list[Column]:
    """Return the base aggregates for the features that can be summed across days."""
    return [
        *measures.totals(*_EVENT_TOTALS),
        count_if(dates.is_weekend("event_date")).alias("weekend_events"),
        count_if(dates.utc_hour("event_time").between(*MORNING_HOURS)).alias(
            "morning_events"
        ),
    ]


def feature_columns(as_of: Column) -> list[Column]:
    """Derive features from additive totals, distinct counts, ``active_days`` and ``last_day``."""
    derived = {
        "total_views": col("views"),
        "total_carts": col("carts"),
        "total_purchases": col("purchases"),
        "total_revenue": measures.cents_to_decimal("revenue_cents"),
        "avg_price": measures.average_price(),
        "recency_days": datediff(as_of, "last_day"),
        "session_avg_events": try_divide("total_events", "total_sessions"),
        "weekend_ratio": try_divide("weekend_events", "total_events"),
        "morning_ratio": try_divide("morning_events", "total_events"),
        "category_diversity": try_divide("distinct_categories", "active_days"),
    }
    return [
        derived[name].alias(name) if name in derived else col(name)
        for name in FEATURE_NAMES
    ]


def build_user_features(
    events: DataFrame, period: Period, as_of: date | None = None
) -> DataFrame:
    """Build one feature row per user active in ``period``; anonymous events count as one user.

    Recency is relative to ``as_of``, which defaults to the period's last day.
    """
    last_day = lit(period.last_day)
    user_totals = _aggregate_user_totals(events, last_day, len(period.days))
    return user_totals.select(
        "user_id", *feature_columns(lit(as_of) if as_of else last_day)
    )


def build_latest_user_features(events: DataFrame, lookback_days: int) -> DataFrame:
    """Like :func:`build_user_features`, for a period ending on the latest day (``ref_date``)."""
    # Fetch the last day up front so the scan can prune partitions before the period.
    last_day = date_from_unix_date(lit(fetch_latest_day(events)))
    user_totals = _aggregate_user_totals(events, last_day, lookback_days)
    return user_totals.select(
        last_day.alias("ref_date"), "user_id", *feature_columns(last_day)
    )


def _aggregate_user_totals(
    events: DataFrame, last_day: Column, lookback_days: int
) -> DataFrame:
    start = date_sub(last_day, lookback_days - 1)
    end = date_add(last_day, 1)
    by_user = (
        events.filter((col("event_date") >= start) & (col("event_date") < end))
        .withColumn("age", datediff(last_day, "event_date"))
        .groupBy("user_id")
    )
    session_count, category_count, brand_count = (
        count_distinct(column).alias(name) for name, column in DISTINCT_COUNTS.items()
    )
    activity = by_user.agg(
        *additive_totals(),
        session_count,
        _count_active_days(lookback_days).alias("active_days"),
        F.max("event_date").alias("last_day"),
    )
    # Spark shuffles each distinct value with buffers for all the other aggregates. Categories and
    # brands have high cardinality per user, so count them separately from the totals.
    partial_aggs = activity.unionByName(
        by_user.agg(category_count, brand_count), allowMissingColumns=True
    )
    return partial_aggs.groupBy("user_id").agg(
        *[F.max(name).alias(name) for name in partial_aggs.columns[1:]]
    )


def _count_active_days(lookback_days: int) -> Column:
    """Count distinct days with a bitmap, since each ``count_distinct`` adds a copy of every row."""
    bit_count_exprs = [
        f"bit_count(bit_or(if(age div 64 = {word_index}, shiftleft(1L, age % 64), 0)))"
        for word_index in range((lookback_days + 63) // 64)
    ]
    return expr(" + ".join(bit_count_exprs)).cast("bigint")
