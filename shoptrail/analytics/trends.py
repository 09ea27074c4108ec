"""Traffic and revenue over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from shoptrail.functions import dates
from shoptrail.functions.measures import (
    conversion_rate,
    cents_to_decimal_or_zero,
    sum_measures,
    totals,
)
from shoptrail.gold.facts import audience_counts
from shoptrail.operators.calendar import calendar


def kpi_by_period(events: DataFrame) -> DataFrame:
    """Compute weekly and monthly KPIs, with distinct user and session counts per period."""
    additive_measures = ("total_events", "views", "purchases", "revenue_cents")
    return (
        events.dropna(subset="event_date")
        .groupBy("event_date", "user_id", "user_session")
        .agg(*totals(*additive_measures))
        .select("*", dates.explode_periods("event_date", "week", "month"))
        .groupBy("grain", "period_start")
        .agg(*sum_measures(*additive_measures), *audience_counts())
        .select(
            "grain",
            "period_start",
            "total_events",
            "unique_users",
            "total_sessions",
            "views",
            "purchases",
            cents_to_decimal_or_zero("revenue_cents").alias("revenue"),
            conversion_rate(),
        )
    )


def revenue_trend(events: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue for every calendar day.

    ``week_ratio`` compares a day with the same weekday one week earlier.
    """
    daily_revenue = events.groupBy("event_date").agg(*totals("revenue_cents"))
    # Explode each day's revenue across that date and the following seven days.
    rolling_revenue = (
        daily_revenue.withColumn("age", explode(sequence(lit(0), lit(7))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            expr("sum(revenue_cents) FILTER (WHERE age = 0) AS today"),
            expr("sum(revenue_cents) FILTER (WHERE age < 7) AS this_week"),
            expr("sum(revenue_cents) FILTER (WHERE age = 7) AS week_before"),
        )
    )
    mtd_window = Window.partitionBy(dates.month_start("event_date")).orderBy(
        "event_date"
    )
    return (
        calendar(daily_revenue)
        .join(rolling_revenue, "event_date", "left")
        .fillna(0, "today")
        .select(
            "event_date",
            cents_to_decimal_or_zero("today").alias("revenue"),
            cents_to_decimal_or_zero("this_week", 32).alias("revenue_7d"),
            cents_to_decimal_or_zero(F.sum("today").over(mtd_window), 32).alias(
                "month_to_date"
            ),
            try_divide("today", "week_before").alias("week_ratio"),
        )
    )


def traffic_heatmap(events: DataFrame) -> DataFrame:
    """Aggregate traffic and conversion by weekday and UTC hour.

    ``avg_events`` averages over all calendar days of that weekday, including days without events.
    """
    measures = ("total_events", "views", "purchases")
    weekday = dates.weekday_name("event_date").alias("weekday")
    weekday_counts = calendar(events).groupBy(weekday).agg(count("*").alias("days"))
    avg_events = (col("total_events") / col("days")).alias("avg_events")
    return (
        events.dropna(subset=["event_date", "event_time"])
        .groupBy("event_date", dates.utc_hour("event_time").alias("hour"))
        .agg(*totals(*measures))
        .groupBy(weekday, "hour")
        .agg(*sum_measures(*measures))
        .join(weekday_counts, "weekday")
        .select("weekday", "hour", *measures, avg_events, conversion_rate())
    )
