"""Daily data quality checks on the event feed, to flag days with unreliable metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    median,
    sequence,
    when,
)

from shoptrail.functions.measures import (
    CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
    is_event,
    totals,
)
from shoptrail.operators.calendar import calendar

# Lookback window for the baseline: the median volume of the preceding days that have events.
BASELINE_DAYS = 7


def feed_health(
    events: DataFrame, volume_factor: float = 2.0, max_flawed_share: float = 0.1
) -> DataFrame:
    """Return event volume, failure counts per check and ``alerts`` for each calendar day.

    A day is flagged if it has no events, has events but no views, differs from the baseline
    volume by more than a factor of ``volume_factor``, or has more than ``max_flawed_share`` of
    its rows failing at least one check.
    """
    failure_conditions = {
        "without_user": col("user_id").isNull(),
        "without_product": col("product_id").isNull(),
        "without_session": col("user_session").isNull(),
        "without_positive_price": ~(col("price") > 0).eqNullSafe(True),
        "of_unknown_type": ~is_event(VIEW, CART, PURCHASE, REMOVE_FROM_CART).eqNullSafe(
            True
        ),
    }
    daily_counts = events.groupBy("event_date").agg(
        *totals("total_events", "views"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
        count_if(greatest(*failure_conditions.values())).alias("flawed_events"),
    )
    baseline = (
        daily_counts.withColumn("age", explode(sequence(lit(1), lit(BASELINE_DAYS))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(median("total_events").alias("usual_events"))
    )
    volume = col("total_events")
    baseline_volume = col("usual_events")
    alerts = concat_ws(
        ",",
        when(volume == 0, "no_events").when(col("views") == 0, "no_views"),
        when(volume * volume_factor < baseline_volume, "volume_drop"),
        when(volume > baseline_volume * volume_factor, "volume_spike"),
        when(col("flawed_events") > volume * max_flawed_share, "many_flaws"),
    )
    all_days = calendar(daily_counts).join(daily_counts, "event_date", "left").fillna(0)
    return all_days.join(baseline, "event_date", "left").withColumn("alerts", alerts)
