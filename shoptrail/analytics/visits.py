"""Inactivity-based sessionization, for when session tokens are missing or span long gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, when

from shoptrail.functions import dates
from shoptrail.functions.measures import sum_measures, totals

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def visits_by_inactivity(
    events: DataFrame, inactivity: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Return one row per visit, splitting each user's events at gaps longer than ``inactivity``.

    A time bucket of that length cannot contain such a gap, so events are pre-aggregated by bucket.
    By default, this limits each user's window partition to 48 rows per day, even for a bot.
    """
    measures = ("total_events", "purchases")
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = dates.micros_between(lag("ended_at").over(user_window), "started_at")
    new_visit_flag = when(gap_micros <= dates.to_micros(inactivity), 0).otherwise(1)
    return (
        events.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", dates.time_bucket("event_time", inactivity).alias("slot"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *totals(*measures),
        )
        .withColumn("opens_visit", new_visit_flag)
        .withColumn("visit_no", F.sum("opens_visit").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_measures(*measures),
        )
    )
