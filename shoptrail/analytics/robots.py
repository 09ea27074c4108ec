"""Rule-based bot detection, used to exclude automated traffic from KPIs and features.

An account or session is flagged when it exceeds the limits of plausible human activity. Each
result lists the rules that were triggered and includes the underlying metrics.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    least,
    lit,
    when,
)

from shoptrail.functions.dates import utc_day, utc_hour
from shoptrail.functions.measures import sum_measures, totals
from shoptrail.storage.scratch import materialize

ACCOUNT, SESSION = "account", "session"
_SUBJECT_KEY_COLUMNS = {ACCOUNT: "user_id", SESSION: "user_session"}

# Bitmasks for the six four-hour blocks of a day. A night's sleep covers at least one block.
_FOUR_HOUR_MASKS = [0b1111 << hour for hour in range(0, 24, 4)]
# Minimum number of active hours needed to detect a daily activity pattern.
_MIN_HOURS_FOR_REGULARITY = 100


@dataclass(frozen=True)
class HumanLimits:
    """Upper bounds on plausible human activity in a peak day or peak hour.

    An action is a distinct event timestamp, so a multi-product order or a duplicated event
    counts once. ``resting_percent`` is the percentage of active hours that fall in the least
    active four-hour block of the day; uniform round-the-clock activity gives about 17.
    """

    active_hours_per_day: int = 16
    actions_per_day: int = 1_000
    actions_per_hour: int = 360
    resting_percent: int = 8


def detect_robots(events: DataFrame, limits: HumanLimits = HumanLimits()) -> DataFrame:
    """Return one bot classification per account and per session, distinguished by ``subject``."""
    accounts, sessions = (
        _aggregate_activity(events, subject) for subject in (ACCOUNT, SESSION)
    )
    rules = {
        "never_sleeps": col("peak_active_hours") > limits.active_hours_per_day,
        "daily_volume": col("peak_daily_actions") > limits.actions_per_day,
        "hourly_pace": col("peak_hourly_actions") > limits.actions_per_hour,
        "no_daily_rhythm": col("resting_percent") > limits.resting_percent,
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in rules.items()]
    )
    metric_columns = [
        name for name in accounts.columns if name not in ("subject", "user_id")
    ]
    return accounts.unionByName(sessions, allowMissingColumns=True).select(
        "subject",
        *_SUBJECT_KEY_COLUMNS.values(),
        *metric_columns,
        (reasons != "").alias("is_automated"),
        reasons.alias("reasons"),
    )


def _aggregate_activity(events: DataFrame, subject: str) -> DataFrame:
    key = _SUBJECT_KEY_COLUMNS[subject]
    active_hours = F.sum(bit_count("hours"))
    min_block_hours = least(
        *[F.sum(bit_count(col("hours").bitwiseAND(mask))) for mask in _FOUR_HOUR_MASKS]
    )
    resting_percent = when(
        active_hours >= _MIN_HOURS_FOR_REGULARITY, 100 * min_block_hours / active_hours
    )
    return (
        events.filter(col(key).isNotNull())
        .groupBy(
            key,
            utc_day("event_time").alias("day"),
            utc_hour("event_time").alias("hour"),
        )
        .agg(
            *totals("total_events", "purchases"),
            count_distinct("event_time").alias("actions"),
        )
        # Each key now has at most one row per hour, so the next two groupBys share this shuffle.
        .repartition(key)
        .groupBy(key, "day")
        .agg(
            *sum_measures("total_events", "purchases", "actions"),
            expr("coalesce(bit_or(shiftleft(1, hour)), 0) AS hours"),
            F.max("actions").alias("busiest_hour"),
        )
        .groupBy(key)
        .agg(
            *sum_measures("total_events", "purchases"),
            count("day").alias("active_days"),
            F.max(bit_count("hours")).alias("peak_active_hours"),
            F.max("actions").alias("peak_daily_actions"),
            F.max("busiest_hour").alias("peak_hourly_actions"),
            resting_percent.alias("resting_percent"),
        )
        .withColumn("subject", lit(subject))
    )


def without_robots(events: DataFrame, classifications: DataFrame) -> DataFrame:
    """Filter out events from accounts or sessions classified as bots.

    The flagged rows are materialized first so Spark knows how small they are and can broadcast
    them instead of shuffling the events.
    """
    bots = materialize(classifications.filter("is_automated"), "robots")
    human_events = events
    for subject, key in _SUBJECT_KEY_COLUMNS.items():
        subject_bots = bots.filter(col("subject") == subject)
        human_events = human_events.join(subject_bots.select(key), key, "left_anti")
    return human_events.select(*events.columns)
