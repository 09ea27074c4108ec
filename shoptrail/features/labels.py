"""Training labels derived from user activity in the period following the feature period.

Anonymous events cannot be linked across periods, so the null user is treated as inactive
in the label period.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl2

from shoptrail.functions.dates import Period
from shoptrail.functions.measures import (
    PURCHASE,
    is_event,
    cents_to_decimal_or_zero,
    totals,
)


def active_users(events: DataFrame, period: Period) -> DataFrame:
    """Return the distinct users with any event in ``period``."""
    return events.filter(period.contains()).select("user_id").dropna().distinct()


def purchasers(events: DataFrame, period: Period) -> DataFrame:
    """Return the distinct users with a purchase in ``period``."""
    return active_users(events.filter(is_event(PURCHASE)), period)


def with_churn_label(users: DataFrame, events: DataFrame, period: Period) -> DataFrame:
    """Add ``label``: 1 for users without any event in ``period``, else 0."""
    return _with_membership_label(
        users, active_users(events, period), member=0, other=1
    )


def with_purchase_label(
    users: DataFrame, events: DataFrame, period: Period
) -> DataFrame:
    """Add ``label``: 1 for users with a purchase in ``period``, else 0."""
    return _with_membership_label(users, purchasers(events, period), member=1, other=0)


def with_spend_label(users: DataFrame, events: DataFrame, period: Period) -> DataFrame:
    """Add ``label``: each user's total spend in ``period``, defaulting to 0."""
    purchases = events.filter(period.contains() & is_event(PURCHASE))
    spend = purchases.groupBy("user_id").agg(*totals("revenue_cents"))
    joined = users.join(spend, "user_id", "left")
    return joined.withColumn("label", cents_to_decimal_or_zero("revenue_cents")).drop(
        "revenue_cents"
    )


def _with_membership_label(
    users: DataFrame, members: DataFrame, member: int, other: int
) -> DataFrame:
    # Both sides of the join have one row per user and are already partitioned by user.
    joined = users.join(
        members.toDF("member_id"), col("user_id") == col("member_id"), "left"
    )
    label = nvl2("member_id", lit(member), lit(other))
    return joined.withColumn("label", label).drop("member_id")
