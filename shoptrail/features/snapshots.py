"""Backfill the feature store for multiple cutoff dates in one pass over the events.

The periods of adjacent cutoffs overlap. To avoid duplicating every event for each period,
events are pre-aggregated into daily totals and distinct values per user. Each aggregated row
carries a bitmask of the periods it belongs to, and distinct values are then counted per user
and mask. This limits skew: even the most active user has few rows after repartitioning by user.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    get,
    lit,
    sequence,
    when,
)

from shoptrail.features import behaviour
from shoptrail.functions.dates import Period
from shoptrail.functions.measures import PURCHASE, is_event, sum_measures
from shoptrail.lake import table_at_path
from shoptrail.storage.table import Table, partition_values

FEATURE_DAYS = 28
LABEL_DAYS = 14
# The mask uses one bit per period, and a long has 63 bits excluding the sign bit.
CUTOFFS_PER_PASS = 63


def backfill_snapshots(
    events: DataFrame,
    path: str,
    cutoffs: Iterable[date],
    feature_days: int = FEATURE_DAYS,
    label_days: int = LABEL_DAYS,
) -> Table:
    """Overwrite the snapshot partitions for ``cutoffs``, leaving other partitions unchanged.

    Features are computed over the ``feature_days`` before each cutoff. Churn and purchase
    labels come from the ``label_days`` starting on the cutoff.
    """
    table = table_at_path("feature_snapshots", path)
    cutoff_dates = sorted(set(cutoffs))
    for offset in range(0, len(cutoff_dates), CUTOFFS_PER_PASS):
        batch = cutoff_dates[offset : offset + CUTOFFS_PER_PASS]
        feature_periods = [
            Period(day - timedelta(days=feature_days), day) for day in batch
        ]
        label_periods = [Period(day, day + timedelta(days=label_days)) for day in batch]
        table.overwrite_partitions(
            _build_snapshots(events, feature_periods, label_periods)
        )
        table.empty_partitions(
            events.sparkSession, _cutoffs_without_events(events, feature_periods)
        )
    return table


def _cutoffs_without_events(
    events: DataFrame, feature_periods: Sequence[Period]
) -> list[date]:
    event_days = partition_values(
        _with_period_mask(events, feature_periods), "event_date"
    )
    return [
        period.end
        for period in feature_periods
        if event_days.isdisjoint(map(str, period.days))
    ]


def _build_snapshots(
    events: DataFrame,
    feature_periods: Sequence[Period],
    label_periods: Sequence[Period],
) -> DataFrame:
    label_masks = (
        _with_period_mask(events, label_periods)
        .groupBy("user_id")
        .agg(
            bit_or("mask").alias("active"),
            bit_or(when(is_event(PURCHASE), col("mask"))).alias("bought"),
        )
    )

    def get_period_bit(mask_column: str) -> Column:
        return bit_get(coalesce(mask_column, lit(0)), "period").cast("int")

    cutoff = get(lit([period.end for period in feature_periods]), col("period"))
    return (
        _aggregate_by_period(
            _with_period_mask(events, feature_periods), len(feature_periods)
        )
        .join(label_masks, "user_id", "left")
        .select(
            cutoff.alias("cutoff_date"),
            "user_id",
            *behaviour.feature_columns(as_of=date_sub(cutoff, 1)),
            (1 - get_period_bit("active")).alias("churn_label"),
            get_period_bit("bought").alias("purchase_label"),
        )
    )


def _with_period_mask(events: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter to events in any of ``periods``, setting bit n of ``mask`` for those in period n."""
    bits = [
        when(period.contains(), 1 << n).otherwise(0) for n, period in enumerate(periods)
    ]
    events_with_mask = events.withColumn("mask", sum(bits, lit(0).cast("bigint")))
    date_range = Period(periods[0].start, periods[-1].end)
    return events_with_mask.filter(date_range.contains() & (col("mask") != 0))


def _aggregate_by_period(events: DataFrame, num_periods: int) -> DataFrame:
    mask = bit_or("mask").alias("mask")
    daily_totals = events.groupBy("user_id", "event_date").agg(
        mask, *behaviour.additive_totals()
    )
    partial_aggs = [daily_totals.withColumn("active_days", lit(1))] + [
        events.filter(col(column).isNotNull())
        .groupBy("user_id", column)
        .agg(mask)
        .groupBy("user_id", "mask")
        .agg(count("*").alias(name))
        for name, column in behaviour.DISTINCT_COUNTS.items()
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_aggs)
        # Repartition first, or every task would hold partial aggregates for nearly every user.
        .repartition("user_id")
        .fillna(0, list(behaviour.DISTINCT_COUNTS))
        .withColumn("period", explode(sequence(lit(0), lit(num_periods - 1))))
        .filter(bit_get("mask", "period") == 1)
        .groupBy("user_id", "period")
        .agg(
            *sum_measures(
                *behaviour.ADDITIVE_TOTALS, *behaviour.DISTINCT_COUNTS, "active_days"
            ),
            F.max("event_date").alias("last_day"),
        )
    )
