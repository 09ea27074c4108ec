"""Write the labelled feature tables for training and the unlabelled table for scoring."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.features import labels
from shoptrail.features.behaviour import build_latest_user_features, build_user_features
from shoptrail.functions.dates import Period
from shoptrail.lake import Lake, table_at_path
from shoptrail.sources.events import read_silver
from shoptrail.storage.scratch import materialized
from shoptrail.storage.table import PartitionValue, Table

SCORING_DAYS = 31

LABELLED_TABLES = {
    "churn_features": labels.with_churn_label,
    "propensity_features": labels.with_purchase_label,
}


@dataclass(frozen=True)
class Study:
    """The feature and label periods of a labelled feature table.

    Attributes:
        features: Date range of the events used to compute features.
        labels: Subsequent date range of the events used to compute labels.
        as_of: Reference date for recency. Defaults to the last day of the feature period.
    """

    features: Period = Period(date(2019, 10, 1), date(2019, 11, 1))
    labels: Period = Period(date(2019, 11, 1), date(2019, 12, 1))
    as_of: date | None = None

    def __post_init__(self) -> None:
        if self.labels.start < self.features.end:
            raise ValueError(
                "the label period must follow the feature period, or labels leak"
            )

    def describe_users(self, events: DataFrame) -> DataFrame:
        """Compute features for every user active in the feature period."""
        return build_user_features(events, self.features, self.as_of)

    def depends_on(self, partition_dates: Collection[PartitionValue]) -> bool:
        """Return whether any of the dates falls in the feature or label period."""
        return any(
            str(day) in partition_dates
            for day in (*self.features.days, *self.labels.days)
        )


def build_labelled_features(
    events: DataFrame, lake: Lake, study: Study = Study()
) -> None:
    """Overwrite the lake's churn and propensity tables, computing their shared features once."""
    with materialized(study.describe_users(events), "features") as user_features:
        write_tasks = [
            partial(
                lake.table(name).overwrite,
                with_label(user_features, events, study.labels),
            )
            for name, with_label in LABELLED_TABLES.items()
        ]
        run_concurrently(events.sparkSession, write_tasks)


def build_churn_features(
    spark: SparkSession, silver: str, path: str, study: Study = Study()
) -> Table:
    """Overwrite the churn feature table. Users inactive in the label period get label 1."""
    events = read_silver(spark, silver)
    labelled_df = labels.with_churn_label(
        study.describe_users(events), events, study.labels
    )
    return table_at_path("churn_features", path).overwrite(labelled_df)


def build_propensity_features(
    spark: SparkSession, silver: str, path: str, study: Study = Study()
) -> Table:
    """Overwrite the propensity feature table. Purchasers in the label period get label 1."""
    events = read_silver(spark, silver)
    labelled_df = labels.with_purchase_label(
        study.describe_users(events), events, study.labels
    )
    return table_at_path("propensity_features", path).overwrite(labelled_df)


def build_spend_features(
    spark: SparkSession, silver: str, path: str, study: Study = Study()
) -> Table:
    """Overwrite the spend feature table. The label is the user's spend in the label period."""
    events = read_silver(spark, silver)
    labelled_df = labels.with_spend_label(
        study.describe_users(events), events, study.labels
    )
    return table_at_path("spend_features", path).overwrite(labelled_df)


def build_scoring_features(
    events: DataFrame, path: str, lookback_days: int = SCORING_DAYS
) -> Table:
    """Overwrite the scoring table with features from the latest ``lookback_days`` of silver."""
    return table_at_path("scoring_features", path).overwrite(
        build_latest_user_features(events, lookback_days)
    )
